"""Readers for raw position feeds and static vessel reports."""
