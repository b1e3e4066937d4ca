"""Lazy DataFrame operators over position reports, pairs and static reports."""
