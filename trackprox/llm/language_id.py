"""Language identification by cross-parsing.

Each language has a suffix automaton of a sample of its texts. A text is cut into phrases, each
the longest that occurs in the sample; a phrase costs as many bits as it takes to point into it.
The language that describes the text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackprox.llm.text_bytes import LOWER, joined, slices, with_columns

#: Learning reads at most this many texts of each language, and of each at most this many
#: characters: a bound on the model's size, and so on the work of fitting it.
SAMPLE_TEXTS = 128
SAMPLE_CHARS = 200
#: Texts are parsed in pieces of this many letters, many at a time.
PIECE = 256

_BYTE = np.arange(256)
#: Letters in lower case; everything else is a space. Zero stands for no letter at all.
_LETTERS = np.where((LOWER >= 97) & (LOWER <= 122) | (_BYTE >= 128), LOWER, 32).astype(np.uint8)


class Model(NamedTuple):
    """``moves[state * symbols + symbol]``: twice the next state, plus one if a phrase began."""

    languages: list[str]
    symbol: np.ndarray
    symbols: int
    start: np.ndarray
    moves: np.ndarray
    bits: np.ndarray


def _letters(text: bytes) -> np.ndarray:
    out = _LETTERS[np.frombuffer(text, np.uint8)]
    return out[~((out == 32) & np.concatenate([[True], out[:-1] == 32]))]


def _automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The moves of the smallest automaton that reads every substring from state 0."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            to = moves[at][c]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[new] = link[to] = copy
                while at >= 0 and moves[at].get(c) == to:
                    moves[at][c] = copy
                    at = link[at]
        last = new
    return moves


def learn(labelled: DataFrame) -> Model:
    """Fit on a sample of ``labelled`` (text, lang), chosen by the hash of the text; null labels
    and texts without letters are skipped. If no language is left, the model knows none."""
    texts = labelled.filter("lang is not null and text rlike '\\\\p{L}'").select(
        "lang", "text", F.xxhash64("text").alias("h"))
    chosen = texts.groupBy("lang", F.pmod("h", F.lit(SAMPLE_TEXTS))).agg(F.min("h").alias("h"))
    begin = 1 + F.pmod(F.xxhash64("h"), F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS))
    # At most SAMPLE_TEXTS rows for each language.
    rows = (texts.join(F.broadcast(chosen.select("lang", "h")), ["lang", "h"])
                 .select("lang", "h", F.substr("text", begin.cast("int"), F.lit(SAMPLE_CHARS))
                         .alias("part")).distinct().orderBy("lang", "h").toArrow().to_pylist())
    sample = {r["lang"]: [] for r in rows}
    for r in rows:
        sample[r["lang"]].append(_letters(f"{r['part']} ".encode()))
    if not sample:
        return Model([], *[np.zeros(0, np.int64)] * 5)
    sample = {k: np.concatenate(v) for k, v in sample.items()}
    known = np.unique(np.concatenate(list(sample.values())))
    symbol = np.full(256, len(known), np.uint8)
    symbol[known] = np.arange(len(known))
    width = len(known) + 2  # one for bytes never seen, one for the end of a short piece
    tables, start, at = [], [], 0
    for text in sample.values():
        moves = _automaton(symbol[text].tolist())
        table = np.full((len(moves), width), -1, np.int64)
        for state, to in enumerate(moves):
            table[state, list(to)] = [2 * (at + x) for x in to.values()]
        again = np.where(table[0] >= 0, table[0], 2 * at) + 1
        table = np.where(table >= 0, table, again)
        table[:, -1] = 2 * (at + np.arange(len(moves)))
        tables.append(table.astype(np.int32))
        start.append(at)
        at += len(moves)
    return Model(list(sample), symbol, width, np.array(start),
                 np.concatenate(tables).ravel(), np.log2([len(x) for x in sample.values()]))


def _phrases(model: Model, letters: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each language and text (from ``first[i]`` to ``first[i + 1]``), how many phrases."""
    length = np.diff(first)
    pieces = -(-length // PIECE)
    text = np.repeat(np.arange(len(length)), pieces)
    begin = first[text] + PIECE * (np.arange(len(text)) - np.repeat(
        np.cumsum(pieces) - pieces, pieces))
    size = np.minimum(PIECE, first[text + 1] - begin)
    order = np.argsort(-size, kind="stable")
    begin, size = begin[order], size[order]
    padded = np.append(model.symbol[letters], np.uint8(model.symbols - 1))
    state = np.repeat(model.start[:, None], len(begin), 1)
    count = np.ones(state.shape, np.int32)
    live = np.searchsorted(-size, -np.arange(PIECE), "left")
    for k in range(int(size[0]) if len(size) else 0):
        n = live[k]
        to = model.moves[state[:, :n] * model.symbols + padded[begin[:n] + k]]
        count[:, :n] += to & 1
        state[:, :n] = to >> 1
    out = np.zeros((len(model.start), len(length)), np.int64)
    for k in range(len(model.start)):
        out[k] = np.bincount(text[order], count[k], len(length))
    return out


def _predict(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.languages, "und"])
        for batch in slices(batches, "text"):
            data, bounds = joined(batch["text"])
            letters = _LETTERS[data]
            kept = ~((letters == 32) & np.concatenate([[True], letters[:-1] == 32]))
            first = np.concatenate([[0], np.cumsum(kept)])[bounds]
            bits = _phrases(model, letters[kept], first) * model.bits[:, None]
            best = np.argmin(bits, 0)
            score = 1 / np.exp2(np.maximum(bits.min(0) - bits, -60)).sum(0)
            plain = np.concatenate([[0], np.cumsum((letters >= 97) & (letters <= 122))])[bounds]
            for k in np.flatnonzero(np.diff(plain) == 0):
                text = batch["text"][int(k)].as_py() or ""
                if not any(map(str.isalpha, text)):
                    best[k], score[k] = len(model.languages), 0.0
            mean = np.diff(first) / np.maximum(1, (bits / model.bits[:, None]).min(0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, names.take(pa.array(best)), pa.array(score), pa.array(mean)],
                [*batch.schema.names, "lang_pred", "score", "phrase_length"])

    return run


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with the language of each whole ``text``; all other columns stay, but for
    former ones of the new names.

    ``lang_pred`` is a learned language, or ``und`` if the text is null or has no letter, or if none
    was learned (score 0);
    ``score`` is the share of the likelihood that the language has among all; ``phrase_length`` is
    the mean length of phrases, low where a text is like no language. Ties go to the first
    language by name.
    """
    documents = documents.drop("lang_pred", "score", "phrase_length")
    if not model.languages:
        return documents.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0),
                                      "phrase_length": F.lit(0.0)})
    return documents.mapInArrow(_predict(model), with_columns(
        documents, "lang_pred string, score double, phrase_length double"))
