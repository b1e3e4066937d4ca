"""Score texts with a probabilistic suffix tree over characters.

A symbol is one of the most common bytes, or half of a rarer one, so that all bytes are told apart.
Contexts are the symbols before another, up to ``DEPTH``. A context keeps its own distribution of
next symbols only where it diverges enough from that of the shorter one; distributions are
smoothed by the shorter context's. A text is read once, each symbol scored in the state of the
longest context that the tree has. Counts cover all training texts.

A word's probability is a mixture of the tree's and that of its count among all training words,
so that names and numbers cost no more than any unseen word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackprox.llm.text_bytes import (LOWER, NOT_SPACE, Tally, hash_spans, joined, per_text,
                                      slices)
from trackprox.plans.materialize import keep

#: Longest context. A context has to make up this share of all symbols to be in the tree, which
#: bounds the tree to DEPTH / LEAST_SHARE contexts.
DEPTH, LEAST_SHARE = 8, 1e-5
#: Longer contexts than this are counted only where all parts of SHORT + 1 symbols are frequent.
SHORT = 5
#: A context keeps its own distribution if it saves this many nats over all its occurrences.
DIVERGENCE = 20.0
#: The most common words are looked up by every task; all others are joined, with the same result.
COMMON = 1 << 16
#: Weight of word counts in the mixture.
COUNTED = 0.3
#: The end of a text among the words.
END = 1

_BITS, _PIECE = 6, 512
_SYMBOLS = 1 << _BITS
#: The first symbols of bytes that take two. All other symbols stand for one byte each.
_SPACE, _END, _PAIRS = 0, 1, range(2, 5)


def _byte_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (byte, n) for all texts, and one with byte -1 for the number of texts."""
    total, texts = np.zeros(256, np.int64), 0
    for batch in slices(batches, "text"):
        total += np.bincount(joined(batch["text"])[0], minlength=256)
        texts += len(batch)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, 256, dtype=np.int32)),
                                      pa.array(np.append(texts, total))], ["byte", "n"])


def _code(counts: np.ndarray) -> np.ndarray:
    """The first and second symbol of each byte, given how often each occurs. The most common bytes
    have no second one (0); no two bytes share their symbols, but for white space and A-Z."""
    counts = np.bincount(LOWER, counts, 256)
    own = np.flatnonzero(NOT_SPACE & (LOWER == np.arange(256)))
    own = own[np.argsort(-counts[own], kind="stable")]
    single = _SYMBOLS - _PAIRS.stop
    code = np.zeros((2, 256), np.uint8)
    code[0, own[:single]] = np.arange(_PAIRS.stop, _SYMBOLS)
    first, second = np.divmod(np.arange(len(own) - single), _SYMBOLS - _PAIRS.start)
    code[:, own[single:]] = first + _PAIRS.start, second + _PAIRS.start
    return code[:, LOWER]


def _symbols(column: pa.Array, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts with single spaces and an end each, and where each text begins."""
    data, bounds = joined(column)
    out, second = code[0][data], code[1][data]
    out[bounds[1:] - 1] = _END
    kept = (out != _SPACE) | np.concatenate([[False], out[:-1] > _END])
    size = kept.astype(np.int64) + (second > 0)
    pairs = np.flatnonzero(second)
    first = np.concatenate([[0], np.cumsum(size)])
    out = np.repeat(out, size)
    out[first[pairs] + 1] = second[pairs]
    return out, first[bounds]


def _words(data_column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts with an END each, and where each text begins."""
    data, bounds = joined(data_column)
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = NOT_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    start = np.concatenate([edges[::2], bounds[1:] - 1])
    found = np.concatenate([hash_spans(data, edges[::2], edges[1::2]),
                            np.full(len(bounds) - 1, END, np.uint64)])
    order = np.argsort(start, kind="stable")
    return found[order], np.searchsorted(start[order], bounds)


def _runs(symbols: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol with the ``size`` before it as a number, and its place in its text. Before a text
    there are only ends."""
    place = np.arange(len(symbols)) - np.repeat(first[:-1], np.diff(first))
    out, done = symbols.astype(np.uint64), 1
    while done <= size:
        step = min(done, size + 1 - done)
        out[step:] |= out[:-step] << np.uint64(_BITS * step)
        done += step
    early = np.flatnonzero(place < size)
    own = (np.uint64(1) << (_BITS * (place[early] + 1)).astype(np.uint64)) - np.uint64(1)
    ends = np.uint64(sum(_END << _BITS * k for k in range(size + 1)))
    out[early] = (out[early] & own) | (ends & ~own)
    return out, place


def _slot(runs: np.ndarray) -> np.ndarray:
    """Where a table of 2**24 flags has that of a run; some runs share a flag."""
    return (runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)


def _tallied(kind: int, tally: Tally) -> Iterator[pa.RecordBatch]:
    keys, n = tally.merge()
    for k in range(0, len(keys), 1 << 16):
        part = slice(k, k + (1 << 16))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(keys[part]), kind, np.int32)),
             pa.array(keys[part].view(np.int64)), pa.array(n[part])], ["kind", "key", "n"])


def _counts(code: np.ndarray):
    """Rows (kind, key, n): counts of words (0) and of runs of SHORT + 1 symbols (1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, runs = Tally(), Tally()
        for batch in slices(batches, "text"):
            words.add(*np.unique(_words(batch["text"])[0], return_counts=True))
            runs.add(*np.unique(_runs(*_symbols(batch["text"], code), SHORT)[0],
                                return_counts=True))
        for kind, tally in enumerate((words, runs)):
            yield from _tallied(kind, tally)

    return run


def _long_counts(code: np.ndarray, frequent: np.ndarray):
    """Rows (kind, key, n): counts of symbols with the longest context before them, ``kind`` symbols
    long, whose parts of SHORT + 1 symbols are all ``frequent``. A context with another part is rare."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.zeros(1 << 24, bool)
        often[_slot(frequent)] = True
        tallies = {size: Tally() for size in range(SHORT + 1, DEPTH + 1)}
        for batch in slices(batches, "text"):
            runs, place = _runs(*_symbols(batch["text"], code), DEPTH)
            part = often[_slot(runs & np.uint64((1 << _BITS * (SHORT + 1)) - 1))]
            size, all_ = np.full(len(runs), SHORT, np.int8), np.ones(len(runs), bool)
            for back in range(1, DEPTH - SHORT + 1):
                all_[back:] &= part[:-back] | (place[back:] < back)
                size += all_
            for k, tally in tallies.items():
                tally.add(*np.unique(runs[size == k] & np.uint64((1 << _BITS * (k + 1)) - 1),
                                     return_counts=True))
        for k, tally in tallies.items():
            yield from _tallied(k, tally)

    return run


def _contexts(runs: DataFrame, least: float) -> pa.Table:
    """Counts (size, context, symbol, n) of the contexts that occur ``least`` times, from ``runs``
    (sizes, key, n), each of which counts for contexts of all its ``sizes``."""
    context = F.expr(f"shiftright(key, {_BITS}) & (shiftleft(1L, {_BITS} * size) - 1)")
    return (runs.select(F.explode("sizes").alias("size"), "key", "n")
                .groupBy("size", context.alias("context"),
                         F.col("key").bitwiseAND(_SYMBOLS - 1).alias("symbol"))
                .agg(F.sum("n").alias("n")).groupBy("size", "context")
                .agg(F.sum("n").alias("all"), F.collect_list(F.struct("symbol", "n")).alias("next"))
                .filter(F.col("all") >= least)
                .select(F.col("size").cast("long"), "context", F.inline("next")).toArrow())


class Tree(NamedTuple):
    code: np.ndarray
    move: np.ndarray
    log10: np.ndarray
    start: int


def _grow(rows: pa.Table, code: np.ndarray) -> Tree:
    """Build the automaton from counts (size, context, symbol, n) of all frequent contexts."""
    size, context, symbol, n = (rows[c].to_numpy() for c in ("size", "context", "symbol", "n"))
    node, which = np.unique((size << 56) | context, return_inverse=True)
    count = np.zeros((len(node), _SYMBOLS))
    np.add.at(count, (which, symbol), n)
    depth, text = node >> 56, node & ((1 << 56) - 1)
    find = lambda d, t: np.minimum(np.searchsorted(node, (d << 56) | t), len(node) - 1)
    shorter = find(depth - 1, text & ((1 << _BITS * np.maximum(depth - 1, 0)) - 1))
    chance = (count + 1e-3) / (count + 1e-3).sum(1, keepdims=True)
    move = np.zeros((len(node), _SYMBOLS), np.int32)
    for d in range(DEPTH + 1):
        own = np.flatnonzero(depth == d)
        if d:
            up = chance[shorter[own]]
            total, kinds = count[own].sum(1, keepdims=True), (count[own] > 0).sum(1, keepdims=True)
            mixed = (count[own] + kinds * up) / (total + kinds)
            seen = count[own] / np.maximum(total, 1)
            saved = (count[own] * np.log(np.where(seen > 0, seen / up, 1))).sum(1, keepdims=True)
            chance[own] = np.where(saved >= DIVERGENCE, mixed, up)
            move[own] = move[shorter[own]]
        below = np.flatnonzero(depth == d + 1)
        parent = find(np.full(len(below), d), text[below] >> _BITS)
        real = node[parent] == ((d << 56) | (text[below] >> _BITS))
        move[parent[real], text[below][real] & (_SYMBOLS - 1)] = below[real]
    ends = find(np.array([DEPTH]), np.array([sum(_END << _BITS * k for k in range(DEPTH))]))[0]
    start = ends if depth[ends] == DEPTH and text[ends] & 63 == _END else move[0, _END]
    return Tree(code, move.ravel(), np.log10(chance).astype(np.float32).ravel(), int(start))


def _symbol_scores(tree: Tree, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """log10 of each symbol's probability. Texts are read in pieces, many at a time; a piece begins
    with the symbols before it, after which its state no longer depends on where it began."""
    length = np.diff(first)
    pieces = -(-length // _PIECE)
    text = np.repeat(np.arange(len(length)), pieces)
    begin = first[text] + _PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces,
                                                                     pieces))
    size = np.minimum(_PIECE, first[text + 1] - begin)
    order = np.argsort(-size, kind="stable")
    begin, size, first = begin[order], size[order], first[text[order]]
    state = np.full(len(begin), tree.start)
    for back in range(DEPTH, 0, -1):
        inside = begin - back >= first
        at = np.where(inside, begin - back, 0)
        state = np.where(inside, tree.move[(state << _BITS) + symbols[at]], state)
    out = np.zeros(len(symbols), np.float32)
    live = np.searchsorted(-size, -np.arange(_PIECE), "left")
    for k in range(int(size[0]) if len(size) else 0):
        n = live[k]
        at = begin[:n] + k
        key = (state[:n] << _BITS) + symbols[at]
        out[at] = tree.log10[key]
        state = tree.move[key]
    return out


def _score(tree: Tree, common: np.ndarray, counts: np.ndarray, total: float):
    """Rows (doc_id, score, n_tokens, known, base, rest): ``known`` and ``base`` cover the common
    words. ``rest`` lists the others with the log10 of their spelling's probability; ``score`` takes
    them as unseen."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, first = _words(batch["text"])
            text = np.repeat(np.arange(len(batch)), np.diff(first))
            at = np.minimum(np.searchsorted(common, words), len(common) - 1)
            found = common[at] == words
            base = np.log10(np.where(found, counts[at], 0) + 1.0) - total
            symbols, begins = _symbols(batch["text"], tree.code)
            each = _symbol_scores(tree, symbols, begins)
            # A word goes with the space after it; the end of a text is one of its own.
            new = np.concatenate([[True], symbols[:-1] <= _END]) | (symbols == _END)
            spelt = np.add.reduceat(each.astype(np.float64), np.flatnonzero(new))
            mixed = np.logaddexp2((spelt * np.log2(10)) + np.log2(1 - COUNTED),
                                  base * np.log2(10) + np.log2(COUNTED)) / np.log2(10)
            add = lambda x: np.bincount(text, x, len(batch))
            rest = np.flatnonzero(~found)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(add(mixed)), pa.array(np.diff(first)),
                 pa.array(add(found).astype(np.int64)), pa.array(add(np.where(found, base, 0))),
                 per_text(np.bincount(text[rest], minlength=len(batch)),
                          {"word": pa.array(words[rest].view(np.int64)),
                           "spelt": pa.array(spelt[rest])})],
                ["doc_id", "score", "n_tokens", "known", "base", "rest"])

    return run


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Learn from all texts of ``training`` (text) and score all of ``documents`` (doc_id, text).

    Words are runs of other characters than white space, A-Z lower-cased, and one end for each
    text; null texts are empty. Returns one row per doc_id: ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (log10 of the text's probability by word counts
    with one added to each) and ``score`` (by the tree). Rows that share a doc_id are copies.
    Without training texts, every token is unknown.
    """
    texts = training.select("text")
    often = {r["byte"]: r["n"] for r in texts.mapInArrow(_byte_counts, "byte int, n long")
             .groupBy("byte").agg(F.sum("n").alias("n")).collect()}
    seen = often.get(-1, 0)
    code = _code(np.array([often.get(b, 0) for b in range(256)]))
    counts = keep(texts.mapInArrow(_counts(code), "kind int, key long, n long")
                       .groupBy("kind", "key").agg(F.sum("n").alias("n")))
    words = counts.filter("kind = 0").select(F.col("key").alias("word"), "n")
    n, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total = float(np.log10(n + distinct + 1))
    top = words.orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    common, often = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    if not seen:
        common, often = np.array([0], np.uint64), np.array([0])
    order = np.argsort(common)

    runs = counts.filter("kind = 1")
    least = max(1.0, LEAST_SHARE * runs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    rows = _contexts(runs.withColumn("sizes", F.sequence(F.lit(0), F.lit(SHORT))), least)
    size, context, symbol, times = (rows[c].to_numpy() for c in ("size", "context", "symbol", "n"))
    frequent = ((context << _BITS) | symbol)[(size == SHORT) & (times >= least)].astype(np.uint64)
    longer = texts.mapInArrow(_long_counts(code, frequent), "kind int, key long, n long")
    rows = pa.concat_tables([rows, _contexts(
        longer.withColumn("sizes", F.sequence(F.lit(SHORT + 1), "kind")), least)])
    if not rows.num_rows:
        rows = pa.table({c: [0] for c in ("size", "context", "symbol", "n")})
    tree = _grow(rows, code)

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = keep(documents.select("doc_id", "text").mapInArrow(
        _score(tree, common[order], often[order], total),
        f"doc_id {kind}, score double, n_tokens long, known long, base double, "
        "rest array<struct<word:long,spelt:double>>").dropDuplicates(["doc_id"]))
    # Rare words that were seen: their counts replace those of an unseen word in the mixture.
    mixed = lambda n: ((1 - COUNTED) * F.pow(F.lit(10.0), "spelt") + COUNTED * 10 ** -total * n)
    rest = (scored.select("doc_id", F.inline("rest")).join(words, "word").groupBy("doc_id")
                  .agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("add"),
                       F.sum(F.log10(mixed(F.col("n") + 1) / mixed(F.lit(1)))).alias("gain")))
    missed = (F.size("rest") * F.lit(-total))
    return scored.join(rest, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + missed + F.coalesce("add", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"))
