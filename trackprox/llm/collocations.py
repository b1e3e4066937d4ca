"""Phrases whose words occur together more often than by chance, per language.

Each word of a text opens one window: its own column and lead columns with the words that follow
it in the same piece of text, padded where the piece ends. Only these longest windows are counted.
Every shorter phrase is the beginning of some windows, so ``ROLLUP`` over the columns sums the
counts of all lengths. Three things keep the table of windows small; none changes a count that
matters, as no part of a frequent phrase is rarer than the phrase:

* A window ends before a rare word.
* Common words get short codes. Others keep their 64-bit hash.
* Once counted, the windows tell how often each pair of words occurs. They are cut at rare pairs
  and summed again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackprox.llm.key_filter import key_filter, may_contain
from trackprox.llm.text_bytes import LOWER, hash_spans, joined, mix, slices
from trackprox.plans.materialize import keep

#: Bytes at which a text is cut into pieces: . , ; : ! ? and the line breaks 0A to 0D.
_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_IN_WORD = ~_ENDS_PIECE & ~np.isin(np.arange(256), list(b" \t"))
#: Words with a short code; a task holds 8 bytes for each.
CODED = 1 << 20
#: Windows that a task sums before it passes them on.
BATCH_WINDOWS = 1 << 20
#: Bits of the filters for frequent words and pairs: 4 MB.
FILTER_BITS = 25


def _words(batch: pa.RecordBatch):
    """Keys of a batch's words (one for each language and word), their bytes' places, the bytes,
    the language of each and whether the next word follows in the same piece."""
    data, bounds = joined(batch["text"])
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside))
    start, end = edges[::2], edges[1::2]
    ends = np.zeros(len(data) + 1, np.int32)
    np.cumsum(_ENDS_PIECE[data], out=ends[1:])
    follows = np.zeros(len(start), bool)
    follows[:-1] = ends[start[1:]] == ends[end[:-1]]
    names, at = joined(batch["lang"])
    row = np.repeat(np.arange(len(batch)), np.diff(np.searchsorted(start, bounds)))
    key = mix(hash_spans(data, start, end) + hash_spans(names, at[:-1], at[1:])[row])
    # 0 stands for padding.
    return np.maximum(key, np.uint64(1)), start, end, data, row, follows


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, word, key, n)."""
    for batch in slices(batches, "text"):
        key, start, end, data, row, _ = _words(batch)
        if not len(key):
            continue
        key, first, n = np.unique(key, return_index=True, return_counts=True)
        size = end[first] - start[first]
        at = np.concatenate([[0], np.cumsum(size)])
        text = data[np.repeat(start[first] - at[:-1], size) + np.arange(at[-1])]
        words = pa.StringArray.from_buffers(len(first), pa.py_buffer(at.astype(np.int32)),
                                            pa.py_buffer(text))
        yield pa.RecordBatch.from_arrays(
            [batch["lang"].take(pa.array(row[first])), words, pa.array(key.view(np.int64)),
             pa.array(n)], ["lang", "word", "key", "n"])


class Codes:
    """Short codes for common words, by their rank, and the hash itself for the other ones."""

    def __init__(self, common: np.ndarray, frequent: np.ndarray):
        order = np.argsort(common)
        self.keys, self.codes, self.frequent = common[order], order + 1, frequent

    def of(self, key: np.ndarray) -> np.ndarray:
        """The code of each key; 0 if it is that of a rare word."""
        if not len(self.keys):
            return np.zeros(len(key), np.int64)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        # Hashes are made negative, so that they differ from every short code.
        long = (key | np.uint64(1 << 63)).view(np.int64) * may_contain(self.frequent, key)
        return np.where(self.keys[at] == key, self.codes[at], long)


def _summed(columns: list[np.ndarray]) -> pa.RecordBatch:
    """Equal windows as one row, with the sum of the last column."""
    *columns, n = columns
    total = np.zeros(len(columns[0]), np.uint64)
    for c in columns:
        total = mix(total + c.view(np.uint64))
    # Windows with the same first words stay together, which makes the shuffled data compress better.
    lead = [(c & 0xFFFFF).astype(np.uint64) for c in columns[:2]]
    order = np.argsort(lead[0] << np.uint64(44) | lead[1] << np.uint64(24) | total >> np.uint64(40))
    columns = [c[order] for c in columns]
    new = np.zeros(len(order), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    first = np.flatnonzero(new)
    n = np.add.reduceat(n[order], first) if len(first) else n
    return pa.RecordBatch.from_arrays([pa.array(c[first]) for c in columns] + [pa.array(n)],
                                      [f"w{j + 1}" for j in range(len(columns))] + ["n"])


def _in_lots(found: Iterator[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Sums windows and their numbers, the last column, before they are passed on."""
    lots, size = [], 0
    for columns in found:
        lots.append(columns)
        size += len(columns[0])
        if size > BATCH_WINDOWS:
            yield _summed([np.concatenate(c) for c in zip(*lots)])
            lots, size = [], 0
    if size:
        yield _summed([np.concatenate(c) for c in zip(*lots)])


def _windows(longest: int, codes: Codes):
    """Rows (w1, ..., n): how often each padded window occurs."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for batch in slices(batches, "text"):
            key, *_, follows = _words(batch)
            lead = [codes.of(key)]
            for _ in range(1, longest):
                # What stands here in the window of the next word.
                following = np.zeros(len(key), np.int64)
                following[:-1] = lead[-1][1:]
                lead.append(following * (follows & (lead[0] != 0)))
            opened = lead[0] != 0
            yield [*(c[opened] for c in lead), np.ones(int(opened.sum()), np.int64)]

    return lambda batches: _in_lots(found(batches))


def _cut_at_rare_pairs(longest: int, pairs: np.ndarray):
    """Windows that end before the first pair of words that ``pairs`` does not let through."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            columns = [batch[f"w{j + 1}"].to_numpy() for j in range(longest)]
            goes_on = np.ones(len(batch), bool)
            for j in range(1, longest):
                goes_on = goes_on & may_contain(pairs, _pair(columns[j - 1], columns[j]))
                columns[j] = columns[j] * goes_on
            yield [*columns, batch["n"].to_numpy()]

    return lambda batches: _in_lots(found(batches))


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(mix(a.view(np.uint64)) + b.view(np.uint64))


def _pair_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key = _pair(batch["w1"].to_numpy(), batch["w2"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64))], ["key"])


def _coded(codes: Codes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch["key"].to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(codes.of(key)), batch["lang"], batch["word"]],
                                             ["code", "lang", "word"])

    return run


def _frequent_phrases(docs: DataFrame, codes: Codes, longest: int, least: int) -> DataFrame:
    """Rows (words, f): all phrases of up to ``longest`` words that occur ``least`` times."""
    names = [f"w{j + 1}" for j in range(longest)]
    schema = ", ".join(f"{c} long" for c in [*names, "n"])
    windows = keep(docs.mapInArrow(_windows(longest, codes), schema)
                       .groupBy(*names).agg(F.sum("n").alias("n")))
    pairs = (windows.filter("w2 <> 0").groupBy("w1", "w2").agg(F.sum("n").alias("n"))
                    .filter(F.col("n") >= least))
    may_pair = key_filter(pairs.mapInArrow(_pair_keys, "key long"), "key", FILTER_BITS)
    sums = (windows.mapInArrow(_cut_at_rare_pairs(longest, may_pair), schema)
                   .rollup(*names).agg(F.sum("n").alias("f")).filter(F.col("f") >= least))
    words = F.filter(F.array(*names), lambda w: w.isNotNull())
    # A phrase that ends in padding is a shorter one, counted in part.
    return sums.select(words.alias("words"), "f").filter(
        "size(words) > 0 and element_at(words, -1) <> 0")


def _times(*factors: Column | int) -> Column:
    """A product too large for 64 bits."""
    out = F.lit(1).cast("decimal(38,0)")
    for x in factors:
        out = (out * (F.lit(x) if isinstance(x, int) else x).cast("decimal(20,0)")).cast(
            "decimal(38,0)")
    return out


def collocations(documents: DataFrame, longest: int = 5, least: int = 100,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language in ``documents`` (lang, text), best first.

    A-Z count as lower case. Pieces of text end at ``. , ; : ! ?`` and line breaks; words are what
    spaces and tabs part. Candidates are phrases of 2 to ``longest`` words with ``least``
    occurrences in pieces of their language, overlaps included; those that only occur inside one
    and the same longer candidate are left out. A phrase is cut in two where that makes it least
    surprising: ``score`` is floor(1000 * a * n / (l * r)), with its occurrences ``a``, those of
    both parts, ``l`` and ``r``, and all words of the language, ``n``. Of equal scores, the first
    cut counts.

    Returns lang, rank, phrase, a, l, r, n, score; ranks go by score, then a (both descending), then
    phrase. A null text is empty, a null language is ``und``. Repeated rows count again; other
    columns are ignored. No document or no frequent phrase: no row.
    """
    docs = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = keep(docs.mapInArrow(_word_counts, "lang string, word string, key long, n long")
                      .groupBy("lang", "word").agg(F.first("key").alias("key"),
                                                   F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = counts.filter(F.col("n") >= least)
    common = frequent.orderBy(F.desc("n"), "key").select("key").limit(CODED).toArrow()["key"]
    codes = Codes(common.to_numpy().view(np.uint64), key_filter(frequent, "key", FILTER_BITS))

    phrases = keep(_frequent_phrases(docs, codes, longest, least))
    part = lambda begin, size: F.slice("words", begin, size)
    size = F.size("words")
    longer = phrases.filter(size > 2).select(
        F.explode(F.array(part(1, size - 1), part(2, size - 1))).alias("words"), "f").distinct()
    spelt = frequent.mapInArrow(_coded(codes), "code long, lang string, word string")
    placed = (phrases.filter(size > 1).join(longer, ["words", "f"], "left_anti")
                     .select("words", "f", F.posexplode("words").alias("place", "code")))
    candidates = (placed.join(spelt, "code").groupBy("words", F.col("f").alias("a"), "lang")
                        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(
                            F.struct("place", "word"))), lambda w: w["word"]), " ").alias("phrase"))
                        .join(totals, "lang"))

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).withColumns(
        {"head": part(1, F.col("k")), "tail": part(F.col("k") + 1, size - F.col("k"))})
    count_of = lambda words, name: phrases.select(F.col("words").alias(words),
                                                  F.col("f").alias(name))
    both = cuts.join(count_of("head", "l"), "head").join(count_of("tail", "r"), "tail").withColumns(
        {"above": _times(1000, F.col("a"), F.col("n")), "below": _times(F.col("l"), F.col("r"))})
    scored = both.withColumn("score", F.expr("above div below")).groupBy(
        "lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
                  .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
                  .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
