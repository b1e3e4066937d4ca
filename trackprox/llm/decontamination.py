"""Find benchmark passages in training documents by winnowing.

Of every window of ``window`` words, only the smallest hash of its ``gram``-word sequences stands
for it. Two equal windows have the same smallest hash, so every shared span of at least ``window``
words is found, while few hashes need comparing. Hits are extended to whole windows, and only
windows that are equal in all words count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackprox.llm.key_filter import key_filter, may_contain
from trackprox.llm.text_bytes import (LETTER_OR_DIGIT, gram_hashes, per_text, slices, sliding,
                                      words_of)

_HIT = pa.struct([("start", pa.int32()), ("size", pa.int32()), ("passage", pa.int64())])


def _fingerprints(words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all whole windows, and the fingerprint of each."""
    start = np.flatnonzero(words.room() >= window)
    least = sliding(gram_hashes(words.hash, gram), window - gram + 1)
    return start, least[start]


def _item_windows(window: int, gram: int):
    """Rows (item_id, size, passage, fingerprint) of the windows of benchmark items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch["text"], LETTER_OR_DIGIT)
            start, mark = _fingerprints(words, window, gram)
            parts = [(start, np.full(len(start), window), gram_hashes(words.hash, window, start),
                      mark)]
            length = np.diff(words.first)
            for size in np.unique(length[(length > 0) & (length < window)]):
                short = words.first[:-1][length == size]
                whole = gram_hashes(words.hash, int(size), short)
                parts.append((short, np.full(len(short), size), whole, whole))
            start, size, passage, mark = (np.concatenate(x) for x in zip(*parts))
            item = np.searchsorted(words.first, start, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"].take(pa.array(item)), pa.array(size.astype(np.int32)),
                 pa.array(passage.view(np.int64)), pa.array(mark.view(np.int64))],
                ["item_id", "size", "passage", "fingerprint"])

    return run


def _document_hits(known: np.ndarray, short: list[int], window: int, gram: int):
    """Rows (doc_id, n_words, hits): windows whose fingerprint the benchmark may have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch["text"], LETTER_OR_DIGIT)
            start, mark = _fingerprints(words, window, gram)
            start = start[may_contain(known, mark)]
            found = [(start, np.full(len(start), window), gram_hashes(words.hash, window, start))]
            room = words.room() if short else None
            for size in short:
                passage = gram_hashes(words.hash, size)
                at = np.flatnonzero(may_contain(known, passage) & (room[:len(passage)] >= size))
                found.append((at, np.full(len(at), size), passage[at]))
            start, size, passage = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(start, kind="stable")
            start, size, passage = start[order], size[order], passage[order]
            doc = np.searchsorted(words.first, start, "right") - 1
            hits = per_text(np.bincount(doc, minlength=len(batch)), {
                "start": pa.array((start - words.first[doc]).astype(np.int32)),
                "size": pa.array(size.astype(np.int32)),
                "passage": pa.array(passage.view(np.int64))})
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(words.first)), hits],
                ["doc_id", "n_words", "hits"])

    return run


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = 13,
                      gram: int = 5) -> DataFrame:
    """Where ``documents`` (doc_id, text) repeat passages of ``benchmark`` (item_id, text).

    Words are runs of letters and digits, A-Z lower-cased. A passage is ``window`` neighbouring
    words of an item, or the whole item if it has fewer. Returns one row per doc_id: ``n_words``,
    ``spans`` (sorted word ranges {start, end} that equal a passage), ``n_hit`` (words inside any
    of them) and ``item_ids`` (items with such a passage, sorted). Texts that are null or have no
    word give no passage and no hit; other columns are ignored; rows that share a doc_id are
    copies and give one row. An empty benchmark leaves every document without a hit.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    passages = items.mapInArrow(_item_windows(window, gram),
                                "item_id string, size int, passage long, fingerprint long")
    known = key_filter(passages, "fingerprint")
    # At most window - 1 different lengths.
    short = [r["size"] for r in passages.filter(F.col("size") < window).select("size").distinct()
             .orderBy("size").collect()]
    hits = documents.select("doc_id", "text").mapInArrow(
        _document_hits(known, short, window, gram),
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, "
        "hits array<struct<start:int,size:int,passage:long>>")
    each = hits.select("doc_id", "n_words", F.explode_outer("hits").alias("hit")).select(
        "doc_id", "n_words", "hit.*")
    span = F.struct(F.col("start"), (F.col("start") + F.col("size")).alias("end"))
    found = (each.join(passages.select("item_id", "size", "passage").distinct(),
                       ["size", "passage"], "left")
                 .groupBy("doc_id")
                 .agg(F.max("n_words").alias("n_words"),
                      F.array_sort(F.collect_set(F.when(F.col("item_id").isNotNull(), span)))
                       .alias("spans"),
                      F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    covered = F.expr("""aggregate(spans, struct(0L as n, 0 as upto),
        (a, s) -> struct(a.n + greatest(0, s.end - greatest(s.start, a.upto)) as n,
                         greatest(a.upto, s.end) as upto), a -> a.n)""")
    return found.withColumn("n_hit", covered)


def contaminated(share: float = 0.05):
    """The rule for the rows of :func:`benchmark_overlap`: at least ``share`` of the words hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= share * F.col("n_words"))
