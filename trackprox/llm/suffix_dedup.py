"""Remove long byte strings that occur more than once in a corpus.

A string of ``LENGTH`` bytes that occurs twice has the same smallest hash of its ``GRAM``-byte parts
at both places. A first pass counts these hashes; the second sends the text around those that occur
again to the task that owns the hash, so equal strings always meet. There, the text is cut into
shards. Each gets a suffix array; neighbours with a common prefix of ``LENGTH`` bytes are repeats.
Strings that are single in a shard are looked up in the other shards' arrays by binary search.

A passage or a group of copies can give one hash to a large share of all documents, more than a task
can hold. The text around such a hash is merged where it is equal, and its strings are compared by
their own hashes, over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackprox.llm.key_filter import key_filter, may_contain
from trackprox.llm.suffix_array import common_prefixes, suffix_order, words_at
from trackprox.llm.text_bytes import Tally, hash_spans, joined, slices, sliding
from trackprox.plans.materialize import keep

LENGTH, GRAM = 200, 96
#: Bytes of a shard, and of text that a task gets on average.
SHARD = 1 << 22
#: Places of a hash from which on the text around it is spread over tasks: about a shard of text.
CROWDED = SHARD // (LENGTH + GRAM)
#: The filter of repeated hashes has 2**FILTER_BITS bits: 8 MB.
FILTER_BITS = 26


def _marks(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, where each begins, the hash of the GRAM bytes from each place, and
    the smallest of these within each string (0 where no whole string begins)."""
    data, bounds = joined(column)
    place = np.arange(max(0, len(data) - GRAM + 1))
    grams = np.maximum(hash_spans(data, place, place + GRAM), np.uint64(1))
    least = np.zeros(len(data), np.uint64)
    if len(data) >= LENGTH:
        found = sliding(grams, LENGTH - GRAM + 1)
        least[:len(found)] = found
    # A line feed follows each text.
    room = np.repeat(bounds[1:] - 1, np.diff(bounds)) - np.arange(len(data))
    least[room < LENGTH] = 0
    return data, bounds, grams, least


def _count_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (mark, n): how many places have a hash that is the smallest of some string."""
    tally = Tally()
    for batch in slices(batches, "text"):
        _, _, grams, least = _marks(batch["text"])
        width = LENGTH - GRAM + 1
        around = sliding(np.concatenate([np.zeros(width - 1, np.uint64), least]), width, np.maximum)
        tally.add(grams[around[:len(grams)] == grams])
    keys, n = tally.merge()
    for k in range(0, len(keys), 1 << 16):
        yield pa.RecordBatch.from_arrays([pa.array(keys[k:k + (1 << 16)].view(np.int64)),
                                          pa.array(n[k:k + (1 << 16)])], ["mark", "n"])


def _regions(again: np.ndarray, crowded: np.ndarray, wanted: bool):
    """Rows (mark, doc_id, begin, count, text): ``count`` neighbouring strings with one mark, either of
    the crowded marks (``wanted``) or of the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, bounds, _, least = _marks(batch["text"])
            edge = np.concatenate([[True], least[1:] != least[:-1], [True]])[:len(least) + 1]
            edge[bounds] = True
            begin = np.flatnonzero(edge[:-1])
            count = np.diff(np.append(begin, len(least)))
            pick = ((least[begin] > 0) & may_contain(again, least[begin])
                    & (may_contain(crowded, least[begin]) == wanted))
            begin, count = begin[pick], count[pick]
            doc = np.searchsorted(bounds, begin, "right") - 1
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(least[begin].view(np.int64)), batch["doc_id"].take(pa.array(doc)),
                 pa.array(begin - bounds[doc]), pa.array(count),
                 pa.array([raw[b:b + c + LENGTH - 1] for b, c in
                           zip(begin.tolist(), count.tolist())], pa.binary())],
                ["mark", "doc_id", "begin", "count", "text"])

    return run


class Shard:
    """The suffix array of some texts and which of their strings occur more than once."""

    def __init__(self, texts: list[bytes], counts: np.ndarray):
        size = np.array([len(t) + 1 for t in texts])
        self.first = np.cumsum(size) - size
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        self.key = np.append(words_at(self.data), np.zeros(LENGTH, np.uint64))
        inside = np.arange(len(self.data)) - np.repeat(self.first, size)
        self.whole = inside < np.repeat(counts, size)
        order, _ = suffix_order(self.data, LENGTH)
        # Only places where a whole string begins take part.
        shared = common_prefixes(self.data, order, LENGTH)
        run = np.cumsum(shared < LENGTH)[self.whole[order]]
        self.order = order[self.whole[order]]
        same = run[1:] == run[:-1]
        self.again = np.zeros(len(self.data), bool)
        self.again[self.order[1:][same]] = True
        self.again[self.order[:-1][same]] = True

    def merge(self, other: Shard) -> None:
        """Mark the strings that both shards have."""
        mine = np.flatnonzero(self.whole)
        low, high = np.zeros(len(mine), np.int64), np.full(len(mine), len(other.order))
        while (busy := np.flatnonzero(low < high)).size:
            middle = (low[busy] + high[busy]) // 2
            less = self._compare(mine[busy], other, other.order[middle]) > 0
            low[busy[less]] = middle[less] + 1
            high[busy[~less]] = middle[~less]
        inside = np.flatnonzero(low < len(other.order))
        there = other.order[low[inside]]
        equal = self._compare(mine[inside], other, there) == 0
        self.again[mine[inside[equal]]] = True
        other.again[there[equal]] = True

    def _compare(self, mine: np.ndarray, other: Shard, theirs: np.ndarray) -> np.ndarray:
        """The order of strings here and there: -1, 0 or 1."""
        out, open_ = np.zeros(len(mine), np.int8), np.arange(len(mine))
        for k in range(0, LENGTH, 8):
            a, b = self.key[mine[open_] + k], other.key[theirs[open_] + k]
            out[open_] = (a > b).astype(np.int8) - (a < b)
            open_ = open_[a == b]
            if not len(open_):
                break
        return out


def _repeats_inside(text: bytes) -> bool:
    """Whether a stretch may hold one of its strings twice. The bytes that all its strings share would
    then be there twice."""
    count = len(text) - LENGTH + 1
    return count > LENGTH - GRAM + 1 or text.find(text[count - 1:LENGTH], count) >= 0


def _repeats(table: pa.Table) -> pa.Table:
    """Rows (doc_id, begin, end): bytes covered by strings that occur again."""
    table = table.combine_chunks()
    texts = table["text"].to_pylist()
    # Equal stretches of text, mostly from copies, are compared once.
    number: dict[bytes, int] = {}
    which = np.array([number.setdefault(t, len(number)) for t in texts])
    distinct, times = list(number), np.bincount(which)
    counts = np.array([len(t) - LENGTH + 1 for t in distinct])
    # Equal strings have equal marks, so the only stretch with a mark has nothing to be compared with.
    _, first = np.unique(which, return_index=True)
    _, mark, stretches = np.unique(table["mark"].to_numpy()[first], return_inverse=True,
                                   return_counts=True)
    open_ = np.array([n > 1 or _repeats_inside(t) for n, t in zip(stretches[mark].tolist(), distinct)])
    rest = np.flatnonzero(open_)
    part = np.cumsum([len(distinct[k]) for k in rest]) // SHARD
    shards = [(own, Shard([distinct[k] for k in own], counts[own]))
              for own in (rest[part == p] for p in np.unique(part))]
    for k, (_, shard) in enumerate(shards):
        for _, other in shards[k + 1:]:
            shard.merge(other)
    hits = [np.full(c, n > 1) for c, n in zip(counts.tolist(), times.tolist())]
    for own, shard in shards:
        for k, a in zip(own.tolist(), shard.first.tolist()):
            if times[k] == 1:
                hits[k] = shard.again[a:a + counts[k]]
    edges = []
    for hit in hits:
        edge = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
        edges.append((edge[::2], edge[1::2] + LENGTH - 1))
    begins, ends, row = [], [], []
    for r, (k, begin) in enumerate(zip(which.tolist(), table["begin"].to_pylist())):
        begins.append(edges[k][0] + begin)
        ends.append(edges[k][1] + begin)
        row.append(np.full(len(edges[k][0]), r))
    return pa.table({"doc_id": table["doc_id"].take(pa.array(np.concatenate(row))),
                     "begin": pa.array(np.concatenate(begins)), "end": pa.array(np.concatenate(ends))})


def _spread_repeats(regions: DataFrame) -> DataFrame:
    """The rows of ``_repeats`` for text around crowded marks. No group of rows meets in one task."""
    md5 = lambda text: F.unhex(F.md5(text))
    held = keep(regions.select("doc_id", "begin", "text", md5("text").alias("id")))
    strings = held.groupBy("id").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("n")).select(
        "id", "n", "text", F.explode(F.sequence(F.lit(0), F.length("text") - LENGTH)).alias("at")).select(
        "id", "n", "at", md5(F.substring("text", F.col("at") + 1, F.lit(LENGTH))).alias("string"))
    again = strings.groupBy("string").agg(F.sum("n").alias("n")).filter("n > 1")
    # Neighbouring strings make one span: it begins where none is before and ends where none follows.
    runs = strings.join(again, "string", "left_semi").groupBy("id").agg(
        F.sort_array(F.collect_list("at")).alias("at")).select("id", F.inline(F.arrays_zip(
            F.array_except("at", F.transform("at", lambda k: k + 1)).alias("first"),
            F.array_except("at", F.transform("at", lambda k: k - 1)).alias("last"))))
    return held.join(runs, "id").select("doc_id", (F.col("begin") + F.col("first")).alias("begin"),
                                        (F.col("begin") + F.col("last") + LENGTH).alias("end"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, n_bytes, removed, kept): spans that go, and what is left of each text."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            data, merged = (text or "").encode(), []
            for begin, end in sorted((s["begin"], s["end"]) for s in spans or []):
                if merged and begin <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([begin, end])
            at, kept = 0, []
            for begin, end in merged:
                kept.append(data[at:begin])
                at = end
            rows.append((len(data), [{"begin": b, "end": e} for b, e in merged],
                         b"".join([*kept, data[at:]])))
        n, spans, kept = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n, pa.int64()), pa.array(spans, batch.schema.field("spans").type),
             pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """What is left of ``documents`` (doc_id, text) without bytes that are part of a repeated string
    of ``LENGTH`` bytes, in the same text or another; every occurrence goes.

    Returns one row per row: ``n_bytes``, ``removed`` (sorted spans {begin, end} in bytes, apart
    from each other) and ``kept`` (the remaining bytes). Null texts are empty. Repeated rows are
    copies of each other, so long ones lose all their text. Rows without a doc_id are left out.
    """
    docs = documents.filter("doc_id is not null").select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    marks = keep(docs.mapInArrow(_count_marks, "mark long, n long").groupBy("mark")
                     .agg(F.sum("n").alias("n")).filter("n > 1"))
    again = key_filter(marks, "mark", FILTER_BITS)
    hot = F.col("n") > CROWDED
    crowded = key_filter(marks.filter(hot), "mark")
    places = marks.filter(~hot).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    tasks = max(1, places * (LENGTH + GRAM) // SHARD)
    regions = lambda wanted: docs.mapInArrow(
        _regions(again, crowded, wanted), f"mark long, doc_id {kind}, begin long, count long, text binary")
    found = regions(False).groupBy(F.pmod("mark", F.lit(tasks)).alias("task")).applyInArrow(
        _repeats, f"doc_id {kind}, begin long, end long")
    if crowded.any():
        found = found.unionByName(_spread_repeats(regions(True)))
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return docs.join(spans, "doc_id", "left").mapInArrow(
        _cut, f"doc_id {kind}, n_bytes long, removed array<struct<begin:long,end:long>>, kept binary")
