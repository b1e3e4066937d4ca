"""Jaccard self-join of documents on sets of word n-grams, for near-duplicate removal.

Equal sets are joined first and go on as one. Of two different sets that link, the rest of the
work depends on their size:

* **Light sets** have few large subsets, so all subsets large enough to be the overlap of a link
  are enumerated. Linked light sets share one.
* **Heavy sets** have too many. The hash range is cut into blocks, one more than the n-grams by
  which linked sets of that size can differ, so linked sets are equal in some block. An inverted
  list holds the sets of each block content. Blocks with hardly an n-gram say little, so they are
  listed together with the blocks after them.

The boundary between both is where the total cost, estimated from the number of sets of each size,
is least. Sets that share a subset or list form families. Within a family, the inverted lists of
the n-grams themselves are scanned, which gives the exact overlap of every pair. Large families
are dealt to several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackprox.llm.key_filter import key_filter, may_contain
from trackprox.llm.text_bytes import NOT_SPACE, gram_hashes, mix, slices, words_of
from trackprox.operators.components import connected_components
from trackprox.plans.materialize import keep

#: Sets of fewer n-grams than this may be light.
MOST_LIGHT = 32
#: Cost of an entry of an inverted list, as entries of enumerated subsets: unlike these, it often
#: leads to a pair that does not link and has to be compared.
SCAN_COST = 4.0
#: N-grams that the content of a list has at least, so that sets seldom meet by chance.
TELLING = 2
#: Sets of a family that one task compares with as many others.
FAMILY_PART = 1024


class Sizes:
    """What sets of each size need to meet every set that may link with them."""

    def __init__(self, threshold: float):
        self.least = Fraction(str(threshold))
        self.steps = [1]
        self._cuts: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def step(self, n: int) -> int:
        """The number of the size range of ``n``; linked sets are in the same or adjacent ones."""
        while self.steps[-1] <= n:
            last = self.steps[-1]
            self.steps.append(max(last + 1, math.floor((last - 1) / self.least) + 1))
        return int(np.searchsorted(self.steps, n, "right")) - 1

    def blocks(self, step: int) -> int:
        """One more than linked sets can differ by, the smaller of them in range ``step``."""
        if step < 0:
            return 0
        self.step(self.steps[min(step, len(self.steps) - 1)])
        small = self.steps[step + 1] - 1
        both = small + math.floor(small / self.least)
        return math.floor((1 - self.least) / (1 + self.least) * both) + 1

    def cuts(self, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the hash range is cut into the blocks of ``step``, and a hash to name each block."""
        if step not in self._cuts:
            m = self.blocks(step)
            self._cuts[step] = (np.array([(k << 64) // m for k in range(1, m)], np.uint64),
                                mix((np.arange(m) + (step + 1) * 2**32).astype(np.uint64)))
        return self._cuts[step]

    def dropped(self, n: int) -> int:
        """The most n-grams of a set of ``n`` that can be missing in a linked set."""
        return n - math.ceil(self.least * n)

    def subsets(self, n: int) -> int:
        return sum(math.comb(n, k) for k in range(self.dropped(n) + 1))

    def boundary(self, counts: dict[int, int]) -> int:
        """The size from which sets are heavy, for ``counts`` sets of each size."""

        def cost(first: int) -> float:
            return sum(c * ((n < first) * self.subsets(n) + (n >= self.least * first) * SCAN_COST
                            * (self.blocks(self.step(n)) + self.blocks(self.step(n) - 1)))
                       for n, c in counts.items())

        return min(range(1, MOST_LIGHT + 1), key=cost)


def _chains(blocks: list[list[int]], first: int) -> Iterator[int]:
    """Sums of what a set and a linked one can share from block ``first`` on, going round, until
    these are ``TELLING`` n-grams.

    Linked sets differ by fewer n-grams than there are blocks. By the cycle lemma, there is a block
    from which on any k blocks in a row hold fewer than k differences. Both sets leave out up to so
    many n-grams in every way, so both come to the sum of those they share.
    """
    states = [(sum(blocks[first]), len(blocks[first]), 0)]
    for k in range(1, len(blocks)):
        block, longer = blocks[(first + k) % len(blocks)], []
        for total, n, left_out in states:
            for more in range(min(len(block), k - left_out) + 1):
                for out in combinations(block, more):
                    state = (total + sum(block) - sum(out), n + len(block) - more, left_out + more)
                    if state[1] < TELLING:
                        longer.append(state)
                    else:
                        yield state[0]
        states = longer
    yield from (total for total, _, _ in states)


def _listed(own: np.ndarray, mixed: np.ndarray, cuts: np.ndarray,
            names: np.ndarray) -> Iterator[np.ndarray]:
    """The keys of the lists that a set is in, for blocks between ``cuts``."""
    cut = np.concatenate([[0], np.searchsorted(own, cuts), [len(own)]])
    sums = np.zeros(len(own) + 1, np.uint64)
    np.cumsum(mixed, out=sums[1:])
    n, total = np.diff(cut), sums[cut[1:]] - sums[cut[:-1]]
    yield (names + total)[n >= TELLING]
    few = np.flatnonzero(n < TELLING)
    after = (few + 1) % len(n)
    # Mostly, one more block is enough, less any one of its n-grams.
    enough = (n[few] + n[after] > TELLING) & (len(n) > 1)
    k, j = few[enough], after[enough]
    both = names[k] + total[k] + total[j]
    yield both
    skip = np.repeat(cut[j] - np.cumsum(n[j]) + n[j], n[j])
    yield np.repeat(both, n[j]) - mixed[np.arange(len(skip)) + skip]
    if not enough.all():
        grams = [mixed[a:b].tolist() for a, b in zip(cut[:-1], cut[1:])]
        for k in few[~enough].tolist():
            found = [x & (2**64 - 1) for x in _chains(grams, k)]
            yield names[k] + np.array(found, np.uint64)


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text. A shorter text is one n-gram."""
    words = words_of(batch["text"], NOT_SPACE)
    grams = gram_hashes(words.hash, size)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            own = np.sort(grams[a:b - size + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        else:
            yield gram_hashes(words.hash[a:b], b - a) if b > a else grams[:0]


def _summaries(size: int):
    """Rows (doc_id, n_shingles, low, high): two sums of hashes stand for the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [(len(s), s.sum(), mix(s).sum()) for s in _sets(batch, size)]
            n, low, high = (np.array(x, np.uint64).view(np.int64) for x in zip(*rows))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (n, low, high))],
                                             ["doc_id", "n_shingles", "low", "high"])

    return run


def _meeting_keys(size: int, threshold: float, heavy: int, firsts: np.ndarray):
    """Rows (key, doc_id): the subsets and blocks by which a set meets others."""
    sizes = Sizes(threshold)

    def keys(own: np.ndarray) -> Iterator[np.ndarray]:
        mixed = mix(own)
        if len(own) < heavy:
            total = mixed.sum()
            for k in range(sizes.dropped(len(own)) + 1):
                out = np.array([sum(x) for x in combinations(mixed.tolist(), k)], object)
                yield total - np.array(out & (2**64 - 1), np.uint64)
        if len(own) >= sizes.least * heavy:
            step = sizes.step(len(own))
            for s in (step, step - 1)[:1 + (step > 0)]:
                yield from _listed(own, mixed, *sizes.cuts(s))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            batch = batch.filter(pa.array(may_contain(firsts, _unsigned(batch["id_hash"]))))
            if not len(batch):
                continue
            found = [np.concatenate([*keys(s), s[:0]]) if len(s) else s
                     for s in _sets(batch, size)]
            row = np.repeat(np.arange(len(found)), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(mix(np.concatenate(found)).view(np.int64)),
                 batch["doc_id"].take(pa.array(row))],
                ["key", "doc_id"])

    return run


def _whole_sets(size: int, wanted: np.ndarray):
    """Rows (doc_id, shingles) of the documents that ``wanted`` lets through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            batch = batch.filter(pa.array(may_contain(wanted, _unsigned(batch["id_hash"]))))
            if len(batch):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array([s.tobytes() for s in _sets(batch, size)],
                                               pa.binary())], ["doc_id", "shingles"])

    return run


def _unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


def _links(threshold: float):
    """For the sets of a family, or of two parts of it: rows (doc_id, hub, links). ``hub`` is a
    set reached by links, the same for all that reach each other; ``links`` counts documents."""
    least = Fraction(str(threshold))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id").combine_chunks()
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        part, copies = table["part"].to_numpy(), table["copies"].to_numpy()
        across = part.min() != part.max()
        n = np.array([len(s) for s in sets])
        grams = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), n)
        order = np.argsort(grams, kind="stable")
        begins = np.concatenate([[True], grams[order][1:] != grams[order][:-1]])
        opens = np.append(np.flatnonzero(begins), len(grams))
        of = np.empty(len(grams), np.int64)
        of[order] = np.cumsum(begins) - 1
        listed, at = owner[order], np.concatenate([[0], np.cumsum(n)])
        hub, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
        for k in range(len(sets)):
            lists = of[at[k]:at[k + 1]]
            length = opens[lists + 1] - opens[lists]
            skip = np.repeat(opens[lists] - np.concatenate([[0], np.cumsum(length)[:-1]]), length)
            shared = np.bincount(listed[np.arange(len(skip)) + skip], minlength=len(sets))
            linked = least.denominator * shared >= least.numerator * (n + n[k] - shared)
            linked &= part != part[k] if across else np.arange(len(sets)) != k
            links[k] = copies[linked].sum()
            near = np.unique(hub[linked])
            if len(near):
                low = min(hub[k], near[0])
                hub[np.isin(hub, np.append(near, hub[k]))] = low
        return pa.table({"doc_id": table["doc_id"], "hub": table["doc_id"].take(pa.array(hub)),
                         "links": pa.array(links)})

    return run


def similar_documents(documents: DataFrame, threshold: float = 0.8,
                      shingle_words: int = 5) -> DataFrame:
    """All documents with the groups that similarity connects, as :func:`linked_documents` returns
    them. No link is missed."""

    def keys(classes: DataFrame, firsts: np.ndarray):
        counts = {r[0]: r[1] for r in classes.filter(F.col("n_shingles") <= 2 * MOST_LIGHT)
                  .groupBy("n_shingles").count().collect()}
        heavy = Sizes(threshold).boundary(counts)
        return _meeting_keys(shingle_words, threshold, heavy, firsts)

    return linked_documents(documents, threshold, shingle_words, keys)


def linked_documents(documents: DataFrame, threshold: float, shingle_words: int,
                     keys: Callable[[DataFrame, np.ndarray], Callable]) -> DataFrame:
    """Link documents (doc_id, text) whose sets of ``shingle_words``-word n-grams have a Jaccard
    similarity of ``threshold`` or more, and find the groups that links connect.

    Only sets that share a key are compared, or are connected by others that do. ``keys`` gets the
    table of distinct sets and a filter for the ``id_hash`` of the documents that stand for them.
    It returns a function from batches (doc_id, text, id_hash) to batches (key, doc_id).

    Words are runs of other characters than white space, A-Z lower-cased; a text of fewer words is
    one n-gram. Returns one row per doc_id: ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable by links, or its own) and ``n_links`` (documents it links with). Every link found counts,
    whatever the size of a group. Texts that are null or have no word link with nothing. Repeated
    rows count once; other columns are ignored; rows without a doc_id are left out.
    """
    docs = documents.filter("doc_id is not null").select(
        "doc_id", "text", F.xxhash64("doc_id").alias("id_hash"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    each = keep(docs.select("doc_id", "text").mapInArrow(
        _summaries(shingle_words), f"doc_id {kind}, n_shingles long, low long, high long").distinct())
    same = ["n_shingles", "low", "high"]
    classes = keep(each.filter("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    firsts = key_filter(classes.select(F.xxhash64("first_id").alias("k")), "k")
    met = docs.mapInArrow(keys(classes, firsts), f"key long, doc_id {kind}")
    # Each set of a list hangs on the first one: as many rows as sets, not as pairs.
    in_list = Window.partitionBy("key").orderBy("doc_id")
    shared = (met.withColumn("hub", F.first("doc_id").over(in_list))
                 .filter(F.col("hub") != F.col("doc_id")))
    families = keep(connected_components(shared, "doc_id", "hub"))

    parts = families.groupBy("component").agg(
        F.ceil(F.count(F.lit(1)) / FAMILY_PART).cast("int").alias("parts"))
    # Written first: if they are few, the sets need only one shuffle.
    members = keep(families.join(parts, "component")
                   .join(classes.select(F.col("first_id").alias("node"), "copies"), "node")
                   .withColumn("part", F.expr("cast(pmod(xxhash64(node), parts) as int)")))
    wanted = key_filter(families.select(F.xxhash64("node").alias("k")), "k")
    sets = docs.mapInArrow(_whole_sets(shingle_words, wanted), f"doc_id {kind}, shingles binary")
    dealt = (members.join(sets, F.col("node") == F.col("doc_id"))
                    .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
                    .select("component", F.least("part", "other").alias("i"),
                            F.greatest("part", "other").alias("j"), "doc_id", "part", "copies",
                            "shingles"))
    linked = keep(dealt.groupBy("component", "i", "j").applyInArrow(
        _links(threshold), f"doc_id {kind}, hub {kind}, links long"))
    groups = connected_components(linked, "doc_id", "hub")
    links = linked.groupBy("doc_id").agg(F.sum("links").alias("links"))
    found = (classes.join(groups, F.col("first_id") == F.col("node"), "left")
                    .join(links, F.col("first_id") == F.col("doc_id"), "left")
                    .select(*same, F.coalesce("component", "first_id").alias("component_id"),
                            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return each.join(found, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
