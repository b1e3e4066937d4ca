"""MinHash fingerprints of texts, and near-duplicate groups by bands of them.

A text is the set of its word n-grams. Universal hash functions, each a permutation of all 64-bit
values, are applied to the n-grams; a fingerprint has the smallest value for each. Two texts agree in
as large a share of their fingerprints as the Jaccard similarity of their sets, on average.

To find near-duplicates, fingerprints are cut into bands. Texts that agree in a band meet in a join,
and the exact similarity of their sets decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackprox.llm.key_filter import may_contain
from trackprox.llm.ngram_join import linked_documents
from trackprox.llm.text_bytes import NOT_SPACE, gram_hashes, mix, slices, with_columns, words_of

#: Hash functions, and how many of them make up a band: 64 bits.
PERMUTATIONS = 64
BAND = 4
#: x -> a * x + b permutes all 64-bit values, as the factors are odd.
_FACTORS, _SHIFTS = np.random.default_rng(7001).integers(
    0, 2**64, (2, PERMUTATIONS), dtype=np.uint64) | np.array([[1], [0]], np.uint64)


def signatures(texts: pa.Array, shingle_words: int = 5) -> np.ndarray:
    """The fingerprint of each text, as a row of ``PERMUTATIONS`` 16-bit numbers.

    Words are runs of other characters than white space, A-Z lower-cased. A text of fewer words is
    one n-gram; one without words (or null) has all bits set. Of each smallest value, 16 bits are
    kept; different ones agree in them once in 65,536 times.
    """
    words = words_of(texts, NOT_SPACE)
    count, grams = np.diff(words.first), np.zeros(len(words.hash), np.uint64)
    begins = words.room() >= shingle_words
    grams[begins] = gram_hashes(words.hash, shingle_words, np.flatnonzero(begins))
    for n in range(1, shingle_words):
        short = words.first[:-1][count == n]
        grams[short], begins[short] = gram_hashes(words.hash, n, short), True
    grams = grams[begins]
    some = count > 0
    at = np.concatenate([[0], np.cumsum(begins)])[words.first[:-1][some]]
    out = np.full((len(texts), PERMUTATIONS), 0xFFFF, np.uint16)
    for k in range(PERMUTATIONS if len(grams) else 0):
        least = np.minimum.reduceat(grams * _FACTORS[k] + _SHIFTS[k], at)
        out[some, k] = mix(least).astype(np.uint16)
    return out


def as_text(signature: np.ndarray) -> pa.Array:
    """Fingerprints as strings of hexadecimal digits."""
    size = 4 * PERMUTATIONS
    data = signature.astype(">u2").tobytes().hex()
    return pa.array([data[k:k + size] for k in range(0, len(data), size)], pa.string())


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The share of equal numbers in each two fingerprints: an estimate of their similarity."""
    return (one == other).mean(axis=1)


def with_fingerprint(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """``documents`` (text) with a column ``fingerprint``, equal for equal texts. A column of that
    name is replaced; repeated rows stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, as_text(signatures(batch["text"], shingle_words))],
                [*batch.schema.names, "fingerprint"])

    docs = documents.drop("fingerprint")
    return docs.mapInArrow(run, with_columns(docs, "fingerprint string"))


def near_duplicates(documents: DataFrame, threshold: float = 0.8,
                    shingle_words: int = 5) -> DataFrame:
    """Groups of documents (doc_id, text) whose sets of n-grams are similar, as
    :func:`~trackprox.llm.ngram_join.linked_documents` returns them.

    Documents are compared if they agree in one of 16 bands of 4 numbers. Every link returned is
    exact. A pair of similarity s is missed with a chance of (1 - s**4)**16: 1 in 4,600 at 0.8.
    """

    def keys(classes: DataFrame, firsts: np.ndarray):
        bands = PERMUTATIONS // BAND
        names = mix(np.arange(1, bands + 1).astype(np.uint64))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                own = batch["id_hash"].to_numpy(zero_copy_only=False).view(np.uint64)
                batch = batch.filter(pa.array(may_contain(firsts, own)))
                key = mix(signatures(batch["text"], shingle_words).view(np.uint64) + names)
                row = np.repeat(np.arange(len(batch)), bands)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.ravel().view(np.int64)), batch["doc_id"].take(pa.array(row))],
                    ["key", "doc_id"])

        return run

    return linked_documents(documents, threshold, shingle_words, keys)
