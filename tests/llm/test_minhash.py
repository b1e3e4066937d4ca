"""Fingerprints and near-duplicate groups against exact similarities."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from trackprox.llm import minhash

SCHEMA = "doc_id long, text string, fingerprint int, key string, component_id string"
ODD = [None, "", " \n", "One", "one", "É 字", "a b c d", "a b c d e", "word " * 600_000]


def words(n, seed):
    pick = random.Random(seed)
    return [f"w{pick.randrange(500)}" for _ in range(n)]


def grams(text, size=5):
    w = (text or "").lower().split()
    return {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()


@pytest.fixture(scope="module")
def texts():
    out = list(ODD)
    for k in range(8):
        base = words(200, k)
        out.append(" ".join(base))
        for changed in (2, 10, 100):
            out.append(" ".join(base[:-changed] + words(changed, 100 + k)))
    return out + out[9:12]


def test_likeness_estimates_similarity(texts):
    found = minhash.signatures(pa.array(texts))
    sets = [grams(t) for t in texts]
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a] and sets[b]]
    exact = np.array([len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs])
    near = minhash.likeness(*(found[list(x)] for x in zip(*pairs)))
    assert np.abs(near - exact).max() < 0.25 and np.abs((near - exact).mean()) < 0.01
    assert (found[3] == found[4]).all() and (found[:3] == 0xFFFF).all()
    assert (minhash.signatures(pa.array(texts[5:])) == found[5:]).all()


def test_fingerprint_column(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, "k", "c") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.fingerprint for r in minhash.with_fingerprint(docs).collect()}
    expected = minhash.as_text(minhash.signatures(pa.array(texts))).to_pylist()
    assert found == dict(enumerate(expected)) and len(expected[0]) == 256
    assert minhash.with_fingerprint(docs.limit(0)).collect() == []


def test_groups_equal_all_pairs(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, "k", "c") for i, t in enumerate(texts)], SCHEMA)
    sets, group = [grams(t) for t in texts], list(range(len(texts)))
    link = lambda a, b: bool(a and b) and 10 * len(a & b) >= 8 * len(a | b)
    for a in range(len(sets)):
        for b in range(a):
            if link(sets[a], sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    want = [(i, len(s), group[i], sum(link(s, o) for k, o in enumerate(sets) if k != i))
            for i, s in enumerate(sets)]
    assert sorted(map(tuple, minhash.near_duplicates(docs).collect())) == want
    assert minhash.near_duplicates(docs.limit(0)).collect() == []
