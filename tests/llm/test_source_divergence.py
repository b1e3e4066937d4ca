"""The audit of sources against exact arithmetic over all pairs and terms."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from trackprox.llm import source_divergence as sd

SCHEMA = "doc_id long, text string, lang string, source string, n long, terms string, item string"


def by_counting(rows, min_docs, top):
    docs = [(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(
        c.lower() if "A" <= c <= "Z" else c for c in r[1] or "")), r[2] or "", r[3] or "")
        for r in rows]
    out = []
    for lang in {d[1] for d in docs}:
        own = [d for d in docs if d[1] == lang]
        in_docs = Counter(t for words, *_ in own for t in set(words))
        kept = [t for t, n in in_docs.items() if n >= min_docs]
        f = {s: Counter() for s in {d[2] for d in own}}
        for words, _, s in own:
            f[s].update(w for w in words if in_docs[w] >= min_docs)
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept))
                           for t in kept}
        q, p = share(sum(f.values(), Counter())), {s: share(c) for s, c in f.items()}
        for s in f:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in f if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if f[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, i.decode(), -v, k) for k, (v, i) in enumerate(found, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    vocabulary = ["The", "the", "é", "É", "don't", "x1y", "字", "und", "Ä_b", "zz"]
    out = [(i, " ".join(pick.choices(vocabulary, range(1, 11), k=pick.randrange(40))),
            pick.choice(["en", "de", None]), pick.choice(["a", "b", "c", None, "Z"]), 1, "t", "i")
           for i in range(200)]
    return [*out, *out[:5], (300, None, "en", "empty", 1, "", ""), (301, "12 --", "fr", "a", 1, "", ""),
            (302, "rare", "fr", "b", 1, "", ""), (303, "big " * 200_000, "en", "a", 1, "", "")]


def test_equal_exact_arithmetic(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    for min_docs, top in ((30, 50), (5, 3), (1, 50)):
        found = sd.source_divergence(docs, min_docs, top)
        assert sorted(map(tuple, found.collect())) == by_counting(rows, min_docs, top)


def test_blocks_of_terms_and_sources(spark, rows, monkeypatch):
    monkeypatch.setattr(sd, "BLOCK_TERMS", 3)
    monkeypatch.setattr(sd, "BLOCK_SOURCES", 2)
    found = sd.source_divergence(spark.createDataFrame(rows, SCHEMA), 2)
    assert sorted(map(tuple, found.collect())) == by_counting(rows, 2, 50)


def test_no_documents(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
