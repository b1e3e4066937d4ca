"""Phrase mining against a version that counts every phrase of every length by itself."""

from __future__ import annotations

import random
import re
from collections import Counter

from trackprox.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, n long, score string, phrase string"


def by_counting(rows, longest, least, top):
    found = []
    for lang in {r[2] or "und" for r in rows}:
        f, n = Counter(), 0
        for _, text, own, *_ in rows:
            if (own or "und") != lang:
                continue
            low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                f.update(tuple(words[i:i + m]) for m in range(1, longest + 1)
                         for i in range(len(words) - m + 1))
        held = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + m] for p in held for m in range(2, len(p)) for i in range(len(p) - m + 1)
                  if f[p[i:i + m]] == f[p]}
        scored = []
        for p, a in held.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                     for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, k, p.decode(), -a, l, r, n, -s)
                  for k, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def made_up_rows():
    pick = random.Random(5)
    rows = []
    for i in range(120):
        words = [pick.choice(["New York", "new", "York", "é", "É", "in the\tend", "a", "b", "字"])
                 for _ in range(pick.randrange(60))]
        text = "".join(w + pick.choice([" ", " ", " ", "  ", ". ", ",", "\n", "\x0b", "\x00 "])
                       for w in words)
        rows.append((i, text, pick.choice(["en", "fr", None]), 1, "x", "y"))
    long = (200, "one two three four five six seven " * 5000, "en", 1, "x", "y")
    return [*rows, *rows[:9], long, (201, None, "en", 1, "x", "y"), (202, " . ", "xx", 1, "x", "y"),
            (203, "a a a a a a a a a a a a a a a a a a", "de", 1, "x", "y")]


def test_equal_counts_of_every_phrase(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    for longest, least, top in ((5, 12, 50), (3, 5, 2000), (2, 30, 3)):
        found = collocations(docs, longest, least, top)
        assert sorted(map(tuple, found.collect())) == by_counting(rows, longest, least, top)


def test_words_without_a_short_code(spark, monkeypatch):
    monkeypatch.setattr("trackprox.llm.collocations.CODED", 3)
    rows = made_up_rows()
    found = collocations(spark.createDataFrame(rows, SCHEMA), 4, 8, 100)
    assert sorted(map(tuple, found.collect())) == by_counting(rows, 4, 8, 100)


def test_products_beyond_64_bits(spark):
    from pyspark.sql import functions as F

    from trackprox.llm.collocations import _times
    big = 10 ** 13
    row = spark.range(1).select(_times(1000, F.lit(big), F.lit(big + 1)).alias("x")).first()
    assert int(row.x) == 1000 * big * (big + 1)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([(1, None, None, 1, "", "")], SCHEMA)).collect() == []
