"""How the sources of a corpus differ in their words, per language.

Each language gets its own ``CountVectorizer``, whose vocabulary holds every term with enough
documents. Its sparse document vectors are summed by source without ever being made dense. Sources
are then compared on blocks of terms, each by a task of its own, and the parts of their distance
are added up.

Shares of words are whole numbers, so all results are exact: with ``n`` occurrences of a term among
``total`` of all ``terms`` terms, the share is 1 + floor(10**9 * (n + 5) / (total + 5 * terms)).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackprox.llm.text_bytes import LOWER, joined, slices
from trackprox.plans.materialize import keep

#: Terms and sources that one task compares.
BLOCK_TERMS = 4096
BLOCK_SOURCES = 256
#: Bytes of terms: letters and those of non-ASCII characters.
_LETTER = np.frombuffer(bytes(range(256)), np.uint8)
_LETTER = ((_LETTER | 32) >= ord("a")) & ((_LETTER | 32) <= ord("z")) | (_LETTER >= 0x80)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, source, terms, lang_key). Each text begins with an empty term. That is in every
    document, so that no vocabulary is empty."""
    for batch in slices(batches, "text"):
        data, bounds = joined(batch["text"])
        data = LOWER[data]
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = _LETTER[data]
        edges = np.flatnonzero(np.diff(inside))
        first = np.searchsorted(edges[::2], bounds)
        size = np.insert(edges[1::2] - edges[::2], first[:-1], 0)
        words = pa.StringArray.from_buffers(
            len(size), pa.py_buffer(np.concatenate([[0], np.cumsum(size)]).astype(np.int32)),
            pa.py_buffer(data[_LETTER[data]]))
        each = pa.ListArray.from_arrays((first + np.arange(len(first))).astype(np.int32), words)
        yield pa.RecordBatch.from_arrays([batch["lang"], batch["source"], each, batch["lang_key"]],
                                         ["lang", "source", "terms", "lang_key"])


def _counts(docs: DataFrame, lang: str, min_docs: int) -> DataFrame:
    """Rows (lang, source, term, place, n) of one language: how often each source has each term of
    the vocabulary, if at all. ``place`` numbers the terms."""
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(min_docs),
                            vocabSize=2**31 - 1).fit(docs)
    words = np.array(model.vocabulary, object)
    index = np.flatnonzero(words != "")
    vocabulary = docs.sparkSession.createDataFrame(pa.table(
        {"index": index.astype(np.int32), "term": pa.array(words[index], pa.string()),
         "place": np.arange(len(index))}), "index int, term string, place long")
    vector = F.unwrap_udt("vector")
    entry = F.explode(F.arrays_zip(vector["indices"].alias("index"), vector["values"].alias("n")))
    sums = (model.transform(docs).select("source", entry.alias("e"))
                 .groupBy("source", "e.index").agg(F.sum(F.col("e.n").cast("long")).alias("n")))
    return keep(sums.join(vocabulary, "index").select(F.lit(lang).alias("lang"), "source", "term",
                                                      "place", "n"))


def _share(n: Column | str) -> Column:
    above = (F.lit(10**9).cast("decimal(18,0)") * (F.col(n) + 5).cast("decimal(20,0)"))
    return F.call_function("div", above, (F.col("total") + 5 * F.col("terms")).cast(
        "decimal(20,0)")) + 1


def _distances(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Rows (source, other, part of their distance) for a block of terms and of sources. A row
    without a place has the share of terms that the source lacks."""
    all_terms = table.filter(pc.is_null(table["place"])).sort_by("source").combine_chunks()
    sources, part = all_terms["source"], all_terms["part"].to_numpy()
    shares = np.repeat(all_terms["share"].to_numpy()[:, None], all_terms["width"][0].as_py(), 1)
    own = table.filter(pc.is_valid(table["place"]))
    row = pc.index_in(own["source"], sources).to_numpy()
    shares[row, own["place"].to_numpy()] = own["share"].to_numpy()
    across = key[2] != key[3]
    one, two, apart = [], [], []
    for k in range(len(part) - 1):
        others = np.arange(k + 1, len(part))
        others = others[part[others] != part[k]] if across else others
        one.append(np.full(len(others), k))
        two.append(others)
        apart.append(np.abs(shares[others] - shares[k]).sum(1))
    one, two, apart = (np.concatenate([*x, np.zeros(0, np.int64)]) for x in (one, two, apart))
    return pa.table({"lang": pa.repeat(table["lang"][0], len(one)),
                     "source": sources.take(pa.array(one)), "other": sources.take(pa.array(two)),
                     "value": pa.array(apart, pa.int64())})


def _pairs(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Rows (lang, source, item, value): the distance of each source to each other one."""
    sizes = groups.groupBy("lang").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_SOURCES).cast("int").alias("parts"))
    parted = groups.join(sizes, "lang").withColumn(
        "part", F.expr("cast(pmod(xxhash64(source), parts) as int)"))
    first = F.col("block") * BLOCK_TERMS
    without = parted.withColumn("block", F.explode(F.expr(
        f"sequence(0L, greatest(terms - 1, 0L) div {BLOCK_TERMS})"))).select(
        "lang", "source", "part", "parts", "block", F.lit(None).cast("long").alias("place"),
        F.when(F.col("terms") > 0, _share("none")).otherwise(0).alias("share"),
        F.least(F.col("terms") - first, F.lit(BLOCK_TERMS)).alias("width"))
    having = counts.join(parted, ["lang", "source"]).select(
        "lang", "source", "part", "parts", F.expr(f"place div {BLOCK_TERMS}").alias("block"),
        (F.col("place") % BLOCK_TERMS).alias("place"), _share("n").alias("share"),
        F.lit(None).cast("long").alias("width"))
    dealt = without.unionByName(having).withColumn(
        "with", F.explode(F.expr("sequence(0, parts - 1)"))).withColumns(
        {"i": F.least("part", "with"), "j": F.greatest("part", "with")})
    apart = dealt.groupBy("lang", "block", "i", "j").applyInArrow(
        _distances, "lang string, source string, other string, value long").groupBy(
        "lang", "source", "other").agg(F.sum("value").alias("value"))
    ways = F.explode(F.array(F.struct(F.col("source"), F.col("other").alias("item")),
                             F.struct(F.col("other").alias("source"), F.col("source").alias("item"))))
    return apart.select("lang", ways.alias("way"), "value").select("lang", "way.*", "value")


def source_divergence(documents: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """How far the sources of each language are apart, and which terms set a source apart.

    ``documents`` has text, lang and source; a null is an empty string, other columns are ignored
    and repeated rows count again. Terms are runs of letters (A-Z as lower case) and non-ASCII
    characters; those in ``min_docs`` documents of a language are compared.

    Returns lang, source, part, item, value, rank. In part ``pair``, ``item`` is each other source of
    the language and ``value`` the sum of differences of all terms' shares, 0 without terms. In
    part ``term``, ``item`` is a term with a larger share in the source than in the whole language
    and ``value`` the difference; the ``top_terms`` largest are given. Ranks go by value, descending,
    then item. Without documents there are no rows.
    """
    filled = documents.select(*[F.coalesce(c, F.lit("")).alias(c)
                                for c in ("text", "lang", "source")])
    docs = keep(filled.withColumn("lang_key", F.xxhash64("lang")).mapInArrow(
        _terms, "lang string, source string, terms array<string>, lang_key long"), "lang_key")
    each = keep(docs.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n_docs")))
    langs = each.groupBy("lang").agg(F.sum("n_docs").alias("n_docs"),
                                     F.first(F.xxhash64("lang")).alias("key"))
    # One model for each language, whatever the number of documents.
    found = [_counts(docs.filter((F.col("lang_key") == r.key) & (F.col("lang") == r.lang)), r.lang,
                     min_docs) for r in langs.filter(F.col("n_docs") >= min_docs).collect()]
    none = docs.sparkSession.createDataFrame(
        [], "lang string, source string, term string, place long, n long")
    counts = reduce(DataFrame.unionByName, found, none)

    by_lang = counts.groupBy("lang", "term", "place").agg(F.sum("n").alias("n"))
    terms = by_lang.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"),
                                        F.sum("n").alias("total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = keep(each.join(totals, ["lang", "source"], "left")
                      .join(terms.select("lang", "terms"), "lang", "left").fillna(0)
                      .withColumn("none", F.lit(0)))
    usual = by_lang.join(terms, "lang").select("lang", "term", _share("n").alias("usual"))
    telling = (counts.join(groups, ["lang", "source"])
                     .select("lang", "source", "term", _share("n").alias("share"))
                     .join(usual, ["lang", "term"])
                     .select("lang", "source", F.col("term").alias("item"),
                             (F.col("share") - F.col("usual")).alias("value"))
                     .filter(F.col("value") > 0))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value",
        F.row_number().over(order).alias("rank"))
    return ranked(_pairs(groups, counts), "pair").unionByName(
        ranked(telling, "term").filter(F.col("rank") <= top_terms))
