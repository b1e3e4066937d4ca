"""From raw documents to token ids: each stage works on what the one before kept.

Stages take (spark, docs, folder) and return a table; all but the last return the columns of
``docs``. Between stages the table is written as Parquet and read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprox.llm.decontamination import benchmark_overlap, contaminated
from trackprox.llm.jobs import table
from trackprox.llm.language_id import identify, learn
from trackprox.llm.ngram_join import similar_documents
from trackprox.llm.piece_codec import encode, load_pieces
from trackprox.llm.secret_ledger import redacted, scan
from trackprox.plans.materialize import keep, new_folder


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without those in ``dropped``. The ids are written first, so Spark knows their size
    and need not shuffle the texts if they are few."""
    return docs.join(keep(dropped.select("doc_id")), "doc_id", "left_anti").select(*docs.columns)


def _aside(docs: DataFrame, *names: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with columns of these names renamed, and a function that brings back those of ``docs``
    after a stage has used the names for its own."""
    own = {c: f"__own_{c}" for c in names if c in docs.columns}
    back = {new: c for c, new in own.items()}
    return docs.withColumnsRenamed(own), lambda found: found.drop(*names).withColumnsRenamed(
        back).select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter."""
    kept, restored = _aside(docs, "lang_pred", "score", "phrase_length")
    return restored(identify(kept, learn(docs)).filter("lang_pred <> 'und'"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by a similarity of 0.8 on 5-word n-grams, keep the smallest doc_id."""
    copies = similar_documents(docs, threshold=0.8, shingle_words=5).filter(
        F.col("component_id") != F.col("doc_id"))
    return _without(docs, copies)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark passages in a twentieth of their words or more."""
    found = benchmark_overlap(docs, table(spark, folder, "benchmark"))
    return _without(docs, found.filter(contaminated()))


def secrets_redacted(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document, with its secrets replaced."""
    kept, restored = _aside(docs, "findings")
    found = scan(kept, new_folder(spark, "ledger")).withColumn("text", redacted())
    return restored(found.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return encode(docs, load_pieces()).drop("text")


STAGES = [
    ("language identification", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", no_benchmark_passages),
    ("secret scan", secrets_redacted),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, folder))
    return docs
