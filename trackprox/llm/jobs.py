"""Ready-to-run corpus jobs over a folder of tables, each (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprox.llm.collocations import collocations
from trackprox.llm.decontamination import benchmark_overlap
from trackprox.llm.language_id import identify
from trackprox.llm.language_id import learn as learn_languages
from trackprox.llm.metric_tree import top_products
from trackprox.llm.ngram_join import similar_documents
from trackprox.llm.piece_codec import decode, encode, load_pieces
from trackprox.llm.secret_ledger import BASE_KINDS, scan
from trackprox.llm.source_divergence import source_divergence
from trackprox.llm.suffix_dedup import without_repeats
from trackprox.llm.suffix_tree_lm import score_texts
from trackprox.llm.token_records import read_summary, write_records
from trackprox.llm.toxicity import labelled_texts
from trackprox.llm.toxicity import learn as learn_toxicity
from trackprox.llm.toxicity import score as score_toxicity
from trackprox.plans.materialize import new_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeat 13-word passages of the benchmark, and of which items.

    A document is contaminated if at least a twentieth of its words do.
    """
    found = benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 or more on 3-word n-grams."""
    found = similar_documents(table(spark, folder, "documents"), threshold=0.9, shingle_words=3)
    return found.select("doc_id", "n_shingles", "component_id", "n_links")


def _remainder(divisor: int) -> Column:
    """By which a document belongs to the held-out part of a job that learns."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; one in four is held out from learning."""
    docs = table(spark, folder, "documents")
    found = identify(docs.select("doc_id", "text"), learn_languages(docs.filter(_remainder(4) != 2)))
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score",
                        "phrase_length")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by kind and place, from a ledger that starts empty."""
    found = scan(table(spark, folder, "documents").select("doc_id", "text"),
                 new_folder(spark, "ledger"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(
        ":", f["kind"], f["start"], f["end"])), ",")
    base = F.filter("findings", lambda f: f["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text again."""
    pieces = load_pieces()
    docs = table(spark, folder, "documents").select("doc_id", "text")
    back = F.coalesce("decoded", F.lit("")) == F.coalesce("text", F.lit(""))
    return decode(encode(docs, pieces), pieces).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), back.alias("round_trip"),
        "piece_ids")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to record files and return what these hold."""
    out = new_folder(spark, "records")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_summary(write_records(table(spark, folder, "documents"), out, tokenizer), out)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is; one in three is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "toxic").filter(_remainder(3) != 1)
    grammar = learn_toxicity(labelled_texts(docs, labels))
    return score_toxicity(docs, grammar).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "matched")


def exact_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, the ten others with the largest inner product."""
    vectors = table(spark, folder, "embeddings").filter(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    whole = vectors.select("vec_id", F.transform(
        "embedding", lambda x: F.floor(1024 * x.cast("double"))).alias("v"))
    return top_products(whole, whole.filter("vec_id % 100 = 0").withColumnRenamed(
        "vec_id", "query_id"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely the text of every document is; one in seven is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return score_texts(docs, docs.filter(_remainder(7) != 2)).select(
        "doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when all repeated strings of 200 bytes are removed."""
    found = without_repeats(table(spark, folder, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return found.select("doc_id", "n_bytes", gone.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return collocations(table(spark, folder, "documents"), longest=5, least=100, top=2000)


def source_divergence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and by which terms."""
    return source_divergence(table(spark, folder, "documents"), min_docs=30, top_terms=50)
