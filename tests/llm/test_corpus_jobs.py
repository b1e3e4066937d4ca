"""The ready-to-run corpus jobs and the pipeline's stages on tables that the tests make up."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from trackprox.llm import jobs, token_records

TABLES = {"documents": "doc_id long, text string, lang string, source string, n_chars int",
          "benchmark": "item_id long, text string", "labels": "doc_id long, quality int, toxic int",
          "embeddings": "vec_id long, embedding array<float>"}
JOBS = ["benchmark_decontamination", "exact_top_products", "language_identification",
        "ngram_jaccard_join", "phrase_collocations", "piece_encoding", "repeated_text_removal",
        "secret_scan", "source_divergence_audit", "text_scores", "token_records", "toxicity_scores"]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_give_no_rows(spark, empty, name):
    assert getattr(jobs, name)(spark, empty).collect() == []


def test_pipeline_over_an_empty_table(spark, empty):
    assert corpus_pipeline.run(spark, empty).collect() == []


def prose(n, seed):
    pick = random.Random(seed)
    return " ".join(pick.choice(["the", "harbour", "vessel", "arrived", "late", "with", "cargo", "and",
                                 "crew", "slowly", "under", "heavy", "rain"]) for _ in range(n))


def test_stages_keep_clean_documents(spark, tmp_path):
    passage = prose(40, 99)
    # Made up for the test, the credential too.
    texts = [prose(80, 1), prose(80, 1) + " again", prose(90, 2), None, "12 -- 34",
             prose(60, 3) + " " + passage, prose(70, 4) + " token = abcd1234efgh5678 " + prose(9, 5)]
    # Columns named like those that stages add.
    docs = spark.createDataFrame(
        [(i, t, "en", "s", len(t or ""), f"f{i}", i, "l") for i, t in enumerate(texts)],
        TABLES["documents"] + ", findings string, score int, lang_pred string")
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], TABLES["benchmark"]).write.parquet(
        f"{folder}/benchmark.parquet")
    kept = [{0, 1, 2, 5, 6}, {0, 2, 5, 6}, {0, 2, 6}, {0, 2, 6}, {0, 2, 6}]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, kept, strict=True):
        before, docs = docs, stage(spark, docs, folder)
        rows = {r.doc_id: r for r in docs.collect()}
        assert rows.keys() == ids, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.schema == before.schema
            assert all(r.findings == f"f{i}" and r.score == i for i, r in rows.items())
        if name == "secret scan":
            assert "abcd1234" not in rows[6].text and rows[0].text == texts[0]
            assert rows[6].n_chars == len(rows[6].text)
    assert all(len(r.piece_ids) > 50 for r in rows.values())
    assert corpus_pipeline.run(spark, folder).count() == 3


def test_special_tokens_are_encoded_as_the_library_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|><|endoftext|>y  <|endoftext|>", "a b"]
    found = token_records.Tokens(open(path, encoding="utf-8").read(), 0)
    for text, ids in zip(texts, found.encode(texts)):
        want = plain.encode(text, add_special_tokens=False).ids + [0]
        assert list(memoryview(ids).cast("H" if found.kind == "<u2" else "I")) == want
