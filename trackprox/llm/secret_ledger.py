"""Secret scans with a ledger of content that has been scanned before.

A text is known by its SHA-256, so every version of a document is scanned once, however many
documents hold it and however often the scan runs. The ledger has a row per blob, rule and rule
version with the spans found; a changed rule gets a new version and only that rule runs again.
All work is done by Spark's own functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackprox.plans.materialize import keep


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                      r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", 1, "AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, "[0-9a-f]{32,}"),
    Rule("private_key", 1, "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
#: The kinds that every scan reports; the others come on top.
BASE_KINDS = ("assign", "access", "hex")

_SPANS = "array<struct<start:long,end:long>>"
LEDGER_SCHEMA = f"blob string, kind string, version int, spans {_SPANS}"


def blob_id(text: str = "text") -> Column:
    """The content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def _spans(text: Column, rule: Rule) -> Column:
    """Where ``rule`` matches, in characters. The text between matches gives their places."""
    pattern = F.lit(rule.pattern)
    between = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    matches = F.arrays_zip(between.alias("before"), whole.alias("whole"), judged.alias("judged"))
    none = F.lit(None).cast(_SPANS)
    start = lambda a, m: a["at"] + F.length(m["before"])
    placed = F.aggregate(
        F.filter(matches, lambda m: m["whole"].isNotNull()),
        F.struct(F.lit(0).cast("long").alias("at"), F.coalesce(none, F.array().cast(_SPANS))
                 .alias("spans")),
        lambda a, m: F.struct(
            (start(a, m) + F.length(m["whole"])).alias("at"),
            F.when(F.length(m["judged"]) >= rule.least, F.concat(a["spans"], F.array(F.struct(
                start(a, m).alias("start"), (start(a, m) + F.length(m["whole"])).alias("end")))))
            .otherwise(a["spans"]).alias("spans")))
    return F.when(text.rlike(rule.pattern), placed["spans"]).otherwise(F.array().cast(_SPANS))


def scan_unseen(documents: DataFrame, ledger: DataFrame,
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows: texts of ``documents`` (doc_id, text) that a rule has not seen yet."""
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    wanted = F.array(*[F.concat_ws(":", F.lit(r.kind), F.lit(r.version)) for r in rules])
    done = ledger.groupBy("blob").agg(
        F.collect_set(F.concat_ws(":", "kind", "version")).alias("done"))
    # One document stands for all with the same text.
    blobs = (docs.select("doc_id", blob_id().alias("blob")).groupBy("blob")
                 .agg(F.min("doc_id").alias("from_id")).join(done, "blob", "left")
                 .withColumn("due", F.array_except(wanted, F.coalesce(
                     "done", F.array().cast("array<string>")))).filter(F.size("due") > 0))
    texts = docs.join(blobs, docs["doc_id"].eqNullSafe(blobs["from_id"])
                      & (blob_id() == blobs["blob"]))
    found = F.array(*[F.struct(
        F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
        F.when(F.array_contains("due", f"{r.kind}:{r.version}"), _spans(F.col("text"), r))
        .alias("spans")) for r in rules])
    return (texts.select("blob", F.explode(found).alias("f")).select("blob", "f.*")
                 .filter("spans is not null").distinct())


def findings(documents: DataFrame, ledger: DataFrame,
             rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``documents`` (doc_id, text) with ``findings`` (replaced, if there is one), an array of {start, rank, end,
    kind} in order of place: what the ledger knows of their texts under the given rules."""
    current = F.create_map(*[x for k, r in enumerate(rules) for x in (
        F.lit(f"{r.kind}:{r.version}"), F.lit(k))])
    spans = (ledger.withColumn("rank", current[F.concat_ws(":", "kind", "version")])
                   .filter("rank is not null")
                   .select("blob", "kind", "rank", F.explode("spans").alias("s")))
    # Written first: few texts have findings, so Spark need not shuffle all documents.
    by_blob = keep(spans.groupBy("blob").agg(F.array_sort(F.collect_list(F.struct(
        "s.start", "rank", "s.end", "kind"))).alias("findings")))
    return (documents.drop("findings").withColumn("__blob", blob_id())
            .join(by_blob.withColumnRenamed("blob", "__blob"), "__blob", "left").drop("__blob")
            .withColumn("findings", F.coalesce("findings", F.array().cast(
                "array<struct<start:long,rank:int,end:long,kind:string>>"))))


def scan(documents: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger in the folder ``ledger_path`` up to date and return the
    :func:`findings` of ``documents``.

    The folder is created on the first run; later runs append to it. Null and empty texts are one
    blob without findings. Repeated rows and documents with equal texts all get their findings.
    """
    spark = documents.sparkSession
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    scan_unseen(documents, ledger, rules).write.mode("append").parquet(ledger_path)
    return findings(documents, spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path), rules)


def redacted(text: str = "text", by: str = "[secret]") -> Column:
    """The text with all its ``findings`` replaced; overlapping ones count as one."""
    body = F.col(text)
    cut = F.aggregate(
        F.col("findings"), F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at")),
        lambda a, f: F.when(f["start"] >= a["at"], F.struct(
            F.concat(a["out"], body.substr((a["at"] + 1).cast("int"),
                                           (f["start"] - a["at"]).cast("int")), F.lit(by))
            .alias("out"), f["end"].alias("at")))
        .otherwise(F.struct(a["out"].alias("out"), F.greatest(a["at"], f["end"]).alias("at"))))
    rest = body.substr((cut["at"] + 1).cast("int"), F.length(body))
    return F.when(F.size("findings") > 0, F.concat(cut["out"], rest)).otherwise(body)
