"""Finding secrets in every version of every file, each distinct content scanned once.

A ledger holds what was found in each content (a blob, named by its SHA-256) under
each version of the rules. A run scans only blobs that the ledger does not hold for
the present rules, adds them, and joins the findings back to all rows with that
content. Scanning the same files again, or more versions of them, costs no rescan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.sources.work import stage, work_root

#: Kind, pattern, group that must be long enough, and its least length; in the order in which findings are listed.
RULES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RULES_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]
LEDGER = "blob string, findings array<struct<start: int, rank: int, end: int>>, rules string"


def rule_findings(text: str, rank: int) -> Column:
    """Matches of one rule in a text column: start, rank of the rule and end, in code points."""
    _, pattern, group, least = RULES[rank]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What lies between the matches tells where they are: each begins after all that comes before it.
    between = F.transform(F.split(text, pattern), F.char_length)
    nothing = F.array().cast("array<struct<start: int, rank: int, end: int>>")
    placed = F.aggregate(
        F.arrays_zip(found.alias("match"), between.alias("gap")), F.struct(F.lit(0).alias("at"), nothing.alias("spans")),
        lambda so_far, x: F.struct(
            (so_far["at"] + x["gap"] + F.coalesce(F.char_length(x["match"]), F.lit(0))).alias("at"),
            F.when(F.char_length(F.regexp_extract(x["match"], pattern, group)) >= least, F.concat(so_far["spans"], F.array(F.struct(
                (so_far["at"] + x["gap"]).alias("start"), F.lit(rank).alias("rank"),
                (so_far["at"] + x["gap"] + F.char_length(x["match"])).alias("end"))))).otherwise(so_far["spans"]).alias("spans")),
        lambda done: done["spans"])
    return F.when(F.rlike(text, F.lit(pattern)), placed).otherwise(nothing)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """What the ledger holds for the present rules; nothing if it does not exist yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], LEDGER).drop("rules")
    return spark.read.schema(LEDGER).parquet(path).where(F.col("rules") == RULES_VERSION).drop("rules")


def scan(versions: DataFrame, key: str, ledger: str) -> DataFrame:
    """Findings of every row of ``versions``: ``key``, ``blob`` and ``findings`` in order of start and rule.

    Every row has its own result, also where ``key`` is null or repeated. ``text`` is
    scanned, a null text as an empty one. ``ledger`` is a folder on shared storage that grows with new blobs.
    """
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    hashed = versions.select(F.col(key), F.sha2(text, 256).alias("blob"), text.alias("text"))
    blobs = stage(hashed.select(key, "blob"), name="blobs")
    unseen = blobs.join(read_ledger(spark, ledger), "blob", "left_anti").groupBy("blob").agg(F.min(key).alias(key))
    one = unseen.select(F.col("blob").alias("_blob"), F.col(key).alias("_key"))
    texts = hashed.join(one, (F.col("blob") == F.col("_blob")) & F.col(key).eqNullSafe(F.col("_key")))
    findings = F.array_sort(F.concat(*[rule_findings("text", k) for k in range(len(RULES))]))
    texts.select("blob", findings.alias("findings"), F.lit(RULES_VERSION).alias("rules")).write.mode("append").partitionBy("rules").parquet(ledger)
    known = read_ledger(spark, ledger).groupBy("blob").agg(F.first("findings").alias("findings"))  # runs at the same time may add a blob twice
    return blobs.join(known, "blob").select(key, "blob", "findings")


def listed(findings: str = "findings") -> Column:
    """Findings as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(kind) for kind, *_ in RULES])
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", F.get(kinds, x["rank"]), x["start"], x["end"])), ",")


def secrets_in_documents(spark: SparkSession, source: str) -> DataFrame:
    """Secrets in every row of ``documents``, with a ledger kept for this source."""
    found = scan(spark.read.parquet(f"{source}/documents.parquet"), "doc_id", f"{work_root(spark, source)}/secret-ledger")
    ranks = F.transform("findings", lambda x: x["rank"])
    counts = [(F.size("findings") - F.size(F.array_remove(ranks, k))).cast("long").alias(f"n_{kind}") for k, (kind, *_) in enumerate(RULES)]
    return found.select("doc_id", *counts, F.sha2(listed(), 256).alias("base_sha256"), listed().alias("spans"))
