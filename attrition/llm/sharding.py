"""Cutting a table into contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.running_totals import with_running_totals
from attrition.sources.work import stage

SHARDS = 16


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and place of every document: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    Documents stay in order of ``doc_id``. With the bytes before each one known, the
    table is cut at equal distances; a document goes where its middle lies, so no
    shard is off by more than one document. The size is the text's length in UTF-8 and one
    byte for its end; a null text counts as empty. ``slot`` numbers the
    documents of a shard from 0. Null and repeated ids are placed like others.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = with_running_totals(sized, [], ["doc_id", "text_crc32", "size"], "size", "before", "index")
    shard = F.expr(f"int(((2 * before + size) * {shards}) div (2 * before_all))")
    placed = stage(placed.withColumn("shard", shard), name="shards")
    first = placed.groupBy("shard").agg(F.min("index").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(  # one row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("index") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the rows of ``docs`` to a new folder, one subfolder per shard, each in order. ``doc_id`` must be unique."""
    placed = assign_shards(docs, shards).select("doc_id", "shard", "slot")
    rows = docs.join(placed, "doc_id").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    rows.write.mode("error").partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, source: str) -> DataFrame:
    """Shards of the whole table ``documents``, balanced by bytes."""
    placed = assign_shards(spark.read.parquet(f"{source}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
