"""Near-duplicate embeddings with the same label, by random-hyperplane hashing.

The signs of a vector's products with random planes name its bucket in each of
several tables; vectors a few degrees apart share a bucket in one of them almost
surely. Vectors in a bucket are compared exactly, in blocks. A pair that meets in
several tables counts in the first one only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.components import connected_components
from attrition.sources.work import stage

COSINE = 0.98
#: Chance to miss a pair at exactly the least cosine.
MISSED = 1e-4
#: Vectors of a bucket that are compared in one go; larger buckets are dealt out in pairs of blocks.
BLOCK = 512


def table_sizes(rows: int, cosine: float = COSINE, missed: float = MISSED) -> tuple[int, int]:
    """Planes per table and number of tables: buckets stay small as rows grow, and a near pair is missed as rarely."""
    planes = min(30, max(8, math.ceil(math.log2(max(rows, 2))) - 4))
    together = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(missed) / math.log(1 - together))


def distinct_vectors(embeddings: DataFrame) -> DataFrame:
    """Comparable vectors, equal ones with the same label as one row: ``doc``, ``label``, ``embedding``, ``copies``.

    Left out are null labels and vectors, zero vectors, and null or non-finite components.
    """
    usable = embeddings.where(
        "label is not null and embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))"
        " and exists(embedding, x -> x <> 0)")
    return usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("doc"), F.count(F.lit(1)).alias("copies"))


def with_signatures(vectors: DataFrame, planes: int, tables: int, seed: int = 11) -> DataFrame:
    """``doc``, ``label``, ``copies``, ``embedding`` and its bucket in each table, ``signature``."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(x, dtype=np.float64) for x in batch.column(3).to_pylist()]
            found = np.empty((len(rows), tables), dtype=np.int64)
            sizes = np.array([len(r) for r in rows])
            for size in np.unique(sizes):
                normals = np.random.default_rng([seed, int(size)]).normal(size=(int(size), tables * planes))
                same = np.flatnonzero(sizes == size)
                signs = (np.stack([rows[i] for i in same]) @ normals > 0).reshape(len(same), tables, planes)
                found[same] = signs @ (1 << np.arange(planes)) + (int(size) << planes)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * tables, pa.int32()), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "signature"])

    kind = vectors.schema["label"].dataType.simpleString()
    return vectors.select("doc", "label", "copies", "embedding").mapInArrow(
        signed, f"doc long, label {kind}, copies long, embedding array<float>, signature array<long>")


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Join batches so that rows with equal first ``keys`` columns, which follow each other, stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns[:keys]]
        changes = np.zeros(max(batch.num_rows - 1, 0), dtype=bool)
        for c in columns:
            changes |= c[1:] != c[:-1]
        cuts = np.flatnonzero(changes)
        if len(cuts):
            last = int(cuts[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = [batch.slice(last)]
        elif batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def near_pairs(signed: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per vector and bucket: ``doc``, ``partners`` (near vectors first met there, copies counted) and one ``link``.

    The links of a bucket connect what its near pairs connect.
    """
    buckets = signed.select("doc", "label", F.posexplode("signature").alias("table", "bucket"))
    blocks = buckets.groupBy("label", "table", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumn(
        "blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    dealt = buckets.join(blocks, ["label", "table", "bucket"]).withColumn("block", F.pmod(F.xxhash64("doc"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("doc", "table", "block", F.xxhash64("label", "table", "bucket").alias("key"), (
        F.least("block", "other") * F.lit(1 << 31) + F.greatest("block", "other")).alias("pair"))
    rows = dealt.join(signed.select("doc", "copies", "embedding", "signature"), "doc").select(
        "key", "pair", "table", "block", "doc", "copies", "embedding", "signature")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(batches, 2):
            key, pair, table, block, doc, copies = (group.column(i).to_numpy() for i in range(6))
            vectors = np.array(group.column(6).to_pylist(), dtype=object)
            signature = np.stack(group.column(7).to_pylist())
            start = np.concatenate(([0], np.flatnonzero((key[1:] != key[:-1]) | (pair[1:] != pair[:-1])) + 1, [len(key)]))
            partners, root = np.zeros(len(key), np.int64), np.arange(len(key))
            for lo, hi in zip(start[:-1], start[1:], strict=True):
                if hi - lo < 2:
                    continue
                x = np.array(vectors[lo:hi].tolist(), dtype=np.float64)
                x /= np.linalg.norm(x, axis=1)[:, None]
                near = x @ x.T >= cosine
                np.fill_diagonal(near, False)
                if pair[lo] >> 31 != pair[lo] & ((1 << 31) - 1):
                    near &= block[lo:hi, None] != block[None, lo:hi]
                if not near.any():
                    continue
                first = near.copy()
                for t in range(table[lo]):
                    first &= signature[lo:hi, t, None] != signature[None, lo:hi, t]
                partners[lo:hi] = first @ copies[lo:hi]
                a, b = np.nonzero(near)
                label = np.arange(hi - lo)
                while True:
                    lower = label.copy()
                    np.minimum.at(lower, a, label[b])
                    if (lower == label).all():
                        break
                    label = lower
                root[lo:hi] = lo + label
            keep = (partners > 0) | (root != np.arange(len(key)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[keep]), pa.array(partners[keep]), pa.array(doc[root][keep])], names=["doc", "partners", "link"])

    return rows.repartition("key", "pair").sortWithinPartitions("key", "pair").mapInArrow(compared, "doc long, partners long, link long")


def near_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links and groups of all rows: ``vec_id``, ``n_links``, ``component_id``, ``kept`` (the first of its group).

    ``vec_id`` must be unique. Only vectors with equal labels and of equal length are
    compared, in double precision. Vectors that cannot be compared, and those of
    :func:`distinct_vectors`, have no links and are groups of their own.
    """
    vectors = stage(distinct_vectors(embeddings), name="vectors")
    signed = stage(with_signatures(vectors, *table_sizes(vectors.count(), cosine)), name="signed")
    met = stage(near_pairs(signed, cosine), name="met")
    links = met.groupBy("doc").agg(F.sum("partners").alias("partners"))
    groups = connected_components(met, "doc", "link")
    known = vectors.join(links, "doc", "left").join(groups, F.col("doc") == F.col("node"), "left").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
        (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "doc").alias("component_id"))
    rows = embeddings.select("vec_id", "label", "embedding")
    placed = rows.join(known, (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")), "left")
    return placed.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups of the whole table ``embeddings``."""
    return near_vectors(spark.read.parquet(f"{source}/embeddings.parquet"))
