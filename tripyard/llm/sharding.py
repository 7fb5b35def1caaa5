"""Contiguous shards of nearly equal bytes, from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.corpus import read_table, saved, text_or_empty

SHARDS = 8


def balanced_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in one of ``shards`` contiguous ranges of ids.

    A document weighs the UTF-8 bytes of its text plus one (a separator), so
    null and empty texts weigh 1.  Documents are range-partitioned by id; the
    totals of the partitions give each one its starting offset, and a running
    sum inside the partition finishes the global prefix sum.  A document goes
    to the shard that holds its middle byte when the whole is cut at equal
    targets, so a shard misses its target by at most one document.

    Returns doc_id, size, text_crc32, shard and slot (position in the shard,
    without gaps from 0).  Repeated ids are ordered by size and checksum; an
    empty table gives no rows; other columns are ignored.
    """
    text = text_or_empty(text_col)
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    # Saved because range boundaries are sampled: a second evaluation could cut elsewhere.
    placed = saved(
        rows.repartitionByRange("doc_id", "size", "text_crc32").withColumn("part", F.spark_partition_id()), "shards"
    )

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"))
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("part_start"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    in_part = Window.partitionBy("part").orderBy("doc_id", "size", "text_crc32")
    before = F.col("part_start") + F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    # One row per partition, so the broadcast is bounded by the partition count.
    cut = placed.join(F.broadcast(offsets), "part").withColumn("before", before)
    # Whole numbers all through: a rounded quotient could put the last document beyond the last shard.
    middle = (F.col("before") * 2 + F.col("size")).cast("decimal(28,0)") * F.lit(shards)
    cut = cut.withColumn("middle", middle).withColumn("shard", F.expr("CAST(middle DIV (total * 2) AS INT)")).drop("middle")

    in_shard = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy("part", "shard")
        .agg(F.count("*").alias("n"))
        .select("part", "shard", F.coalesce(F.sum("n").over(in_shard), F.lit(0)).alias("slot_start"))
    )
    rank = F.row_number().over(Window.partitionBy("part", "shard").orderBy("doc_id", "size", "text_crc32"))
    # At most one row per partition and shard boundary inside it.
    return cut.join(F.broadcast(starts), ["part", "shard"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot_start") + rank - 1).alias("slot")
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight byte-balanced shards of the document table."""
    shards = balanced_shards(read_table(spark, tables_dir, "documents"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
