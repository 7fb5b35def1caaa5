"""Keeping the bronze table upserted as raw trip rows arrive as a stream.

Each micro-batch of text rows is joined to the probed raw-zone listing (for
file eligibility and landing time), cleaned and reduced to the latest
version per trip key within the batch.  A side table of applied versions —
one row per key with ``(landed_at, file_path, row_index)``, partitioned by
pickup day like the bronze table — decides which batch rows are newer than
what is already applied, so a late batch holding an older version never
replaces a newer one.  Newer rows are upserted into the bronze table first
and into the version table second; replaying a batch after a failure
therefore re-applies the same rows and ends in the same state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import TRIP_KEY
from tripyard.functions import parsing as P
from tripyard.operators import cleaning, dedup
from tripyard.plans.bronze import BRONZE_ORDER
from tripyard.sinks import tables as T
from tripyard.sources import raw_zone

VERSION = ["landed_at", "file_path", "row_index"]


def batch_candidates(rows: DataFrame, probed: DataFrame, at: dt.datetime) -> DataFrame:
    """The latest version per key among one batch's eligible rows."""
    text = raw_zone.scan_drifted_rows(rows, probed)
    cleaned = cleaning.clean_trips(text, at, carry=("file_path", "row_index", "landed_at"))
    latest = dedup.dedup_latest(cleaned)
    return latest.withColumn("pickup_day", P.utc_day("pickup_datetime")).withColumn("version", F.struct(*VERSION))


def apply_batch(
    spark: SparkSession,
    rows: DataFrame,
    batch_id: int,
    probed: DataFrame,
    table: T.PartitionedTable,
    versions: T.PartitionedTable,
    at: dt.datetime,
    work: str,
) -> None:
    """Upsert the batch's newer versions into the table, then record them."""
    cand_dir = f"{work}/batch={batch_id}"
    batch_candidates(rows, probed, at).write.mode("overwrite").parquet(f"{cand_dir}/candidates")
    cand = spark.read.parquet(f"{cand_dir}/candidates")
    if cand.isEmpty():
        return
    if versions.exists(spark):
        days = T.touched_days(cand)
        applied = versions.read(spark).where(T.day_filter(days)).select(
            *[F.col(k).alias("_v_" + k) for k in TRIP_KEY], F.col("version").alias("_applied")
        )
        cond = [cand[k].eqNullSafe(applied["_v_" + k]) for k in TRIP_KEY]
        newer = cand.join(applied, cond, "left").where(
            F.col("_applied").isNull() | (F.col("version") > F.col("_applied"))
        ).select(*cand.columns)
    else:
        newer = cand
    newer.write.mode("overwrite").parquet(f"{cand_dir}/newer")
    newer = spark.read.parquet(f"{cand_dir}/newer")
    if newer.isEmpty():
        return
    bronze_rows = newer.select(*BRONZE_ORDER)
    if table.exists(spark):
        T.upsert_table(spark, bronze_rows, table)
    else:
        T.create_partitioned_table(spark, bronze_rows, table)
    version_rows = newer.select(*TRIP_KEY, "version", "pickup_day")
    if versions.exists(spark):
        T.upsert_table(spark, version_rows, versions)
    else:
        T.create_partitioned_table(spark, version_rows, versions)


def start_stream_to_bronze(
    spark: SparkSession,
    row_stream: DataFrame,
    probed: DataFrame,
    table: T.PartitionedTable,
    versions: T.PartitionedTable,
    at: dt.datetime,
    work: str,
):
    """Start the upserting stream; it drains what is available and stops."""

    def each(df: DataFrame, batch_id: int) -> None:
        apply_batch(spark, df, batch_id, probed, table, versions, at, work)

    return (
        row_stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
