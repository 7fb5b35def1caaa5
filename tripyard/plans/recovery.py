"""Repairing a message log that misses announcements of stored chunks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import messages as M
from tripyard.session import new_work_dir, path_exists
from tripyard.sinks.message_log import publish_to_folder
from tripyard.streaming import landing


def announce_missing_chunks(spark: SparkSession, store: DataFrame, requests: DataFrame, log_dir: str, at: dt.datetime) -> DataFrame:
    """Append a message for every stored chunk that no usable message in the log names.

    Returns the chunks announced: upload_id, chunk_id and file_name.  Landing
    takes them from the log like any others.  Messages in the log stay as they
    are; a second run finds nothing to announce.  Fails before publishing if
    a message would not be accepted.
    """
    work = new_work_dir(spark, "announce")
    M.unannounced_chunks(spark.read.parquet(log_dir), store).write.parquet(f"{work}/chunks")
    missing = spark.read.parquet(f"{work}/chunks")
    if not missing.isEmpty():
        files = store.join(missing.select("upload_id", "file_name"), ["upload_id", "file_name"], "left_semi")
        publish_to_folder(spark, M.encode_chunk_messages(files, requests, at, dataset_from_name=True), log_dir, at)
    return missing


def landed_counts(spark: SparkSession, chunks: DataFrame, raw_root: str, quarantine_root: str) -> DataFrame:
    """``chunks`` with the number of their records that landing accepted and rejected."""
    key = ["upload_id", "chunk_id"]
    accepted = landing.read_raw_chunks(spark, raw_root).groupBy(*key).agg(F.count(F.lit(1)).alias("accepted"))
    path = f"{quarantine_root}/records"
    schema = landing.RECORD_REJECT_SCHEMA
    aside = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    rejected = aside.groupBy(*key).agg(F.count("record_no").alias("rejected"))
    counted = chunks.join(accepted, key, "left").join(rejected, key, "left")
    return counted.select(*chunks.columns, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("accepted", "rejected")])
