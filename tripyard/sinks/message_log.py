"""Publishing chunk messages to the message log.

Messages carry ``key`` (the upload id), ``value`` (JSON text) and
``chunk_id``.  Every message of one upload goes to the same log partition
(chosen by a hash of the key) and its offsets increase with the chunk id.

With a Kafka connector the messages go to a topic keyed by upload; offline
the log is a folder of Parquet files with the Kafka source's columns, which
``streaming.message_log.read_file_log`` consumes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.operators.ordered import running_total
from tripyard.session import path_exists

LOG_PARTITIONS = 3
TOPIC = "csv-ingestion"


def require_accepted(messages: DataFrame) -> None:
    """Fail before publishing when any message lacks a key or a value."""
    bad = messages.where(F.col("key").isNull() | F.col("value").isNull()).limit(1).collect()
    if bad:
        raise ValueError(f"message not accepted by the log (null key or value): {bad[0].asDict()}")


def log_positions(messages: DataFrame, partitions: int = LOG_PARTITIONS, start: DataFrame | None = None) -> DataFrame:
    """Give each message a log partition and offset.

    Offsets are assigned without any task holding a whole partition or a
    whole upload: an upload's base offset is a running sum over per-upload
    counts (one row per upload); within the upload, a message's place is a
    segmented running sum over per-chunk counts (``ordered.running_total``),
    plus its rank among copies of the same chunk.  ``start`` holds the next
    free offset of each partition of an existing log.
    """
    placed = messages.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    per_key = placed.groupBy("partition", "key").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("partition").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_key.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    if start is not None:
        bases = bases.join(start, "partition", "left").withColumn(
            "base", F.col("base") + F.coalesce("next_offset", F.lit(0))
        ).drop("next_offset")
    per_chunk = placed.groupBy("partition", "key", "chunk_id").agg(F.count(F.lit(1)).alias("n"))
    chunk_base = running_total(per_chunk, ["partition", "key"], "chunk_id", "n", "chunk_base", inclusive=False)
    copies = Window.partitionBy("partition", "key", "chunk_id").orderBy("value")
    return (
        placed.join(bases, ["partition", "key"])
        .join(chunk_base.drop("n"), ["partition", "key", "chunk_id"])
        .withColumn("offset", (F.col("base") + F.col("chunk_base") + F.row_number().over(copies) - 1).cast("long"))
        .drop("base", "chunk_base")
    )


def publish_to_folder(
    spark: SparkSession,
    messages: DataFrame,
    log_dir: str,
    at: dt.datetime,
    partitions: int = LOG_PARTITIONS,
    topic: str = TOPIC,
) -> None:
    """Append messages to a folder log, continuing each partition's offsets."""
    require_accepted(messages)
    start = None
    if path_exists(spark, log_dir):
        start = (
            spark.read.parquet(log_dir)
            .groupBy("partition")
            .agg((F.max("offset") + 1).alias("next_offset"))
        )
    if at.tzinfo is not None:
        at = at.astimezone(dt.timezone.utc).replace(tzinfo=None)
    placed = log_positions(messages, partitions, start)
    out = placed.select(
        F.encode("key", "UTF-8").alias("key"),
        F.encode("value", "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        "partition",
        "offset",
        F.lit(at).cast("timestamp_ntz").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    # Range partitioning gives each file a contiguous offset range of one
    # partition, and splits a large partition over several tasks.
    ranged = out.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
    ranged.write.mode("append").parquet(log_dir)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = TOPIC, **options: str) -> None:
    """Send messages to a Kafka topic keyed by upload, in chunk order per upload.

    The Kafka writer fails the job when a send fails.
    """
    require_accepted(messages)
    ordered = messages.repartition("key").sortWithinPartitions("key", "chunk_id")
    writer = ordered.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.option("topic", topic).save()
