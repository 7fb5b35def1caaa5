"""Running upload progress from the message log, kept across micro-batches.

The stream keeps one state entry per announced chunk — its earliest log
position and that message's row count and log timestamp — as a built-in
streaming aggregation (``min`` of a struct ordered by position), so a
replayed message counts once with the values of its earliest copy, even when
a later batch delivers an earlier offset.  State lives in the checkpointed
state store and is spread by (upload, chunk), so an upload with a very large
number of chunks is not held by one task.

Each batch's updated chunk entries are written under the batch id (a replayed
batch rewrites its own folder); the current progress per upload is
aggregated from those entries when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import messages as M

PROGRESS_SCHEMA = "upload_id string, chunks long, rows long, first_published timestamp_ntz, last_published timestamp_ntz"


def announced_chunks(log: DataFrame) -> DataFrame:
    """Valid announcements with their row count (0 if absent or not an integer)."""
    d = M.decode_chunk_messages(log).where("valid")
    return d.select(
        "upload_id",
        "chunk_id",
        "partition",
        "offset",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.col("timestamp").alias("published"),
    )


def earliest_per_chunk(announced: DataFrame) -> DataFrame:
    """Per (upload, chunk): the announcement at the smallest log position."""
    first = F.min(F.struct("partition", "offset", "row_count", "published"))
    return announced.groupBy("upload_id", "chunk_id").agg(first.alias("first"))


def start_progress(spark: SparkSession, log_stream: DataFrame, out_dir: str, checkpoint_dir: str):
    """Keep per-chunk state across batches; write each batch's updates."""

    def each(df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out_dir)
        )

    return (
        earliest_per_chunk(announced_chunks(log_stream))
        .writeStream.outputMode("update")
        .foreachBatch(each)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    """Chunks, rows and first/last publish time per upload, from all updates.

    A chunk's entry only ever moves to an earlier position, so the smallest
    entry over all batches is its current one.
    """
    updates = spark.read.parquet(out_dir)
    chunks = updates.groupBy("upload_id", "chunk_id").agg(F.min("first").alias("first"))
    return chunks.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.sum("first.row_count").cast("long").alias("rows"),
        F.min("first.published").alias("first_published"),
        F.max("first.published").alias("last_published"),
    )
