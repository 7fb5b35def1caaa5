"""The upload job: validate requests, cut files into chunks, store the chunk
files, publish one announcement per chunk, and return one receipt per valid
request.

Every output goes below one work folder: ``rejected`` (invalid requests and
their reason), ``chunks`` (one CSV file per chunk), ``manifest``, ``log``
(the published messages) and ``receipts``.  Publishing fails the run when a
message is not accepted.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.parsing import utf8_bytes
from tripyard.operators import chunking
from tripyard.operators import messages as M
from tripyard.plans.trips import run_time
from tripyard.session import new_work_dir
from tripyard.sinks import chunk_files, message_log
from tripyard.sources.tables import read_table


@dataclasses.dataclass
class UploadRun:
    work_dir: str
    chunk_root: str
    log_dir: str

    def receipts(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.work_dir}/receipts")

    def manifest(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.work_dir}/manifest")

    def store(self, spark: SparkSession) -> DataFrame:
        return chunk_files.chunk_store(spark, self.chunk_root, self.manifest(spark))


def run_upload(
    spark: SparkSession,
    requests: DataFrame,
    lines: DataFrame,
    at: dt.datetime,
    work_dir: str | None = None,
    store_root: str = "/data/chunks",
) -> UploadRun:
    """Chunk, store and announce every valid upload; write the receipts."""
    work = work_dir or new_work_dir(spark, "upload")
    chunking.validate_upload_requests(requests).write.mode("errorifexists").parquet(f"{work}/rejected")

    chunks = chunking.chunked_lines(requests, lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        chunk_files.write_csv_chunks(chunks, lines, f"{work}/chunks")
        manifest = chunking.chunk_manifest(requests, lines, store_root, at, chunks)
        manifest.write.mode("errorifexists").parquet(f"{work}/manifest")
        chunking.upload_summary(requests, chunks.select("upload_id", "chunk_id")).write.mode("errorifexists").parquet(
            f"{work}/receipts"
        )
    finally:
        chunks.unpersist()
    written = spark.read.parquet(f"{work}/manifest")
    messages = M.manifest_messages(written, requests, at)
    message_log.publish_to_folder(spark, messages, f"{work}/log", at)
    return UploadRun(work_dir=work, chunk_root=f"{work}/chunks", log_dir=f"{work}/log")


def upload_csv(spark: SparkSession, tables_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Run the upload job over the upload tables and return the receipts."""
    requests = read_table(spark, tables_dir, "upload_requests")
    lines = read_table(spark, tables_dir, "upload_lines")
    return run_upload(spark, requests, lines, run_time(at)).receipts(spark)


def write_csv_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every chunk of every valid upload and read the files back."""
    work = new_work_dir(spark, "csv-chunks")
    requests = read_table(spark, tables_dir, "upload_requests")
    lines = read_table(spark, tables_dir, "upload_lines")
    chunk_files.write_csv_chunks(chunking.chunked_lines(requests, lines), lines, f"{work}/chunks")
    back = chunk_files.read_csv_chunks(spark, f"{work}/chunks")
    return back.select("upload_id", "chunk_id", "content", utf8_bytes("content").alias("bytes"))


def publish_messages(spark: SparkSession, tables_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Publish the announcement of every stored chunk and read the log back."""
    work = new_work_dir(spark, "publish")
    at = run_time(at)
    msgs = M.encode_chunk_messages(
        read_table(spark, tables_dir, "chunk_files"), read_table(spark, tables_dir, "upload_requests"), at
    )
    message_log.publish_to_folder(spark, msgs, f"{work}/log", at)
    log = spark.read.parquet(f"{work}/log")
    value = F.decode("value", "UTF-8")
    chunk_id = F.get_json_object(value, "$.chunk_id").try_cast("long")
    seq = F.row_number().over(Window.partitionBy("key").orderBy("offset")).cast("long")
    return log.select(
        F.decode("key", "UTF-8").alias("key"), value.alias("value"), "partition", "offset", chunk_id.alias("chunk_id")
    ).select("key", "value", "partition", "offset", seq.alias("seq"), "chunk_id")
