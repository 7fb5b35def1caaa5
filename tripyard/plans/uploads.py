"""Jobs over upload requests and the physical lines of uploaded CSV files.

Each public job takes ``(spark, tables_dir)``, the folder holding the
``upload_requests`` and ``upload_lines`` tables (and, for status reports,
the chunk store, message log and raw-zone listing).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import chunking
from tripyard.operators.messages import decode_chunk_messages, landing_valid
from tripyard.operators.cleaning import TRIP_RULES
from tripyard.plans.trips import run_time
from tripyard.sources.tables import read_table

CHUNK_STORE_ROOT = "/data/chunks"
EXPECTED_HEADER = [raw for raw, _, _ in TRIP_RULES]


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "upload_requests"), read_table(spark, tables_dir, "upload_lines")


def validate_upload_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected upload requests with the first rule each breaks."""
    return chunking.validate_upload_requests(read_table(spark, tables_dir, "upload_requests"))


def scan_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines of ``.csv`` uploads with byte sizes and offsets."""
    return chunking.scan_csv_lines(*_inputs(spark, tables_dir))


def extract_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names of every upload that has a header line."""
    return chunking.extract_headers(read_table(spark, tables_dir, "upload_lines"))


def chunk_by_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-count chunk of every data line of uploads in rows mode."""
    requests, lines = _inputs(spark, tables_dir)
    picked = requests.where((F.col("chunk_type") == "rows") & (F.col("chunk_rows") >= 1)).select(
        "upload_id", "chunk_rows"
    )
    data = chunking.data_lines(lines).join(picked, "upload_id")
    return chunking.chunk_by_rows(data, F.col("chunk_rows")).select("upload_id", "line_no", "chunk_id")


def chunk_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size-limited chunk of every data line of uploads in size mode."""
    requests, lines = _inputs(spark, tables_dir)
    picked = requests.where((F.col("chunk_type") == "size") & (F.col("chunk_size_mb") >= 1)).select(
        "upload_id", "chunk_size_mb"
    )
    data = chunking.data_lines(lines).join(picked, "upload_id")
    return chunking.chunk_by_size(data, F.col("chunk_size_mb") * F.lit(chunking.MIB)).select(
        "upload_id", "line_no", "chunk_id"
    )


def chunk_manifest(
    spark: SparkSession, tables_dir: str, root: str = CHUNK_STORE_ROOT, at: dt.datetime | None = None
) -> DataFrame:
    """Row count, size, headers and location of every chunk of valid uploads."""
    return chunking.chunk_manifest(*_inputs(spark, tables_dir), root=root, at=run_time(at))


def upload_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One receipt per valid upload request."""
    requests, lines = _inputs(spark, tables_dir)
    chunks = chunking.chunked_lines(requests, lines).select("upload_id", "chunk_id")
    return chunking.upload_summary(requests, chunks)


def chunk_reassembly_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid upload: chunks concatenated give back its data lines."""
    return chunking.chunk_reassembly_check(*_inputs(spark, tables_dir))


def csv_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line endings, blank lines, BOM, widths and final newline per file."""
    return chunking.csv_file_profile(read_table(spark, tables_dir, "upload_lines"))


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header layouts against the expected trip columns."""
    return chunking.header_drift_report(read_table(spark, tables_dir, "upload_lines"), EXPECTED_HEADER)


def duplicate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of uploads with identical data lines."""
    return chunking.duplicate_uploads(read_table(spark, tables_dir, "upload_lines"))


UPLOAD_IN_PATH = r"/upload_id=([^/]+)/"


def upload_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each upload got: received, stored, announced or landed."""
    requests, lines = _inputs(spark, tables_dir)
    files = read_table(spark, tables_dir, "chunk_files")
    log = read_table(spark, tables_dir, "chunk_messages")
    listing = read_table(spark, tables_dir, "raw_files")

    line_count = lines.groupBy("upload_id").agg(F.count(F.lit(1)).alias("line_count"))
    stored = files.groupBy("upload_id").agg(F.count(F.lit(1)).alias("stored_chunks"))
    d = decode_chunk_messages(log)
    announced = (
        d.where(landing_valid(d)).groupBy("upload_id").agg(F.countDistinct("chunk_id").alias("announced_chunks"))
    )
    landed = (
        listing.where(F.col("path").endswith(".parquet") & F.col("path").rlike(UPLOAD_IN_PATH))
        .select(F.regexp_extract("path", UPLOAD_IN_PATH, 1).alias("upload_id"))
        .groupBy("upload_id")
        .agg(F.count(F.lit(1)).alias("landed_files"))
    )
    out = requests.select("upload_id")
    for part in (line_count, stored, announced, landed):
        out = out.join(part, "upload_id", "left")
    cols = ["line_count", "stored_chunks", "announced_chunks", "landed_files"]
    out = out.select("upload_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
    stage = (
        F.when(F.col("landed_files") > 0, F.lit("landed"))
        .when(F.col("announced_chunks") > 0, F.lit("announced"))
        .when(F.col("stored_chunks") > 0, F.lit("stored"))
        .otherwise(F.lit("received"))
    )
    return out.withColumn("stage", stage)
