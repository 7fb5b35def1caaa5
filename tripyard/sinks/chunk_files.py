"""Writing chunk files: the header line, then the chunk's data lines.

Chunks are written with the text writer partitioned by ``upload_id`` and
``chunk_id``; all lines of a chunk go to one task and are sorted by position,
so each chunk folder holds exactly one file whose content is the header,
``\\n``, then each data line followed by ``\\n``.  A chunk is bounded by the
upload's chunk size, so no task holds more than one chunk's worth per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_SCHEMA = "value string, upload_id string, chunk_id bigint"


def chunk_file_rows(chunks: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows to write: one header row (position 0) per chunk plus its lines."""
    ids = chunks.select("upload_id", "chunk_id").distinct()
    header = lines.where(F.col("line_no") == 0).select("upload_id", F.col("line").alias("value"))
    header_rows = ids.join(header, "upload_id").select("upload_id", "chunk_id", F.lit(0).cast("long").alias("pos"), "value")
    data_rows = chunks.select("upload_id", "chunk_id", F.col("line_no").alias("pos"), F.col("line").alias("value"))
    return header_rows.unionByName(data_rows)


def write_csv_chunks(chunks: DataFrame, lines: DataFrame, root: str) -> None:
    """Write one CSV file per chunk below ``root/upload_id=…/chunk_id=…``."""
    rows = chunk_file_rows(chunks, lines).repartition("upload_id", "chunk_id")
    (
        rows.sortWithinPartitions("upload_id", "chunk_id", "pos")
        .select("value", "upload_id", "chunk_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("upload_id", "chunk_id")
        .text(root)
    )


def read_csv_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Written chunks read back, one row per chunk with its whole content."""
    files = spark.read.schema(CHUNK_SCHEMA).option("basePath", root).text(root, wholetext=True)
    return files.select("upload_id", "chunk_id", F.col("value").alias("content"))


def chunk_store(spark: SparkSession, root: str, manifest: DataFrame) -> DataFrame:
    """The written chunks as a chunk store: upload, file name and content."""
    names = manifest.select("upload_id", "chunk_id", F.col("filename").alias("file_name"), "file_path")
    return read_csv_chunks(spark, root).join(names, ["upload_id", "chunk_id"]).select(
        "file_path", "upload_id", "file_name", "content"
    )
