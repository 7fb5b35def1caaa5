"""Reading uploaded CSV files as numbered physical lines.

The text source splits large files across tasks.  Lines keep their order
within a split, and splits of one file are ordered by their start offset, so
a line's number is the count of lines in earlier splits of its file plus its
position in its own split.  Per-split counts are one row per split; no task
ever holds a whole file.

Lines are split on ``\\n`` only, so a carriage return stays at the end of its
line and byte sizes stay exact.  The text source drops a UTF-8 byte-order
mark at the start of a file; the file size tells it apart exactly: the size
minus the bytes of all lines and their newlines is 0 (terminated) or -1
(last line unterminated) without a mark, and 3 or 2 with one, which is then
put back on line 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.parsing import utf8_bytes


def read_upload_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Physical lines of text files: ``file_path, line_no, line, terminated``.

    ``line_no`` counts from 0 in file order; blank lines are lines.  An empty
    file has no lines.
    """
    raw = spark.read.option("lineSep", "\n").text(paths)
    tagged = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("file_size"),
        F.monotonically_increasing_id().alias("_seen"),
        F.col("value").alias("line"),
    )
    in_split = Window.partitionBy("file_path", "block").orderBy("_seen")
    numbered = tagged.withColumn("_pos", F.row_number().over(in_split) - 1)

    splits = numbered.groupBy("file_path", "block").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(utf8_bytes("line") + 1).alias("_bytes")
    )
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file_path")
    offsets = splits.select(
        "file_path",
        "block",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"),
        F.sum("_n").over(whole).alias("_lines"),
        F.sum("_bytes").over(whole).alias("_all_bytes"),
    )
    joined = numbered.join(offsets, ["file_path", "block"])
    line_no = (F.col("_first") + F.col("_pos")).cast("long")
    gap = F.col("file_size") - F.col("_all_bytes")
    last = line_no == F.col("_lines") - 1
    terminated = ~last | gap.isin(0, 3)
    line = F.when((line_no == 0) & gap.isin(2, 3), F.concat(F.lit("\ufeff"), F.col("line"))).otherwise(F.col("line"))
    return joined.select("file_path", line_no.alias("line_no"), line.alias("line"), terminated.alias("terminated"))


def upload_lines_for(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Attach upload ids: ``uploads`` maps ``file_path`` to ``upload_id``."""
    return lines.join(uploads.select("file_path", "upload_id"), "file_path").select(
        "upload_id", "line_no", "line", "terminated"
    )
