"""Upload requests, physical CSV lines and chunking.

An upload is a request row (``upload_id, dataset_name, file_name,
chunk_type, chunk_size_mb, chunk_rows, base_url, received_at``) plus the
file's physical lines ``(upload_id, line_no, line, terminated)``; line 0 is
the header and every later line, blank ones included, is a data line.
Chunks are consecutive data lines; ids are dense from 1 within an upload.
Line order comes from ``line_no``, so chunk assignment never needs the whole
file in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.parsing import int_div, utf8_bytes
from tripyard.operators.ordered import running_total

MIB = 1_048_576
MODES = ("size", "rows")


def _epoch_ms(at: dt.datetime) -> int:
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return int(at.timestamp() * 1000)


def rejection_reason() -> F.Column:
    """The first upload rule a request breaks, or NULL when it is valid."""
    name, mode, ds = F.col("file_name"), F.col("chunk_type"), F.col("dataset_name")
    limit = F.when(mode == "size", F.col("chunk_size_mb")).otherwise(F.col("chunk_rows"))
    return (
        F.when(name.isNull() | ~name.endswith(".csv"), F.lit("file_name"))
        .when(~mode.isin(*MODES) | mode.isNull(), F.lit("chunk_type"))
        .when(
            ds.isNull() | (ds == "") | ds.contains("/") | ds.contains("\\") | ds.contains(".."),
            F.lit("dataset_name"),
        )
        .when(limit.isNull() | (limit < 1), F.lit("limit"))
    )


def validate_upload_requests(requests: DataFrame) -> DataFrame:
    """Requests that break a rule, with the first rule broken."""
    return requests.select("upload_id", rejection_reason().alias("reason")).where(F.col("reason").isNotNull())


def valid_requests(requests: DataFrame) -> DataFrame:
    return requests.where(rejection_reason().isNull())


def scan_csv_lines(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Physical lines of ``.csv`` uploads with their byte size and offset.

    ``bytes`` counts the newline only when the line is terminated;
    ``offset`` is the sum of all earlier lines' bytes (a segmented running
    sum, see ``ordered.running_total``).
    """
    csv = requests.where(F.col("file_name").endswith(".csv")).select("upload_id")
    picked = lines.join(csv, "upload_id", "left_semi").withColumn(
        "bytes", utf8_bytes("line") + F.when(F.col("terminated"), F.lit(1)).otherwise(F.lit(0))
    )
    with_offset = running_total(picked, ["upload_id"], "line_no", "bytes", "offset", inclusive=False)
    return with_offset.select("upload_id", "line_no", "line", "bytes", F.col("offset").cast("long").alias("offset"))


def header_names(line: F.Column) -> F.Column:
    """Split a header line into names: strip outer white space, drop a BOM,
    split on every comma.  Quotes are not special and names are not trimmed."""
    stripped = F.regexp_replace(line, r"^[ \t\r]+|[ \t\r]+$", "")
    no_bom = F.regexp_replace(stripped, "^\ufeff", "")
    return F.split(no_bom, ",", -1)


def extract_headers(lines: DataFrame) -> DataFrame:
    """One row per upload with a header line: its names and their count."""
    return (
        lines.where(F.col("line_no") == 0)
        .select("upload_id", header_names(F.col("line")).alias("headers"))
        .select("upload_id", "headers", F.size("headers").alias("n_columns"))
    )


def data_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") >= 1).withColumn("bytes", utf8_bytes("line") + F.lit(1))


def chunk_by_rows(lines: DataFrame, rows: F.Column | int) -> DataFrame:
    """Every ``rows`` consecutive data lines form a chunk; the last may be short."""
    n = F.lit(rows) if isinstance(rows, int) else rows
    return lines.withColumn("chunk_id", int_div(F.col("line_no") - 1, n) + 1)


def chunk_by_size(lines: DataFrame, size_bytes: F.Column | int) -> DataFrame:
    """Size-limited chunks that never split a line.

    A line belongs to the block holding its last byte: ``end`` is the
    running byte total (each line counting one newline), ``block = (end - 1)
    div size``, and chunk ids are the dense rank of blocks.  Blocks are
    ranked on the distinct (upload, block) pairs only — one row per chunk.
    """
    s = F.lit(size_bytes) if isinstance(size_bytes, int) else size_bytes
    ended = running_total(lines, ["upload_id"], "line_no", "bytes", "_end")
    blocked = ended.withColumn("_block", int_div(F.col("_end") - 1, s)).drop("_end")
    blocks = blocked.select("upload_id", "_block").distinct()
    ids = blocks.withColumn(
        "chunk_id", F.dense_rank().over(Window.partitionBy("upload_id").orderBy("_block")).cast("long")
    )
    return blocked.join(ids, ["upload_id", "_block"]).drop("_block")


def chunked_lines(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines of valid uploads with their chunk id by the upload's mode.

    Carries ``dataset_name`` and every line column, so the chunk files can
    be written from this frame without joining lines again.
    """
    valid = valid_requests(requests).select("upload_id", "dataset_name", "chunk_type", "chunk_size_mb", "chunk_rows")
    data = data_lines(lines).join(valid, "upload_id")
    by_rows = chunk_by_rows(data.where(F.col("chunk_type") == "rows"), F.col("chunk_rows"))
    by_size = chunk_by_size(data.where(F.col("chunk_type") == "size"), F.col("chunk_size_mb") * F.lit(MIB))
    cols = ["upload_id", "dataset_name", "line_no", "line", "bytes", "chunk_id"]
    return by_rows.select(*cols).unionByName(by_size.select(*cols))


def chunk_manifest(
    requests: DataFrame, lines: DataFrame, root: str, at: dt.datetime, chunks: DataFrame | None = None
) -> DataFrame:
    """One row per chunk: row count, size in MiB with the header, headers, location."""
    if chunks is None:
        chunks = chunked_lines(requests, lines)
    per_chunk = chunks.groupBy("upload_id", "dataset_name", "chunk_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("bytes").alias("data_bytes")
    )
    header = lines.where(F.col("line_no") == 0).select(
        "upload_id", header_names(F.col("line")).alias("headers"), (utf8_bytes("line") + 1).alias("header_bytes")
    )
    filename = F.format_string("%s_%d_%d.csv", F.col("dataset_name"), F.col("chunk_id"), F.lit(_epoch_ms(at)))
    return (
        per_chunk.join(header, "upload_id", "left")
        .withColumn("filename", filename)
        .select(
            "upload_id",
            "chunk_id",
            "filename",
            F.concat_ws("/", F.lit(root.rstrip("/")), "upload_id", "filename").alias("file_path"),
            "headers",
            ((F.coalesce("header_bytes", F.lit(0)) + F.col("data_bytes")) / F.lit(float(MIB))).alias("chunk_size_mb"),
            F.col("row_count").cast("long"),
        )
    )


def upload_summary(requests: DataFrame, chunk_ids: DataFrame) -> DataFrame:
    """The receipt of every valid request: chunk count and chunking settings.

    ``chunk_ids`` holds ``(upload_id, chunk_id)`` pairs (repeats allowed).
    """
    counts = chunk_ids.groupBy("upload_id").agg(F.countDistinct("chunk_id").alias("n"))
    size_mode = F.col("chunk_type") == "size"
    return (
        valid_requests(requests)
        .join(counts, "upload_id", "left")
        .select(
            "upload_id",
            "dataset_name",
            F.coalesce("n", F.lit(0)).cast("long").alias("total_chunks"),
            F.when(size_mode, F.col("chunk_size_mb")).otherwise(F.col("chunk_rows")).cast("long").alias("chunk_size"),
            F.when(size_mode, F.lit("MB")).otherwise(F.lit("rows")).alias("chunk_unit"),
            F.lit("processing").alias("status"),
            F.format_string("/uploads/%s/status", F.col("upload_id")).alias("tracking_url"),
            F.col("received_at").cast("timestamp_ntz").alias("created_at"),
        )
    )


def chunk_reassembly_check(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Per valid upload: do its chunks, concatenated, give back its data lines?"""
    valid = valid_requests(requests).select("upload_id")
    data = data_lines(lines).join(valid, "upload_id")
    expected = data.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("data_lines"), F.sum("bytes").alias("data_bytes")
    )
    chunks = chunked_lines(requests, lines)
    got = chunks.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("chunked_lines"),
        F.sum("bytes").alias("chunked_bytes"),
        F.countDistinct("chunk_id").alias("n_chunks"),
        F.max("chunk_id").alias("max_chunk_id"),
    )
    out = valid.join(expected, "upload_id", "left").join(got, "upload_id", "left")

    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    out = out.select(
        "upload_id",
        z("data_lines").alias("data_lines"),
        z("chunked_lines").alias("chunked_lines"),
        z("data_bytes").alias("data_bytes"),
        z("chunked_bytes").alias("chunked_bytes"),
        z("n_chunks").alias("n_chunks"),
        z("max_chunk_id").alias("max_chunk_id"),
    )
    ok = (
        (F.col("data_lines") == F.col("chunked_lines"))
        & (F.col("data_bytes") == F.col("chunked_bytes"))
        & (F.col("max_chunk_id") == F.col("n_chunks"))
    )
    return out.withColumn("ok", ok)


def csv_file_profile(lines: DataFrame) -> DataFrame:
    """Physical form of each uploaded file: endings, blanks, BOM, widths."""
    is_data = F.col("line_no") >= 1
    return lines.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & ((F.col("line") == "") | (F.col("line") == "\r"))).alias("blank_lines"),
        F.count_if(F.col("line").endswith("\r")).alias("crlf_lines"),
        F.coalesce(F.max(F.when(F.col("line_no") == 0, F.col("line").startswith("\ufeff"))), F.lit(False)).alias(
            "has_bom"
        ),
        F.max(utf8_bytes("line")).alias("max_line_bytes"),
        F.max_by("terminated", "line_no").alias("final_newline"),
        F.count_if(F.col("line").rlike("[^\\x00-\\x7F]")).alias("non_ascii_lines"),
    )


def header_drift_report(lines: DataFrame, expected: list[str]) -> DataFrame:
    """Distinct header layouts, how many uploads use each and how they differ."""
    exp = F.array(*[F.lit(n) for n in expected])
    heads = extract_headers(lines).groupBy("headers").agg(F.count(F.lit(1)).alias("uploads"))
    return heads.select(
        "headers",
        "uploads",
        F.filter("headers", lambda x: ~F.array_contains(exp, x)).alias("extra"),
        F.filter(exp, lambda x: ~F.array_contains(F.col("headers"), x)).alias("missing"),
        ((F.array_sort("headers") == F.array_sort(exp)) & (F.col("headers") != exp)).alias("reordered"),
    )


def duplicate_uploads(lines: DataFrame) -> DataFrame:
    """Groups of uploads whose data lines (trailing CR removed) are equal.

    Each upload gets a 128-bit order-sensitive fingerprint from sums of
    per-line hashes of (position, text) — an aggregate, so no upload's lines
    are ever collected.  Uploads sharing a fingerprint are then verified line
    by line against the group's first upload with one equi-join on (group,
    position), which is linear in lines and never pairs uploads.
    """
    text = F.regexp_replace("line", "\r$", "")
    data = lines.where(F.col("line_no") >= 1).select("upload_id", "line_no", text.alias("text"))
    h1 = F.xxhash64(F.col("line_no"), F.col("text"))
    h2 = F.xxhash64(F.col("text"), F.col("line_no"), F.lit("second"))
    prints = data.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(h1.cast("decimal(38,0)")).alias("h1"),
        F.sum(h2.cast("decimal(38,0)")).alias("h2"),
        F.max("line_no").alias("last_no"),
    )
    groups = prints.groupBy("lines", "h1", "h2", "last_no").agg(
        F.min("upload_id").alias("rep"), F.count(F.lit(1)).alias("members")
    )
    members = prints.join(groups.where(F.col("members") >= 2), ["lines", "h1", "h2", "last_no"]).select(
        "upload_id", "rep", "lines"
    )
    mine = data.join(members, "upload_id")
    theirs = data.select(F.col("upload_id").alias("rep"), "line_no", F.col("text").alias("rep_text"))
    compared = mine.join(theirs, ["rep", "line_no"], "left")
    verified = (
        compared.groupBy("upload_id", "rep", "lines")
        .agg(F.count_if(~F.col("text").eqNullSafe(F.col("rep_text"))).alias("diff"))
        .where(F.col("diff") == 0)
    )
    return (
        verified.groupBy("rep", "lines")
        .agg(F.array_sort(F.collect_list("upload_id")).alias("uploads"))
        .where(F.size("uploads") >= 2)
        .select("uploads", F.col("lines").cast("long").alias("lines"))
    )
