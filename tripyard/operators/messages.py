"""Chunk announcement messages: encoding, decoding and checks on the log.

A message log row is ``key, value`` (binary), ``topic``, ``partition``,
``offset`` and ``timestamp``, as a Kafka source delivers it.  Values are
UTF-8 JSON objects with ten fields: ``upload_id, dataset_name, chunk_id,
filename, chunk_size_mb, row_count, file_path, headers, published_at,
api_endpoint``.

Values are parsed once into a VARIANT, so the JSON type of every field can be
checked exactly: a chunk id written as text ``"3"`` is not an integer, and an
upload id written as a number is not text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.parsing import ntz_as_utc, utf8_bytes
from tripyard.operators.chunking import MIB
from tripyard.operators.ordered import running_total
from tripyard.session import bounded_broadcast

MESSAGE_FIELDS = [
    "upload_id",
    "dataset_name",
    "chunk_id",
    "filename",
    "chunk_size_mb",
    "row_count",
    "file_path",
    "headers",
    "published_at",
    "api_endpoint",
]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.StringType()),
        T.StructField("dataset_name", T.StringType()),
        T.StructField("chunk_id", T.LongType()),
        T.StructField("filename", T.StringType()),
        T.StructField("chunk_size_mb", T.DoubleType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("api_endpoint", T.StringType()),
    ]
)

MICRO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": MICRO_FORMAT}

CHUNK_FILE_NAME = r"^(.+)_([0-9]+)_([0-9]+)\.csv$"


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _kind(v: Column, name: str) -> Column:
    return F.schema_of_variant(_field(v, name))


def text_field(v: Column, name: str) -> Column:
    """A JSON text field, NULL when absent, null or of another JSON type."""
    return F.when(_kind(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def integer_field(v: Column, name: str) -> Column:
    """A JSON integer field as BIGINT, NULL otherwise (text "3" is not one)."""
    return F.when(_kind(v, name) == "BIGINT", F.try_variant_get(v, f"$.{name}", "bigint"))


def parsed_values(log: DataFrame) -> DataFrame:
    """The log with ``text`` (the value, NULL unless valid UTF-8), ``v`` (VARIANT) and ``is_object``."""
    text = F.try_validate_utf8(F.col("value").cast("string"))
    v = F.try_parse_json(text)
    return (
        log.withColumn("text", text)
        .withColumn("v", v)
        .withColumn("is_object", F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False)))
    )


def decode_chunk_messages(log: DataFrame) -> DataFrame:
    """The fields the landing flow needs from every message, and its validity.

    ``valid`` needs a JSON object with text ``upload_id`` and
    ``dataset_name`` and an integer ``chunk_id``.  Also carries
    ``filename``, ``row_count`` and the raw ``text`` for downstream checks.
    """
    p = parsed_values(log)
    obj = F.when(F.col("is_object"), F.col("v"))
    out = p.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "text",
        "is_object",
        text_field(obj, "upload_id").alias("upload_id"),
        text_field(obj, "dataset_name").alias("dataset_name"),
        integer_field(obj, "chunk_id").alias("chunk_id"),
        text_field(obj, "api_endpoint").alias("api_endpoint"),
        text_field(obj, "filename").alias("filename"),
        integer_field(obj, "row_count").alias("row_count"),
    )
    valid = F.col("is_object") & F.col("upload_id").isNotNull() & F.col("dataset_name").isNotNull()
    return out.withColumn("valid", valid & F.col("chunk_id").isNotNull())


def landing_valid(decoded: DataFrame) -> Column:
    """What the landing flow needs: the decode fields plus a text filename."""
    return F.col("valid") & F.col("filename").isNotNull()


def chunk_files_named(chunk_files: DataFrame) -> DataFrame:
    """Stored chunk files whose name gives ``{dataset}_{chunk_id}_{epoch_ms}.csv``."""
    named = chunk_files.where(F.col("file_name").rlike(CHUNK_FILE_NAME))
    return named.withColumn(
        "chunk_id", F.regexp_extract("file_name", CHUNK_FILE_NAME, 2).try_cast("long")
    ).withColumn("name_dataset", F.regexp_extract("file_name", CHUNK_FILE_NAME, 1))


def api_endpoint(base_url: Column, upload_id: Column, filename: Column) -> Column:
    return F.concat(base_url, F.lit("/api/v1/chunks/"), upload_id, F.lit("/"), filename, F.lit("/download"))


def chunk_locations(chunk_files: DataFrame, requests: DataFrame) -> DataFrame:
    """Chunk id, download link and raw-zone key of every stored chunk."""
    named = chunk_files_named(chunk_files).select("file_path", "upload_id", "file_name", "chunk_id", "name_dataset")
    urls = requests.select("upload_id", "base_url")
    joined = named.join(urls, "upload_id", "left")
    return joined.select(
        "file_path",
        "upload_id",
        "chunk_id",
        F.col("name_dataset").alias("dataset_name"),
        api_endpoint(F.col("base_url"), F.col("upload_id"), F.col("file_name")).alias("api_endpoint"),
        F.format_string("%s/upload_id=%s/chunk_%d.parquet", "name_dataset", "upload_id", "chunk_id").alias("raw_key"),
    )


def newline_count(c: Column) -> Column:
    return (F.length(c) - F.length(F.regexp_replace(c, "\n", ""))).cast("long")


def encode_chunk_messages(chunk_files: DataFrame, requests: DataFrame, at: dt.datetime, dataset_from_name: bool = False) -> DataFrame:
    """The JSON announcement of every stored chunk, keyed by its upload.

    The dataset is that of the upload's request.  Without a request it is
    NULL, or with ``dataset_from_name`` what the file name says.
    NULL fields are written as ``null``; ``published_at`` is the run time as
    ISO text with six fractional digits.
    """
    named = chunk_files_named(chunk_files)
    meta = requests.select("upload_id", "dataset_name", "base_url")
    joined = named.join(meta, "upload_id", "left")
    if at.tzinfo is not None:
        at = at.astimezone(dt.timezone.utc).replace(tzinfo=None)
    first_line = F.regexp_replace(F.substring_index(F.col("content"), "\n", 1), r"^\s+|\s+$", "")
    dataset = F.coalesce("dataset_name", "name_dataset") if dataset_from_name else F.col("dataset_name")
    msg = F.struct(
        F.col("upload_id"),
        dataset.alias("dataset_name"),
        F.col("chunk_id"),
        F.col("file_name").alias("filename"),
        (utf8_bytes("content") / F.lit(float(MIB))).alias("chunk_size_mb"),
        F.greatest(newline_count(F.col("content")) - 1, F.lit(0)).cast("long").alias("row_count"),
        F.col("file_path"),
        F.split(first_line, ",", -1).alias("headers"),
        F.lit(at.strftime("%Y-%m-%dT%H:%M:%S.%f")).alias("published_at"),
        api_endpoint(F.col("base_url"), F.col("upload_id"), F.col("file_name")).alias("api_endpoint"),
    )
    return joined.select(
        F.col("upload_id").alias("key"),
        F.to_json(msg, JSON_OPTIONS).alias("value"),
        "upload_id",
        "chunk_id",
    )


def unannounced_chunks(log: DataFrame, chunk_files: DataFrame) -> DataFrame:
    """Stored chunks none of whose files a usable message names: upload_id, chunk_id and the file to announce.

    Of several files that is the one stored last, then the one with the greater name.
    """
    decoded = decode_chunk_messages(log)
    named = decoded.where(landing_valid(decoded)).select("upload_id", F.col("filename").alias("file_name"), F.lit(True).alias("named"))
    files = chunk_files_named(chunk_files.select("upload_id", "file_name", "stored_at")).where("chunk_id IS NOT NULL")
    return (
        files.join(named.distinct(), ["upload_id", "file_name"], "left")
        .groupBy("upload_id", "chunk_id")
        .agg(F.max_by("file_name", F.struct("stored_at", "file_name")).alias("file_name"), F.count("named").alias("names"))
        .where("names = 0")
        .drop("names")
    )


def message_quarantine(log: DataFrame, chunk_files: DataFrame) -> DataFrame:
    """Messages the landing flow cannot use, with the first reason that applies."""
    d = decode_chunk_messages(log)
    stored = chunk_files.select(F.col("upload_id").alias("s_upload"), F.col("file_name").alias("s_name"), F.lit(True).alias("stored"))
    joined = d.join(
        stored, (d.upload_id == stored.s_upload) & (d.filename == stored.s_name), "left"
    )
    reason = (
        F.when(F.col("text").isNull(), F.lit("null_value"))
        .when(~F.col("is_object"), F.lit("not_json"))
        .when(~landing_valid(joined), F.lit("missing_field"))
        .when(F.col("stored").isNull(), F.lit("missing_chunk"))
    )
    return joined.select("partition", "offset", reason.alias("reason")).where(F.col("reason").isNotNull())


def replayed_messages(log: DataFrame) -> DataFrame:
    """Chunks announced by more than one valid message."""
    d = decode_chunk_messages(log).where("valid")
    return (
        d.groupBy("upload_id", "chunk_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.countDistinct("text").alias("_texts"),
        )
        .where(F.col("copies") > 1)
        .select("upload_id", "chunk_id", "copies", "first_offset", "last_offset", (F.col("_texts") == 1).alias("same_value"))
    )


def missing_chunks(log: DataFrame, chunk_files: DataFrame) -> DataFrame:
    """Per upload: chunks announced, stored, missing on either side, and id gaps.

    Gaps come from the announced ids of one upload (one row per chunk), never
    from its lines.
    """
    d = decode_chunk_messages(log).where("valid").select("upload_id", "chunk_id", "filename")
    stored = chunk_files.select("upload_id", "file_name")
    announced = d.groupBy("upload_id").agg(
        F.countDistinct("chunk_id").alias("announced"),
        F.max("chunk_id").alias("max_chunk_id"),
        F.array_sort(F.collect_set("chunk_id")).alias("_ids"),
    )
    pairs = d.select("upload_id", "chunk_id", "filename").distinct()
    not_stored = (
        pairs.join(stored, (pairs.upload_id == stored.upload_id) & (pairs.filename.eqNullSafe(stored.file_name)), "left_anti")
        .groupBy("upload_id")
        .agg(F.count(F.lit(1)).alias("announced_not_stored"))
    )
    names = d.where(F.col("filename").isNotNull()).select("upload_id", F.col("filename").alias("file_name")).distinct()
    stored_counts = stored.groupBy("upload_id").agg(F.count(F.lit(1)).alias("stored"))
    unannounced = (
        stored.join(names, ["upload_id", "file_name"], "left_anti")
        .groupBy("upload_id")
        .agg(F.count(F.lit(1)).alias("stored_not_announced"))
    )
    uploads = d.select("upload_id").union(stored.select("upload_id")).distinct()
    out = (
        uploads.join(announced, "upload_id", "left")
        .join(stored_counts, "upload_id", "left")
        .join(not_stored, "upload_id", "left")
        .join(unannounced, "upload_id", "left")
    )
    gaps = F.when(
        F.col("max_chunk_id") >= 1,
        F.array_except(F.sequence(F.lit(1).cast("long"), F.col("max_chunk_id")), F.col("_ids")),
    ).otherwise(F.array().cast("array<bigint>"))

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return out.select(
        "upload_id",
        z("announced"),
        z("stored"),
        z("announced_not_stored"),
        z("stored_not_announced"),
        "max_chunk_id",
        F.array_sort(gaps).alias("gaps"),
    )


def fetch_chunks(log: DataFrame, chunk_files: DataFrame) -> DataFrame:
    """Resolve each landing-valid message to its stored chunk file.

    Chunk contents are the large side: they are streamed past a broadcast of
    the (size-checked) valid messages, so contents are never shuffled.  Misses
    find the upload's stored names from a key-only projection, built only for
    uploads that have a miss.
    """
    d = decode_chunk_messages(log)
    msgs = d.where(landing_valid(d)).select("partition", "offset", "upload_id", "filename")
    files = chunk_files.select("upload_id", F.col("file_name").alias("filename"), "content")
    found = files.join(bounded_broadcast(msgs), ["upload_id", "filename"]).select(
        "partition", "offset", "upload_id", "filename", F.lit(True).alias("found"), "content"
    )
    keys = chunk_files.select("upload_id", F.col("file_name").alias("filename"))
    missed = msgs.join(keys, ["upload_id", "filename"], "left_anti")
    missed_uploads = missed.select("upload_id").distinct()
    listing = (
        keys.join(missed_uploads, "upload_id", "left_semi")
        .groupBy("upload_id")
        .agg(F.sort_array(F.collect_list("filename")).alias("available"))
    )
    missed = missed.join(listing, "upload_id", "left").select(
        "partition",
        "offset",
        "upload_id",
        "filename",
        F.lit(False).alias("found"),
        F.lit(None).cast("string").alias("content"),
        F.col("available").isNotNull().alias("upload_known"),
        F.coalesce("available", F.array().cast("array<string>")).alias("available"),
    )
    found = found.select(
        "*", F.lit(True).alias("upload_known"), F.lit(None).cast("array<string>").alias("available")
    )
    return found.unionByName(missed)


def chunk_store_row_counts(chunk_files: DataFrame, log: DataFrame) -> DataFrame:
    """Lines, data rows and bytes of each stored chunk against its announcement."""
    d = decode_chunk_messages(log).where("valid")
    first = d.groupBy("upload_id", "filename").agg(
        F.min_by("row_count", F.struct("partition", "offset")).alias("announced_rows")
    )
    files = chunk_files.select(
        "file_path",
        "upload_id",
        "file_name",
        newline_count(F.col("content")).alias("lines"),
        utf8_bytes("content").alias("bytes"),
    )
    joined = files.join(first, (files.upload_id == first.upload_id) & (files.file_name == first.filename), "left")
    data_rows = F.greatest(F.col("lines") - 1, F.lit(0)).cast("long")
    return joined.select(
        "file_path",
        "lines",
        data_rows.alias("data_rows"),
        "bytes",
        F.col("announced_rows").cast("long"),
        F.when(F.col("announced_rows").isNotNull(), data_rows == F.col("announced_rows")).alias("matches"),
    )


def message_time_skew(log: DataFrame) -> DataFrame:
    """Per log partition: messages whose timestamp runs behind earlier offsets.

    The running maximum of earlier timestamps is a segmented window over
    offsets (``ordered.running_total``), so a long partition is split into
    bounded tasks.
    """
    ts = F.col("timestamp")
    micros = F.unix_micros(ntz_as_utc(ts) if dict(log.dtypes)["timestamp"] == "timestamp_ntz" else ts)
    with_ts = log.select("topic", "partition", "offset", "timestamp", micros.alias("_us"))
    ran = running_total(with_ts, ["topic", "partition"], "offset", "_us", "_prev_max", how="max", inclusive=False)
    lag = F.when(F.col("_us") < F.col("_prev_max"), (F.col("_prev_max") - F.col("_us")) / F.lit(1_000_000.0))
    return ran.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(lag).alias("backwards"),
        F.coalesce(F.max(lag), F.lit(0.0)).alias("max_lag_seconds"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def message_roundtrip_check(log: DataFrame) -> DataFrame:
    """Decode, encode and decode again every message with all ten fields."""
    p = parsed_values(log)
    keys = F.json_object_keys(F.col("text"))
    complete = F.coalesce(
        F.size(F.array_intersect(keys, F.array(*[F.lit(f) for f in MESSAGE_FIELDS]))) == len(MESSAGE_FIELDS),
        F.lit(False),
    )
    full = p.where(F.col("is_object") & complete)
    opts = {"timestampNTZFormat": MICRO_FORMAT}
    first = F.from_json("text", MESSAGE_SCHEMA, opts)
    again = F.from_json(F.to_json(first, JSON_OPTIONS), MESSAGE_SCHEMA, opts)
    return full.select("partition", "offset", first.eqNullSafe(again).alias("same"))


def manifest_messages(manifest: DataFrame, requests: DataFrame, at: dt.datetime) -> DataFrame:
    """One announcement per manifest row, keyed by upload, in the log's shape."""
    meta = requests.select("upload_id", "dataset_name", "base_url")
    joined = manifest.join(meta, "upload_id", "left")
    if at.tzinfo is not None:
        at = at.astimezone(dt.timezone.utc).replace(tzinfo=None)
    msg = F.struct(
        "upload_id",
        "dataset_name",
        "chunk_id",
        "filename",
        "chunk_size_mb",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        "file_path",
        "headers",
        F.lit(at.strftime("%Y-%m-%dT%H:%M:%S.%f")).alias("published_at"),
        api_endpoint(F.col("base_url"), F.col("upload_id"), F.col("filename")).alias("api_endpoint"),
    )
    return joined.select(F.col("upload_id").alias("key"), F.to_json(msg, JSON_OPTIONS).alias("value"), "upload_id", "chunk_id")
