"""The raw zone: listing, footer probing and reading of Parquet files whose
column types drift from file to file.

A raw-zone *listing* has one row per object:
``path, byte_length, modified_at, magic, column_names, column_types`` where
``magic`` is the first four bytes of the file and the two arrays are the
file's own column order and Spark type names (NULL without a readable
footer).  ``list_raw_zone`` builds a listing from real files; a catalogue
table with the same columns can stand in for it.

Rows of the raw zone are carried as text, one column per raw column plus
``file_path`` and ``row_index`` (the row's position in its file), because the
same column may be FLOAT in one file, DOUBLE in another and STRING in a third.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce
from string import punctuation
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions import parsing as P
from tripyard.session import bounded_broadcast, modified_time

DEFAULT_RAW_GLOB = "s3a://raw/taxi/*/*.parquet"
NOT_PARQUET = "not a parquet file"
# Footer entry in which landed chunks keep the time their CSV file was stored.
STORED_AT = b"tripyard.stored_at"

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("byte_length", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("magic", T.StringType()),
        T.StructField("column_names", T.ArrayType(T.StringType())),
        T.StructField("column_types", T.ArrayType(T.StringType())),
    ]
)


def glob_to_regex(glob: str) -> str:
    """Translate a Hadoop-style glob into an anchored regular expression.

    ``*`` and ``?`` never cross a ``/``; ``[...]`` classes and ``{a,b}``
    alternatives are kept.  This is what makes a ``*/*.parquet`` glob select
    exactly one directory level.
    """
    out, i, depth = [], 0, 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = glob.find("]", i + 1)
            if j < 0:
                out.append(re.escape(ch))
            else:
                body = glob[i + 1 : j]
                if body.startswith("!") or body.startswith("^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif ch == "{":
            depth += 1
            out.append("(?:")
        elif ch == "}" and depth:
            depth -= 1
            out.append(")")
        elif ch == "," and depth:
            out.append("|")
        elif ch == "\\" and i + 1 < len(glob):
            i += 1
            out.append(re.escape(glob[i]))
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + "$"


def discover_files(listing: DataFrame, glob: str = DEFAULT_RAW_GLOB, suffix: str = ".parquet") -> DataFrame:
    """Listing rows whose path matches ``glob`` and ends with ``suffix``.

    Raises ``FileNotFoundError`` when nothing is selected, like a load that
    finds no input.
    """
    found = listing.where(F.col("path").rlike(glob_to_regex(glob)) & F.col("path").endswith(suffix))
    if found.isEmpty():
        raise FileNotFoundError(f"no {suffix} file matches {glob}")
    return found


def probe_files(discovered: DataFrame, require_readable: bool = True) -> DataFrame:
    """Mark each discovered file readable or not from its magic and footer.

    Adds ``readable`` and ``error`` (the real one, if the listing has it);
    unreadable files keep no schema.  Raises
    when no file is readable and ``require_readable`` is set.
    """
    readable = (F.col("magic") == F.lit("PAR1")) & F.col("column_names").isNotNull()
    found = [F.col("error")] if "error" in discovered.columns else []
    extra = [c for c in ("uri", "rows", "reason") if c in discovered.columns]
    probed = discovered.select(
        "path",
        "byte_length",
        "modified_at",
        F.coalesce(readable, F.lit(False)).alias("readable"),
        F.when(~F.coalesce(readable, F.lit(False)), F.coalesce(*found, F.lit(NOT_PARQUET))).alias("error"),
        F.when(readable, F.col("column_names")).alias("column_names"),
        F.when(readable, F.col("column_types")).alias("column_types"),
        *extra,
    )
    if require_readable and probed.where("readable").isEmpty():
        raise ValueError("no readable Parquet file among the discovered files")
    return probed


def column_union(
    probed: DataFrame, preferred_order: list[str] | None = None, lists: list[list[str]] | None = None
) -> list[str]:
    """Union of the readable files' column names, in a stable order.

    Only the distinct column-name lists reach the driver; there are few.
    Names in ``preferred_order`` come first in that order, others follow in
    first-seen order.
    """
    if lists is None:
        lists = schema_lists(probed)
    seen: list[str] = []
    for names in lists:
        for n in names:
            if n not in seen:
                seen.append(n)
    if preferred_order:
        head = [n for n in preferred_order if n in seen]
        return head + [n for n in seen if n not in head]
    return seen


def require_same_columns(probed: DataFrame) -> None:
    """Fail when two readable files have different column-name sets."""
    groups = (
        probed.where("readable")
        .groupBy(F.array_sort(F.array_distinct("column_names")).alias("names"))
        .agg(F.min("path").alias("example"))
        .orderBy("example")
        .limit(2)
        .collect()
    )
    if len(groups) > 1:
        a, b = groups
        raise ValueError(
            "raw files have different column sets: "
            f"{a['example']} has {list(a['names'])}, {b['example']} has {list(b['names'])}"
        )


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than the cluster has cores.

    Parsing raw text is CPU-bound and runs before the first shuffle, so a
    small input held in one file would be parsed by one task.  A large raw
    zone yields many more splits than cores and is left as it is (no extra
    shuffle); the check is made at planning time.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores * 2)
    return df


def schema_lists(probed: DataFrame) -> list[list[str]]:
    """The distinct column-name lists of readable files (few), in a stable order."""
    lists = [list(r[0]) for r in probed.where("readable").select("column_names").distinct().collect()]
    return sorted(lists, key=lambda x: (len(x), x))


def compact_files(probed: DataFrame, lists: list[list[str]]) -> DataFrame:
    """One compact row per readable file: ``file_path, landed_at, schema_id``.

    The schema id indexes ``lists``; carrying it instead of the column-name
    array keeps the broadcast side near a hundred bytes per file.
    """
    spark = probed.sparkSession
    ids = spark.createDataFrame(list(enumerate(lists)), "schema_id int, column_names array<string>")
    files = probed.where("readable").join(F.broadcast(ids), "column_names")
    return files.select(F.col("path").alias("file_path"), F.col("modified_at").alias("landed_at"), "schema_id")


def _readable_side(probed: DataFrame, lists: list[list[str]] | None = None) -> DataFrame:
    return bounded_broadcast(compact_files(probed, lists if lists is not None else schema_lists(probed)))


def scan_drifted_rows(rows: DataFrame, probed: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Text rows of readable files, each column NULL where its file lacks it.

    Columns are every text column of ``rows`` followed by any other name a
    readable file lists, so the schema is stable whichever files a load sees.

    ``rows`` holds text rows of the raw zone (``file_path``, ``row_index`` and
    one column per raw column).  The listing side is one compact row per file
    (path, landing time, schema id) and is broadcast when its size is proven
    small, so the rows are never shuffled for this join; which schemas hold
    which column is decided on the driver from the few distinct schemas.
    ``landed_at`` carries the file's modification time for the choice of the
    latest version downstream.
    """
    lists = schema_lists(probed)
    if names is None:
        own = [c for c in rows.columns if c not in ("file_path", "row_index")]
        names = own + [n for n in column_union(probed, lists=lists) if n not in own]
    joined = spread_small_scan(rows).join(_readable_side(probed, lists), "file_path")
    cols = []
    for n in names:
        having = [i for i, names_of in enumerate(lists) if n in names_of]
        value = F.col(f"`{n}`") if n in rows.columns else F.lit(None)
        cols.append(F.when(F.col("schema_id").isin(having), value).cast("string").alias(n))
    return joined.select("file_path", "row_index", *cols, "landed_at")


def union_by_name(frames: list[DataFrame], allow_missing: bool = False) -> DataFrame:
    """UNION ALL by column name; a different column set fails unless allowed."""
    if not frames:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def union_raw_rows(rows: DataFrame, probed: DataFrame, allow_missing: bool = False) -> DataFrame:
    """Readable raw rows combined by column name (see ``scan_drifted_rows``).

    Without ``allow_missing`` the job fails when files disagree on their
    column sets, naming one file of each set.
    """
    if not allow_missing:
        require_same_columns(probed)
    return scan_drifted_rows(rows, probed)


def stringify_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast every column except ``keep`` to STRING under its own name."""
    return df.select(*[F.col(f"`{c}`") if c in keep else F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def stringify_long(rows: DataFrame, probed: DataFrame) -> DataFrame:
    """Long form of the text rows: one row per (row, column the file lists)."""
    value_cols = [c for c in rows.columns if c not in ("file_path", "row_index")]
    by_name = F.create_map(*[x for c in value_cols for x in (F.lit(c), F.col(f"`{c}`").cast("string"))])
    lists = schema_lists(probed)
    schemas = F.broadcast(
        rows.sparkSession.createDataFrame(list(enumerate(lists)), "schema_id int, column_names array<string>")
    )
    joined = rows.join(_readable_side(probed, lists), "file_path").join(schemas, "schema_id")
    return joined.select(
        "file_path", "row_index", F.explode("column_names").alias("column_name"), by_name.alias("_values")
    ).select("file_path", "row_index", "column_name", F.element_at("_values", F.col("column_name")).alias("value"))


def file_row_counts(probed: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows per discovered file: 0 for empty readable files, NULL if unreadable.

    Rows are counted per file first (a partial aggregate), so only one small
    row per file meets the listing.
    """
    counts = rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("n"))
    return probed.join(counts, probed.path == counts.file_path, "left").select(
        "path", F.when(F.col("readable"), F.coalesce("n", F.lit(0)).cast("long")).alias("rows")
    )


def schema_drift_report(probed: DataFrame) -> DataFrame:
    """Per (column name, type) pair of readable files: files and first/last seen."""
    pairs = probed.where("readable").select(
        "path", "modified_at", F.explode(F.arrays_zip("column_names", "column_types")).alias("p")
    )
    return pairs.groupBy(
        F.col("p.column_names").alias("column_name"), F.col("p.column_types").alias("column_type")
    ).agg(
        F.countDistinct("path").alias("files"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
    )


UPLOAD_PATH = r"^s3a://raw/([^/]+)/upload_id=([^/]+)/(.+)$"


def raw_zone_inventory(listing: DataFrame, rows: DataFrame) -> DataFrame:
    """Per dataset and upload: files, Parquet files, readable files, rows, bytes."""
    files = listing.where(F.col("path").rlike(UPLOAD_PATH)).select(
        "path",
        F.regexp_extract("path", UPLOAD_PATH, 1).alias("dataset"),
        F.regexp_extract("path", UPLOAD_PATH, 2).alias("upload_id"),
        "byte_length",
        "modified_at",
        F.col("path").endswith(".parquet").alias("is_parquet"),
        (F.col("path").endswith(".parquet") & (F.col("magic") == "PAR1") & F.col("column_names").isNotNull()).alias(
            "is_readable"
        ),
    )
    counts = rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("n"))
    joined = files.join(counts, files.path == counts.file_path, "left")
    return joined.groupBy("dataset", "upload_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("is_parquet").alias("parquet_files"),
        F.count_if(F.coalesce("is_readable", F.lit(False))).alias("readable"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.sum("byte_length").cast("long").alias("bytes"),
        F.min("modified_at").alias("first_landed"),
        F.max("modified_at").alias("last_landed"),
    )


# ---------------------------------------------------------------------------
# Real files


def _spark_type_name(t) -> str:
    import pyarrow as pa

    if pa.types.is_int64(t):
        return "bigint"
    if pa.types.is_int32(t):
        return "int"
    if pa.types.is_int16(t):
        return "smallint"
    if pa.types.is_int8(t):
        return "tinyint"
    if pa.types.is_float32(t):
        return "float"
    if pa.types.is_float64(t):
        return "double"
    if pa.types.is_boolean(t):
        return "boolean"
    if pa.types.is_timestamp(t):
        return "timestamp" if t.tz else "timestamp_ntz"
    if pa.types.is_date(t):
        return "date"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_binary(t) or pa.types.is_large_binary(t):
        return "binary"
    return str(t)


FILE_SCHEMA = T.StructType(
    [
        *LISTING_SCHEMA.fields,
        T.StructField("uri", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def open_footer(head: bytes, tail: bytes, size: int) -> dict:
    """What a Parquet file says of itself, from its first 4 bytes and its footer with the 8 bytes after it.

    Gives ``rows``, ``column_names``, ``column_types`` and, for a landed chunk,
    ``stored_at``, or a ``reason``
    (``empty``, ``not_parquet``, ``truncated`` or ``bad_footer``) and the ``error``.
    """
    import pyarrow as pa
    import pyarrow.parquet as pq

    if size == 0:
        return {"reason": "empty", "error": "the file has no bytes"}
    if size < 12 or head != b"PAR1":
        return {"reason": "not_parquet", "error": f"{NOT_PARQUET}: {size} bytes that start with {head!r}"}
    if tail[-4:] != b"PAR1":
        return {"reason": "truncated", "error": f"the file is cut off: it ends with {tail[-4:]!r}"}
    try:
        metadata = pq.read_metadata(pa.BufferReader(head + tail))
        schema = metadata.schema.to_arrow_schema()
    except (pa.ArrowException, OSError) as error:  # the bytes are in memory, so this is no storage error
        return {"reason": "bad_footer", "error": str(error) or type(error).__name__}
    stored_at = (metadata.metadata or {}).get(STORED_AT)
    return {
        "stored_at": stored_at and dt.datetime.fromisoformat(stored_at.decode()),
        "rows": metadata.num_rows,
        "column_names": [field.name for field in schema],
        "column_types": [_spark_type_name(field.type) for field in schema],
    }


def file_store(uri: str):
    """The pyarrow file system of a URI or absolute path, and the path in it."""
    from pyarrow import fs

    # Spark leaves letters beyond ASCII as they are.
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", quote(uri, safe=punctuation)) if ":" in uri else uri)


def _probe_footers(batches):
    """Open each listed file's footer (on executors); storage and permission errors stop the job."""
    import pyarrow as pa

    names = ["magic", "column_names", "column_types", "uri", "rows", "reason", "error"]
    types = [pa.string(), *[pa.list_(pa.string())] * 2, pa.string(), pa.int64(), pa.string(), pa.string()]
    for batch in batches:
        found = []
        for uri, size in zip(batch.column("uri").to_pylist(), batch.column("byte_length").to_pylist()):
            filesystem, path = file_store(uri)
            with filesystem.open_input_file(path) as file:
                head = file.read(4)
                file.seek(max(0, size - 8))
                tail = file.read(8)
                footer = int.from_bytes(tail[:4], "little") + 8
                if tail[4:] == b"PAR1" and 8 < footer <= size:
                    file.seek(size - footer)
                    tail = file.read(footer)
            found.append({"magic": head.decode("latin-1"), "uri": uri, **open_footer(head, tail, size)})
        paths = pa.array([unquote(f["uri"]) for f in found], pa.string())
        columns = [pa.array([f.get(n) for f in found], t) for n, t in zip(names, types)]
        times = [f.get("stored_at") or t for f, t in zip(found, batch.column("modified_at").to_pylist())]
        yield pa.record_batch([paths, batch.column("byte_length"), pa.array(times, pa.timestamp("us")), *columns], FILE_SCHEMA.names)


def list_raw_zone(spark: SparkSession, root_glob: str) -> DataFrame:
    """Build a raw-zone listing from the files under ``root_glob``.

    File metadata comes from the ``binaryFile`` source without reading file
    contents; footers are read in parallel on executors, one task per slice
    of the listing.  Beyond the columns of a listing it has ``uri`` (the path as
    Spark's readers write it, percent-encoded), ``rows``, and ``reason`` and
    ``error`` for files that do not open (see ``open_footer``).  ``modified_at``
    of a landed chunk is the time its CSV file was stored.
    """
    source = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root_glob)
    modified = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("modificationTime").cast("timestamp_ntz"))
    files = source.select(F.col("_metadata.file_path").alias("uri"), F.col("length").alias("byte_length"), modified.alias("modified_at"))
    # The source lists files without bytes but gives no rows for them.
    named = spark.createDataFrame([(uri,) for uri in source.inputFiles()], "uri string")
    same = F.regexp_replace("uri", "^file:/+", "file:/").alias("name")  # local files are spelled both ways
    empty = named.select("uri", same).join(files.select(same), "name", "left_anti").collect()
    if empty:
        times = [(r["uri"], 0, modified_time(spark, unquote(r["uri"]))) for r in empty]
        files = files.unionByName(spark.createDataFrame(times, "uri string, byte_length long, modified_at timestamp_ntz"))
    return files.mapInArrow(_probe_footers, FILE_SCHEMA)


def literal_path(path: str) -> str:
    """A path whose pattern characters stand for themselves in Spark's readers."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def read_drifted_parquet(spark: SparkSession, probed: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Read readable files as text rows, one scan per distinct footer schema.

    Every file in a scan shares one exact schema, so the vectorised reader
    stays on and no file is skipped for its types.  Times with a zone are
    printed in UTC.  Rows carry ``file_path``, ``row_index`` (from
    ``_metadata``) and ``landed_at``.
    """
    probed = probed if "uri" in probed.columns else probed.withColumn("uri", F.col("path"))
    groups = (
        probed.where("readable")
        .groupBy("column_names", "column_types")
        .agg(F.collect_list("uri").alias("uris"))
        .collect()
    )
    if names is None:
        names = column_union(probed)
    frames = []
    for g in groups:
        schema = T.StructType(
            [T.StructField(n, T._parse_datatype_string(t)) for n, t in zip(g["column_names"], g["column_types"])]
        )
        df = spark.read.schema(schema).parquet(*[literal_path(unquote(uri)) for uri in g["uris"]])
        zoned = {n for n, t in zip(g["column_names"], g["column_types"]) if t == "timestamp"}
        values = [P.utc_text(F.col(f"`{n}`")).alias(n) if n in zoned else F.col(f"`{n}`") for n in g["column_names"]]
        located = df.select(*values, "_metadata.file_path", "_metadata.row_index")
        own = stringify_columns(located, keep=("file_path", "row_index"))
        frames.append(
            own.select(
                "file_path",
                "row_index",
                *[(F.col(f"`{n}`") if n in g["column_names"] else F.lit(None).cast("string")).alias(n) for n in names],
            )
        )
    rows = union_by_name(frames)
    landed = probed.where("readable").select("uri", "path", F.col("modified_at").alias("landed_at"))
    located = rows.join(bounded_broadcast(landed), F.col("file_path") == F.col("uri"))
    return located.select(F.col("path").alias("file_path"), *[c for c in rows.columns if c != "file_path"], "landed_at")
