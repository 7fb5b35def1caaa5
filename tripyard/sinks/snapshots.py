"""Folder tables whose loads become visible in one step.

A load writes the partitions it replaces to a folder of its own,
``{path}/data/load={id}/{partition}``, which nobody reads yet.  Publishing adds
one small file to ``{path}/_versions`` that says where each partition's rows
lie; the file with the highest number is the table.  So readers see
all of a load or nothing of it, a load that dies leaves the table as it was,
and older versions can still be read.

A partition is a load's whole folder, or, once a load has rewritten only some
of its data files, a list of files and folders of several loads.

A table needs a single writer.  Folders of unpublished loads are removed by
the session that wrote them; those of other sessions are only listed
(``unpublished_loads``).
"""

from __future__ import annotations

import dataclasses
import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.session import delete_dir, list_files, list_subdirs, move_new, path_exists, read_note, write_note

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Load folders that this session wrote and has not published, by table.
_written: dict[str, set[str]] = {}


@dataclasses.dataclass(frozen=True)
class Version:
    """What a table holds: its schema, the folders and files (below ``data``) of each partition, and notes that later loads keep."""

    number: int
    schema: T.StructType
    parts: dict[str, list[str]]
    notes: dict = dataclasses.field(default_factory=dict)


def partition_name(column: str, value) -> str:
    return f"{column}={NULL_PARTITION if value is None else value}"


def read_version(spark: SparkSession, path: str, number: int | None = None) -> Version | None:
    """The given version of a table, or its latest; None if nothing was published."""
    names = list_files(spark, f"{path}/_versions")
    name = max(names, default=None) if number is None else f"{number:010}.json"
    if name not in names:
        return None
    found = json.loads(read_note(spark, f"{path}/_versions/{name}"))
    return Version(int(name.split(".")[0]), T.StructType.fromJson(found["schema"]), found["parts"], found["notes"])


def wider_schema(schema: T.StructType, other: T.StructType) -> T.StructType:
    """``schema`` with the columns that only ``other`` has at its end."""
    return T.StructType([*schema.fields, *[f for f in other.fields if f.name not in schema.names]])


def with_schema(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows with the columns of ``schema``, NULL where they lack one."""
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parts(spark: SparkSession, path: str, schema: T.StructType, parts: list[str], file_col: str | None = None) -> DataFrame:
    """The rows of some folders and files of a table; ``file_col`` names the data file (below ``data``) of each row."""
    if not parts:
        return with_schema(spark.createDataFrame([], schema), schema.add(file_col, "string") if file_col else schema)
    rows = spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*[f"{path}/data/{part}" for part in parts])
    file = [F.substring_index("_metadata.file_path", "/", -3).alias(file_col)] if file_col else []
    return rows.select(*schema.names, *file)


def read_rows(spark: SparkSession, path: str, version: Version, file_col: str | None = None) -> DataFrame:
    return read_parts(spark, path, version.schema, [part for _, own in sorted(version.parts.items()) for part in own], file_col)


def in_slices(rows: DataFrame, partition_col: str, slices: int, rows_per_file: int, order: tuple[str, ...]) -> DataFrame:
    """Deal rows to tasks so that each partition with enough rows gets at least ``slices`` data files.

    Partitions of ``slices * rows_per_file`` rows or more have as many files in
    any case; the others are small enough to be cut into ranges of ``order``.
    """
    sizes = rows.groupBy(F.col(partition_col).alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    sized = rows.join(F.broadcast(sizes), F.col(partition_col).eqNullSafe(F.col("_part")))
    small = F.lit(True) if not rows_per_file else F.col("_size") < slices * rows_per_file
    cut = F.ntile(slices).over(Window.partitionBy(partition_col).orderBy(*(order or (partition_col,)))) - 1
    tasks = max(slices, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    place = F.pmod(F.xxhash64(partition_col) + F.col("_slice"), F.lit(tasks)).cast("int")
    dealt = sized.where(small).withColumn("_slice", cut).repartitionById(tasks, place)
    large = sized.where(~small).hint("rebalance", F.col(partition_col))
    return dealt.select(*rows.columns).unionByName(large.select(*rows.columns))


def write_load(
    rows: DataFrame, path: str, partition_col: str, rows_per_file: int = 0, order: tuple[str, ...] = (), files_per_partition: int = 1, dealt: bool = False
) -> str:
    """Write rows as a new, unpublished load of the table; returns its id.

    With ``rows_per_file`` no data file holds more rows; with ``order`` each
    holds a narrow range of those columns.  A partition with at least
    ``files_per_partition`` rows has at least as many data files.  Rows that are
    ``dealt`` lie by partition in few tasks already and are not shuffled again.
    """
    load = uuid.uuid4().hex
    _written.setdefault(path, set()).add(load)
    if files_per_partition > 1:
        rows = in_slices(rows, partition_col, files_per_partition, rows_per_file, order)
    elif not dealt:
        rows = rows.hint("rebalance", F.col(partition_col))
    if order:
        rows = rows.sortWithinPartitions(partition_col, *order)
    (
        rows.write.option("compression", "snappy")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(partition_col)
        .parquet(f"{path}/data/load={load}")
    )
    return load


def without_files(spark: SparkSession, path: str, parts: list[str], gone: set[str]) -> list[str]:
    """A partition's parts without some data files; a folder that holds one becomes a list of its other files."""
    left = []
    for part in parts:
        if part in gone:
            continue
        if any(file.startswith(f"{part}/") for file in gone):
            files = [f"{part}/{name}" for name in list_files(spark, f"{path}/data/{part}")]
            left += [file for file in files if file not in gone]
        else:
            left.append(part)
    return left


def publish(
    spark: SparkSession,
    path: str,
    load: str,
    schema: T.StructType,
    replaced: set[str],
    notes: dict | None = None,
    rewritten: set[str] = frozenset(),
) -> Version:
    """Add a written load's rows to the table, in place of what it rewrote.

    ``replaced`` names partitions that it rewrote as a whole, ``rewritten``
    single data files.  Columns that the table lacks are added to it, NULL in
    earlier rows.  ``notes`` are added to the table's notes.
    """
    before = read_version(spark, path) or Version(0, schema, {})
    gone: dict[str, set[str]] = {}
    for file in rewritten:
        gone.setdefault(file.split("/")[1], set()).add(file)
    parts = {p: without_files(spark, path, own, gone.get(p, set())) for p, own in before.parts.items() if p not in replaced}
    for partition in list_subdirs(spark, f"{path}/data/load={load}"):
        parts.setdefault(partition, []).append(f"load={load}/{partition}")
    parts = {p: own for p, own in parts.items() if own}
    version = Version(before.number + 1, wider_schema(before.schema, schema), parts, before.notes | (notes or {}))
    content = {"schema": version.schema.jsonValue(), "parts": parts, "notes": version.notes}
    draft = f"{path}/_versions/.{load}"
    write_note(spark, draft, json.dumps(content))
    move_new(spark, draft, f"{path}/_versions/{version.number:010}.json")
    _written[path].discard(load)
    return version


def discard_unpublished(spark: SparkSession, path: str) -> int:
    """Remove what stopped loads of this session left behind; returns how many there were."""
    left = _written.pop(path, set())
    for load in left:
        delete_dir(spark, f"{path}/data/load={load}")
    return len(left)


def unpublished_loads(spark: SparkSession, path: str) -> list[str]:
    """Load folders that no version of the table uses: space that stopped loads hold."""
    used = set()
    for name in list_files(spark, f"{path}/_versions"):
        parts = json.loads(read_note(spark, f"{path}/_versions/{name}"))["parts"]
        used |= {part.split("/")[0] for own in parts.values() for part in own}
    return [f for f in list_subdirs(spark, f"{path}/data") if f not in used]


def require_free(spark: SparkSession, path: str) -> None:
    """Fail if the folder holds a table already, or files of another kind."""
    if read_version(spark, path) is not None or path_exists(spark, f"{path}/_SUCCESS"):
        raise ValueError(f"{path} already holds a table")
