"""Day-partitioned tables: create on the first load, upsert on later loads.

A table is either a folder of Parquet files (``path``, see ``snapshots``) or a
catalogue table (``name``, ``namespace.table``), partitioned by a day column.
An upsert touches only the days its source touches:

1. the source's distinct days are collected (at most one value per day);
2. the target is read with a filter on those days, so partition pruning
   skips every other day;
3. the merged rows of those days are written beside the table's files;
4. a folder table then publishes all of them in one step.  A catalogue table
   has its days replaced by dynamic partition overwrite; a note says which
   days, and a load that finds one left by a stopped load finishes it first.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tripyard import TRIP_KEY
from tripyard.functions import parsing as P
from tripyard.operators.dedup import best_versions
from tripyard.operators.upsert import merge_upsert, with_keys_in
from tripyard.session import new_work_dir, read_note, shared_root, write_note
from tripyard.sinks import snapshots

PARTITION_COLUMN = "pickup_day"
# An upsert cuts days that may get more rows into slices, each merged and written by one task.
ROWS_PER_SLICE = 500_000


@dataclasses.dataclass(frozen=True)
class PartitionedTable:
    """Where a day-partitioned table lives: a folder or a catalogue name.

    ``rows_per_file``, ``order`` and ``files_per_day`` shape the data files of a folder table (see
    ``snapshots.write_load``).
    """

    path: str | None = None
    name: str | None = None
    partition_col: str = PARTITION_COLUMN
    location: str | None = None
    rows_per_file: int = 0
    order: tuple[str, ...] = ()
    files_per_day: int = 1

    def __post_init__(self) -> None:
        if (self.path is None) == (self.name is None):
            raise ValueError("give exactly one of path or name")

    def exists(self, spark: SparkSession) -> bool:
        if self.name is not None:
            return spark.catalog.tableExists(self.name)
        return snapshots.read_version(spark, self.path) is not None

    def read(self, spark: SparkSession, version: int | None = None, file_col: str | None = None) -> DataFrame:
        """The table's rows; of a folder table also those of an earlier ``version``, and each row's data file."""
        if self.name is not None:
            return spark.table(self.name)
        found = snapshots.read_version(spark, self.path, version)
        if found is None:
            raise FileNotFoundError(f"{self.path} holds no table" + (f" version {version}" if version else ""))
        return snapshots.read_rows(spark, self.path, found, file_col)

    def notes(self, spark: SparkSession) -> dict:
        """What loads noted about a folder table (nothing for other tables)."""
        found = snapshots.read_version(spark, self.path) if self.path is not None else None
        return {"version": found.number, **found.notes} if found else {}


def create_partitioned_table(spark: SparkSession, df: DataFrame, table: PartitionedTable, notes: dict | None = None) -> None:
    """Create the table from ``df``, partitioned by day, Snappy-compressed Parquet.

    For a catalogue table the namespace is created first if missing.  Rows
    with a NULL day land in the default (NULL) partition.  ``notes`` are kept
    with a folder table.
    """
    if table.name is not None:
        rows = df.hint("rebalance", F.col(table.partition_col))
        if "." in table.name:
            ns = table.name.rsplit(".", 1)[0]
            loc = f" LOCATION '{table.location}'" if table.location else ""
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}{loc}")
        (
            rows.writeTo(table.name)
            .using("parquet")
            .option("compression", "snappy")
            .partitionedBy(F.col(table.partition_col))
            .create()
        )
    else:
        snapshots.require_free(spark, table.path)
        snapshots.discard_unpublished(spark, table.path)
        load = snapshots.write_load(df, table.path, table.partition_col, table.rows_per_file, table.order, table.files_per_day)
        snapshots.publish(spark, table.path, load, df.schema, set(), notes)


def overwrite_days(spark: SparkSession, staged: DataFrame, table: PartitionedTable) -> None:
    """Replace exactly the days of a catalogue table that are present in ``staged``; other days stay."""
    rows = staged.hint("rebalance", F.col(table.partition_col))
    key = "spark.sql.sources.partitionOverwriteMode"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        rows.select(*spark.table(table.name).columns).write.insertInto(table.name, overwrite=True)
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def clear_day(spark: SparkSession, table: PartitionedTable, day) -> None:
    """Overwrite one day of a catalogue table with no rows: every row there moved to another day."""
    pc = table.partition_col
    columns = ", ".join(f"`{c}`" for c in spark.table(table.name).columns if c != pc)
    value = "NULL" if day is None else f"DATE'{day}'"
    spark.sql(f"INSERT OVERWRITE TABLE {table.name} PARTITION ({pc} = {value}) SELECT {columns} FROM {table.name} WHERE false")


def touched_days(source: DataFrame, partition_col: str = PARTITION_COLUMN) -> list:
    """The distinct days of a load's source (NULL included), collected once."""
    return [r[0] for r in source.select(partition_col).distinct().collect()]


def day_sizes(rows: DataFrame, partition_col: str = PARTITION_COLUMN) -> dict:
    """The number of rows of each day (NULL included), collected once."""
    return {r[0]: r[1] for r in rows.groupBy(partition_col).agg(F.count(F.lit(1))).collect()}


def slices_per_day(*sizes: dict) -> int:
    """Into how many slices a merge cuts each day, from the ``day_sizes`` of what it brings together."""
    return 1 + sum(max(days.values(), default=0) for days in sizes) // ROWS_PER_SLICE


def day_filter(days: list, partition_col: str = PARTITION_COLUMN):
    values = [d for d in days if d is not None]
    cond = F.col(partition_col).isin(values) if values else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col(partition_col).isNull()
    return cond


def swap_note(spark: SparkSession, table: PartitionedTable) -> str:
    """Where the note about days of a catalogue table being replaced is kept."""
    return f"{shared_root(spark)}/tripyard/swap-{table.name}.json"


def swap_days(spark: SparkSession, stage_dir: str, days: list, table: PartitionedTable) -> None:
    """Replace ``days`` of a catalogue table by the rows in ``stage_dir``; a day without rows there is emptied."""
    note = swap_note(spark, table)
    write_note(spark, note, json.dumps({"stage_dir": stage_dir, "days": [d and d.isoformat() for d in days]}))
    staged = spark.read.parquet(stage_dir)
    empty = set(days) - {r[0] for r in staged.select(table.partition_col).distinct().collect()}
    overwrite_days(spark, staged, table)
    for day in empty:
        clear_day(spark, table, day)
    write_note(spark, note, "")


def clean_up(spark: SparkSession, table: PartitionedTable) -> None:
    """Deal with what a stopped load left: finish a catalogue table's days, remove a folder table's unpublished files.

    A note cut short was written before the first or after the last day.
    """
    if table.path is not None:
        snapshots.discard_unpublished(spark, table.path)
        return
    try:
        noted = json.loads(read_note(spark, swap_note(spark, table)))
    except ValueError:
        return
    swap_days(spark, noted["stage_dir"], [d and dt.date.fromisoformat(d) for d in noted["days"]], table)


def replace_days(
    spark: SparkSession,
    rows: DataFrame,
    days: list,
    table: PartitionedTable,
    stage_dir: str | None = None,
    notes: dict | None = None,
    dealt: bool = False,
) -> None:
    """Write ``rows`` as the new content of ``days``, then show them to readers.

    ``notes`` are kept with a folder table (see ``snapshots.Version``);
    ``dealt`` is as in ``snapshots.write_load``.
    """
    if table.path is not None:
        load = snapshots.write_load(rows, table.path, table.partition_col, table.rows_per_file, table.order, table.files_per_day, dealt)
        snapshots.publish(spark, table.path, load, rows.schema, {snapshots.partition_name(table.partition_col, d) for d in days}, notes)
        return
    stage = stage_dir or new_work_dir(spark, "stage")
    rows.write.mode("errorifexists").option("compression", "snappy").parquet(stage)
    swap_days(spark, stage, days, table)


def repair_duplicates(spark: SparkSession, table: PartitionedTable, keys: list[str] = TRIP_KEY) -> int:
    """Leave one row per key in the table (see ``best_versions``); returns the number of rows removed.

    Only days that lose a row are rewritten.
    """
    clean_up(spark, table)
    pc = table.partition_col
    rows = table.read(spark)
    kept = best_versions(rows, keys)
    before = rows.groupBy(pc).agg(F.count(F.lit(1)).alias("n"))
    after = kept.groupBy(F.col(pc).alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    lost = before.join(after, before[pc].eqNullSafe(after["_day"]), "left").select(pc, (F.col("n") - F.coalesce("_n", F.lit(0))).alias("lost"))
    changed = lost.where("lost > 0").collect()
    if changed:
        days = [r[0] for r in changed]
        replace_days(spark, kept.where(day_filter(days, pc)), days, table)
    return sum(r["lost"] for r in changed)


@dataclasses.dataclass
class UpsertCounts:
    rows_before: int
    rows_after: int
    inserted: int
    updated: int
    kept_in_touched_days: int
    days: list


def extra_matched_days(
    spark: SparkSession,
    source: DataFrame,
    table: PartitionedTable,
    days: list,
    keys: list[str],
    day_source: str,
    null_safe: bool,
    version: int | None = None,
) -> list:
    """Days outside ``days`` that hold a table row matching a source key.

    Only rows whose day may disagree with their key are looked at: the NULL
    partition, and rows with a NULL ``day_source``.  Returns a short list of
    days (collected), usually empty.
    """
    target = table.read(spark, version)
    if day_source not in target.columns or day_source not in keys:
        return []
    pc = table.partition_col
    suspects = F.col(pc).isNull()
    if any(d is None for d in days):
        suspects = suspects | F.col(day_source).isNull()
    outside = target.where(~F.coalesce(day_filter(days, pc), F.lit(False)) & suspects).select(pc, *keys)
    if outside.isEmpty():
        return []
    src = source.select(*[F.col(k).alias("_s_" + k) for k in keys])
    cond = [outside[k].eqNullSafe(src["_s_" + k]) if null_safe else outside[k] == src["_s_" + k] for k in keys]
    matched = outside.join(src, cond, "left_semi").select(pc).distinct().collect()
    return [r[0] for r in matched if r[0] not in days]


def merged_days(
    spark: SparkSession,
    source: DataFrame,
    table: PartitionedTable,
    keys: list[str] = TRIP_KEY,
    null_safe: bool = True,
    days: list | None = None,
    day_source: str = "pickup_datetime",
    slices: int = 0,
) -> tuple[DataFrame, list]:
    """The touched days' rows after an upsert, labelled in ``change``, and those days.

    The key holds the day's source column (``day_source``), so a
    table row whose day agrees with it can only match a source row of the
    same day.  Rows that break that agreement can only sit in the NULL-day
    partition (a time without its day) or have a NULL time (a day without
    its time); those two small sets are checked as well, with filters the
    Parquet scan can answer from partition values and NULL counts, and any
    day holding a matched row joins the rewrite.

    Columns that only one side has are NULL in the rows of the other.
    With ``slices`` the key's day decides, with that many parts a day, which
    task gets a row; the result then needs no shuffle to be written by day.
    """
    if days is None:
        days = touched_days(source, table.partition_col)
    days = list(days) + extra_matched_days(spark, source, table, days, keys, day_source, null_safe)
    target = table.read(spark).where(day_filter(days, table.partition_col))
    schema = snapshots.wider_schema(target.schema, source.schema)
    if table.name is not None and len(schema) > len(target.columns):
        raise ValueError(f"{table.name} lacks columns: {schema.names[len(target.columns):]}")
    place = None
    if slices:
        day = F.coalesce(F.unix_date(P.utc_day(day_source)), F.lit(0)).cast("long")
        place = day * F.lit(slices) + F.pmod(F.xxhash64(*keys), F.lit(slices))
    old, new = snapshots.with_schema(target, schema), snapshots.with_schema(source, schema)
    return merge_upsert(old, new, keys, null_safe=null_safe, place=place), days


def upsert_table(
    spark: SparkSession,
    source: DataFrame,
    table: PartitionedTable,
    keys: list[str] = TRIP_KEY,
    null_safe: bool = True,
    stage_dir: str | None = None,
    days: list | None = None,
    day_source: str = "pickup_datetime",
    notes: dict | None = None,
) -> UpsertCounts:
    """Upsert a key-unique ``source`` into ``table``, rewriting only touched days.

    ``source`` should be materialised (read from files), as it is scanned for
    its days and again by the merge.  ``stage_dir`` is where a catalogue
    table's new days are kept until they are in place.
    """
    clean_up(spark, table)
    before, new = day_sizes(table.read(spark), table.partition_col), day_sizes(source, table.partition_col)
    slices = slices_per_day(before, new) if day_source in keys else 0
    merged, days = merged_days(spark, source, table, keys, null_safe, list(new) if days is None else days, day_source, slices)
    labels = Observation("upsert_labels")
    changes = [F.count_if(F.col("change") == c).alias(c) for c in ("inserted", "updated", "kept")]
    replace_days(spark, merged.observe(labels, *changes).drop("change"), days, table, stage_dir, notes, dealt=slices > 0)
    counts = {k: int(v) for k, v in labels.get.items()}
    return UpsertCounts(
        rows_before=sum(before.values()),
        rows_after=table.read(spark).count(),
        inserted=counts["inserted"],
        updated=counts["updated"],
        kept_in_touched_days=counts["kept"],
        days=days,
    )


@dataclasses.dataclass
class FileUpsertCounts:
    inserted: int
    updated: int
    kept_in_rewritten_files: int
    files_rewritten: int


def upsert_matching_files(
    spark: SparkSession,
    source: DataFrame,
    table: PartitionedTable,
    keys: list[str] = TRIP_KEY,
    day_source: str = "pickup_datetime",
    notes: dict | None = None,
) -> FileUpsertCounts:
    """Upsert a key-unique ``source`` into a folder table, rewriting only data files that hold one of its keys.

    For small late loads into large days.  A first scan reads the keys of the
    source's days to find those files; all other files stay, and new
    rows go to files of their own.  The result holds the rows that
    ``upsert_table`` gives.  ``source`` should be materialised.
    """
    if table.path is None:
        raise ValueError("only folder tables know their data files")
    clean_up(spark, table)
    pc = table.partition_col
    days = touched_days(source, pc)
    days += extra_matched_days(spark, source, table, days, keys, day_source, True)
    target = table.read(spark, file_col="_file").where(day_filter(days, pc)).select("_file", *keys)
    files = [r[0] for r in with_keys_in(target, source, keys).select("_file").distinct().collect()]

    schema = snapshots.wider_schema(table.read(spark).schema, source.schema)
    old = snapshots.with_schema(snapshots.read_parts(spark, table.path, table.read(spark).schema, files), schema)
    merged = merge_upsert(old, snapshots.with_schema(source, schema), keys)
    labels = Observation("file_upsert_labels")
    changes = [F.count_if(F.col("change") == c).alias(c) for c in ("inserted", "updated", "kept")]
    rows = merged.observe(labels, *changes).drop("change")
    load = snapshots.write_load(rows, table.path, pc, table.rows_per_file, table.order)
    snapshots.publish(spark, table.path, load, schema, set(), notes, set(files))
    counts = labels.get
    return FileUpsertCounts(int(counts["inserted"]), int(counts["updated"]), int(counts["kept"]), len(files))


def row_moves(spark: SparkSession, table: PartitionedTable, before: int) -> DataFrame:
    """Each row of a folder table with its data file (``data_file``) and the one it had in version ``before`` (``old_file``).

    ``old_file`` is NULL for rows that the earlier version lacks.  Of equal
    rows each is matched with another one.
    """
    new, old = table.read(spark, file_col="data_file"), table.read(spark, before, "old_file")
    columns = old.columns[:-1]
    old_files = old.select("old_file").distinct()
    stayed = new.join(old_files, F.col("data_file") == F.col("old_file"))
    moved = new.join(old_files, F.col("data_file") == F.col("old_file"), "left_anti")
    left = old.join(new.select("data_file").distinct(), F.col("data_file") == F.col("old_file"), "left_anti")

    def numbered(rows: DataFrame, file_col: str) -> DataFrame:
        return rows.withColumn("_copy", F.row_number().over(Window.partitionBy(*columns).orderBy(file_col)))

    moved = numbered(moved, "data_file").withColumn("_row", F.struct(*columns, "_copy"))
    left = numbered(left, "old_file").select(F.struct(*columns, "_copy").alias("_old_row"), "old_file")
    return stayed.unionByName(moved.join(left, F.col("_row") == F.col("_old_row"), "left").select(*new.columns, "old_file"))


def merge_into_catalog(source: DataFrame, name: str, keys: list[str] = TRIP_KEY, null_safe: bool = True) -> None:
    """MERGE a key-unique ``source`` into a catalogue table that supports it.

    For table formats with row-level MERGE (a V2 catalogue): matched rows are
    replaced, new rows inserted, nothing else deleted.  Needs such a format
    on the classpath; Parquet folders use ``upsert_table`` instead.
    """
    target = name.rsplit(".", 1)[-1]
    cond = None
    for k in keys:
        t, s = F.col(f"{target}.{k}"), F.col(f"s.{k}")
        part = t.eqNullSafe(s) if null_safe else (t == s)
        cond = part if cond is None else cond & part
    source.alias("s").mergeInto(name, cond).whenMatched().updateAll().whenNotMatched().insertAll().merge()
