"""The bronze load: raw zone to a clean, deduplicated, day-partitioned table.

``raw_to_bronze`` composes the whole job: discover and probe files (skipped
files are reported), reconcile drifting types as text, clean, keep the latest
version of each trip key, then create the table or upsert into it, rewriting
only the days the load touches, and write an audit row.  The deduplicated
source is written once to the shared work folder, with its counts observed
during that same job, and every later step reads it from there.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripyard import TRIP_KEY
from tripyard.functions import parsing as P
from tripyard.operators import cleaning, dedup
from tripyard.session import new_work_dir, write_wide_rows
from tripyard.sinks.tables import (
    FileUpsertCounts,
    PartitionedTable,
    create_partitioned_table,
    day_filter,
    touched_days,
    upsert_matching_files,
    upsert_table,
)
from tripyard.sources import raw_zone

log = logging.getLogger(__name__)

BRONZE_ORDER = cleaning.BRONZE_COLUMNS + ["pickup_day"]
# In tables that keep them: the raw file a trip came from, and when it landed.
SOURCE_COLUMNS = ["data_source", "landed_at"]


@dataclasses.dataclass
class LoadAudit:
    files_read: int
    files_skipped: int
    source_rows: int
    rows_filtered: int
    duplicates_removed: int
    loaded_rows: int
    rows_before: int
    rows_after: int
    inserted: int
    updated: int

    def as_frame(self, spark: SparkSession) -> DataFrame:
        row = dataclasses.asdict(self)
        schema = ", ".join(f"{k} bigint" for k in row)
        return spark.createDataFrame([tuple(int(v) for v in row.values())], schema)


@dataclasses.dataclass
class LoadResult:
    audit: LoadAudit
    skipped: list[tuple[str, str]]
    work_dir: str
    days: list
    at: dt.datetime | None = None


def bronze_source(rows: DataFrame, at: dt.datetime, columns: list[str] = BRONZE_ORDER) -> tuple[DataFrame, list[Observation]]:
    """Clean and deduplicate text rows into bronze layout, with observed counts."""
    seen, kept, unique = Observation("source_rows"), Observation("cleaned_rows"), Observation("loaded_rows")
    observed = rows.observe(seen, F.count(F.lit(1)).alias("n"))
    cleaned = cleaning.clean_trips(observed, at, carry=("file_path", "row_index", "landed_at"))
    cleaned = cleaned.observe(kept, F.count(F.lit(1)).alias("n"))
    latest = dedup.dedup_latest(cleaned)
    bronze = latest.withColumns({"pickup_day": P.utc_day("pickup_datetime"), "data_source": F.col("file_path")}).select(*columns)
    return bronze.observe(unique, F.count(F.lit(1)).alias("n")), [seen, kept, unique]


def without_outdated(staged: DataFrame, table: PartitionedTable, work: str) -> DataFrame:
    """New trips without those that the table already has from a later file (of the same time: a greater path).

    Only table rows that landed after the oldest new one are looked at, so a
    load of newly landed files reads almost nothing here.
    """
    spark = staged.sparkSession
    oldest = staged.select(F.min("landed_at").cast("string")).first()[0]
    later = table.read(spark).where(day_filter(touched_days(staged)) & (F.col("landed_at") >= F.lit(oldest).cast("timestamp_ntz")))
    if later.isEmpty():
        return staged
    later = later.select(*[F.col(k).alias(f"_l_{k}") for k in TRIP_KEY], F.struct(*SOURCE_COLUMNS[::-1]).alias("_later"))
    same = [F.col(k).eqNullSafe(F.col(f"_l_{k}")) for k in TRIP_KEY]
    current = staged.join(later, [*same, F.col("_later") > F.struct(*SOURCE_COLUMNS[::-1])], "left_anti")
    current.write.parquet(f"{work}/current")
    return spark.read.schema(staged.schema).parquet(f"{work}/current")


def load_rows(
    spark: SparkSession,
    text: DataFrame,
    table: PartitionedTable,
    at: dt.datetime,
    work: str,
    files_read: int = 0,
    skipped: list[tuple[str, str]] | None = None,
    null_safe: bool = True,
    keep_sources: bool = False,
    notes: dict | None = None,
) -> LoadResult:
    """Clean, deduplicate and create-or-upsert text rows into ``table``.

    ``text`` holds raw text rows with ``file_path``, ``row_index`` and
    ``landed_at``.  The deduplicated source is written once below ``work``
    (its counts observed in that job); the table step reads it from there.
    A table that keeps its trips' sources (``keep_sources``, or an earlier
    load's) never has a trip replaced by an older file's version.  ``notes``
    are published with the rows.
    """
    skipped = skipped or []
    exists = table.exists(spark)
    has_sources = exists and set(SOURCE_COLUMNS) <= set(table.read(spark).columns)
    columns = BRONZE_ORDER + SOURCE_COLUMNS if keep_sources or has_sources else BRONZE_ORDER
    source, (seen, kept, unique) = bronze_source(text, at, columns)
    write_wide_rows(source, f"{work}/source")
    staged = spark.read.schema(source.schema).parquet(f"{work}/source")
    source_rows, cleaned_rows, loaded_rows = (int(o.get["n"]) for o in (seen, kept, unique))

    if exists:
        if has_sources:
            staged = without_outdated(staged, table, work)
        before = table.notes(spark)
        base = {} if "base" in before or not before else {"base": before["version"]}  # the last version without raw files
        counts = upsert_table(spark, staged, table, null_safe=null_safe, stage_dir=f"{work}/merged", notes=base | (notes or {}))
        rows_before, rows_after = counts.rows_before, counts.rows_after
        inserted, updated, days = counts.inserted, counts.updated, counts.days
    else:
        create_partitioned_table(spark, staged, table, notes)
        rows_before, rows_after = 0, table.read(spark).count()
        inserted, updated = loaded_rows, 0
        days = [r[0] for r in staged.select("pickup_day").distinct().collect()]

    audit = LoadAudit(
        files_read=files_read,
        files_skipped=len(skipped),
        source_rows=source_rows,
        rows_filtered=source_rows - cleaned_rows,
        duplicates_removed=cleaned_rows - loaded_rows,
        loaded_rows=loaded_rows,
        rows_before=rows_before,
        rows_after=rows_after,
        inserted=inserted,
        updated=updated,
    )
    audit.as_frame(spark).write.mode("overwrite").parquet(f"{work}/audit")
    if skipped:
        spark.createDataFrame(skipped, "path string, error string").write.mode("overwrite").parquet(f"{work}/skipped")
    return LoadResult(audit=audit, skipped=skipped, work_dir=work, days=days, at=at)


def of_upload(upload_id: str) -> Column:
    """Whether a raw file's path holds the folder of an upload."""
    return F.col("path").contains(f"/upload_id={upload_id}/")


def without_uploads(probed: DataFrame, withdrawn: list[str]) -> DataFrame:
    """Files of all but the given uploads."""
    for upload_id in withdrawn:
        probed = probed.where(~of_upload(upload_id))
    return probed


def raw_to_bronze(
    spark: SparkSession,
    listing: DataFrame,
    rows: DataFrame,
    table: PartitionedTable,
    at: dt.datetime,
    glob: str = raw_zone.DEFAULT_RAW_GLOB,
    allow_missing: bool = True,
    null_safe: bool = True,
    work_dir: str | None = None,
    probed: DataFrame | None = None,
) -> LoadResult:
    """Load the raw zone selected by ``glob`` into ``table`` at run time ``at``.

    ``listing`` is a raw-zone listing (see ``sources.raw_zone``) and ``rows``
    its text rows; for real files use ``list_raw_zone`` and
    ``read_drifted_parquet``.  Raises when no file matches or none is
    readable.  Returns the audit counts and the skipped files.
    """
    work = work_dir or new_work_dir(spark, "bronze-load")
    if probed is None:
        probed = raw_zone.probe_files(raw_zone.discover_files(listing, glob))
    probed = without_uploads(probed, table.notes(spark).get("withdrawn", []))
    skipped = [(r["path"], r["error"]) for r in probed.where(~F.col("readable")).select("path", "error").collect()]
    for path, error in skipped:
        log.warning("skipping %s: %s", path, error)
    files_read = probed.where("readable").count()
    text = raw_zone.union_raw_rows(rows, probed, allow_missing=allow_missing)
    return load_rows(spark, text, table, at, work, files_read, skipped, null_safe)


def late_files_to_bronze(spark: SparkSession, files: DataFrame, rows: DataFrame, table: PartitionedTable, at: dt.datetime) -> FileUpsertCounts:
    """Load a few late raw files (probed) into a folder table, leaving data files without a replaced trip as they are."""
    work = new_work_dir(spark, "late-files")
    tracked = set(SOURCE_COLUMNS) <= set(table.read(spark).columns)
    source, _ = bronze_source(raw_zone.scan_drifted_rows(rows, files), at, BRONZE_ORDER + SOURCE_COLUMNS if tracked else BRONZE_ORDER)
    write_wide_rows(source, f"{work}/source")
    staged = spark.read.schema(source.schema).parquet(f"{work}/source")
    if tracked:
        staged = without_outdated(staged, table, work)
    counts = upsert_matching_files(spark, staged, table)
    log.info("%d trips updated, %d inserted, %d data files rewritten", counts.updated, counts.inserted, counts.files_rewritten)
    return counts


def parquet_to_bronze(
    spark: SparkSession, discovered: DataFrame, table: PartitionedTable, at: dt.datetime, work: str, order: Column | None = None
) -> LoadResult:
    """Load real Parquet files into ``table``; files that do not open are skipped and reported with their error.

    ``discovered`` holds the wanted files of a ``raw_zone.list_raw_zone``
    listing.  It is stored first, so that each footer is opened once.  Of files
    with the same time the one with the greater ``order`` counts as the later
    (by default the greater path).
    """
    discovered.write.parquet(f"{work}/files")
    probed = raw_zone.probe_files(spark.read.parquet(f"{work}/files"))
    probed = without_uploads(probed, table.notes(spark).get("withdrawn", []))
    skipped = [(r["path"], r["error"]) for r in probed.where(~F.col("readable")).select("path", "error").collect()]
    for path, error in skipped:
        log.warning("skipping %s: %s", path, error)
    rows = raw_zone.read_drifted_parquet(spark, probed, cleaning.RAW_COLUMNS)
    if order is not None:
        rows = rows.withColumn("file_path", order)
    return load_rows(spark, rows, table, at, work, probed.where("readable").count(), skipped)


def landing_hour() -> Column:
    """The start of the hour of ``modified_at``, whatever the session time zone."""
    return F.concat(F.substring(F.col("modified_at").cast("timestamp_ntz").cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def hourly_groups(listing: DataFrame, glob: str = raw_zone.DEFAULT_RAW_GLOB) -> list[dt.datetime]:
    """The distinct landing hours of the readable files, ascending."""
    probed = raw_zone.probe_files(raw_zone.discover_files(listing, glob))
    hours = probed.where("readable").select(landing_hour().alias("h")).distinct()
    return sorted(r["h"] for r in hours.collect())


def replay_hourly(
    spark: SparkSession,
    listing: DataFrame,
    rows: DataFrame,
    table: PartitionedTable,
    glob: str = raw_zone.DEFAULT_RAW_GLOB,
) -> list[LoadResult]:
    """Load the raw zone as hourly loads in landing order.

    Files are grouped by the hour of their modification time; each group is
    loaded on its own, in ascending hour, with run time ``hour + 1h``, into
    the table the previous load left.  A key loaded in several hours keeps
    the latest hour's version.
    """
    probed = raw_zone.probe_files(raw_zone.discover_files(listing, glob)).persist()
    results = []
    try:
        for hour in hourly_groups(listing, glob):
            in_hour = probed.where(landing_hour() == F.lit(hour).cast("timestamp_ntz"))
            at = (hour + dt.timedelta(hours=1)).replace(tzinfo=dt.timezone.utc)
            results.append(raw_to_bronze(spark, listing, rows, table, at, glob, probed=in_hour))
    finally:
        probed.unpersist()
    return results


def partition_stats(table: DataFrame) -> DataFrame:
    """Rows, distinct keys, revenue and last ingestion per day partition."""
    return table.groupBy("pickup_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(dedup.key_struct()).alias("distinct_keys"),
        P.sum_money("total_amount").alias("revenue"),
        F.max("ingestion_timestamp").alias("last_ingestion"),
    )


def create_table_from_raw(
    spark: SparkSession, listing: DataFrame, rows: DataFrame, table: PartitionedTable, at: dt.datetime
) -> DataFrame:
    """First load: create the table from the deduplicated raw zone, read it back."""
    if table.exists(spark):
        raise ValueError(f"{table.name or table.path} already exists")
    raw_to_bronze(spark, listing, rows, table, at)
    return table.read(spark).select(*BRONZE_ORDER)


def load_history(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    """One row per load: its run time and audit counts, in load order."""
    fields = [f.name for f in dataclasses.fields(LoadAudit)]
    rows = [(i + 1, r.at, *[int(getattr(r.audit, f)) for f in fields]) for i, r in enumerate(results)]
    schema = "load_no int, run_at timestamp, " + ", ".join(f"{f} bigint" for f in fields)
    return spark.createDataFrame(rows, schema)
