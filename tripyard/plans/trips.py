"""Jobs over the taxi raw zone: discovery, drift reconciliation, cleaning,
deduplication and the reports built on deduplicated trips.

Every public job takes ``(spark, tables_dir)`` — the folder holding the
``raw_files`` listing, the ``raw_trips`` text rows and the ``bronze_trips``
table — and returns a lazy DataFrame.  Only file listings, schema lists and
counts used for validation are collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard import TRIP_KEY
from tripyard.functions import parsing as P
from tripyard.operators import cleaning, dedup, upsert
from tripyard.sources import raw_zone
from tripyard.sources.tables import read_table

TRIP_TEXT_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]

CLEAN_COLUMNS = ["file_path", "row_index"] + cleaning.BRONZE_COLUMNS


def run_time(at: dt.datetime | None) -> dt.datetime:
    """The load's run time: ``at`` or now, in UTC to the microsecond."""
    if at is None:
        return dt.datetime.now(dt.timezone.utc)
    return at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------------------
# Raw zone


def probed_files(spark: SparkSession, tables_dir: str, glob: str = raw_zone.DEFAULT_RAW_GLOB) -> DataFrame:
    listing = read_table(spark, tables_dir, "raw_files")
    return raw_zone.probe_files(raw_zone.discover_files(listing, glob))


def taxi_rows(spark: SparkSession, tables_dir: str, allow_missing: bool = True, probed: DataFrame | None = None) -> DataFrame:
    """Text rows of the readable taxi files, with ``landed_at``."""
    if probed is None:
        probed = probed_files(spark, tables_dir)
    rows = read_table(spark, tables_dir, "raw_trips")
    return raw_zone.union_raw_rows(rows, probed, allow_missing=allow_missing)


def discover_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parquet files one directory level below the taxi raw-zone root."""
    listing = read_table(spark, tables_dir, "raw_files")
    return raw_zone.discover_files(listing).select("path", "byte_length", "modified_at")


def probe_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readability and schema of every discovered file."""
    return probed_files(spark, tables_dir).select("path", "readable", "error", "column_names", "column_types")


def scan_drifted_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of readable taxi files as text, each file with its own columns."""
    return taxi_rows(spark, tables_dir, allow_missing=True).drop("landed_at")


def union_by_name(spark: SparkSession, tables_dir: str, allow_missing: bool = True) -> DataFrame:
    """Text rows combined by column name; differing sets fail unless allowed."""
    return taxi_rows(spark, tables_dir, allow_missing=allow_missing).drop("landed_at")


def stringify_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of the text rows: one row per row and listed column."""
    rows = read_table(spark, tables_dir, "raw_trips")
    return raw_zone.stringify_long(rows, probed_files(spark, tables_dir))


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per discovered file; NULL for unreadable files."""
    rows = read_table(spark, tables_dir, "raw_trips").select("file_path")
    return raw_zone.file_row_counts(probed_files(spark, tables_dir), rows)


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which types the readable taxi files give each column, and how often."""
    return raw_zone.schema_drift_report(probed_files(spark, tables_dir))


def raw_zone_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and upload: files, readable files, rows, bytes, landing times."""
    listing = read_table(spark, tables_dir, "raw_files")
    rows = read_table(spark, tables_dir, "raw_trips").select("file_path")
    return raw_zone.raw_zone_inventory(listing, rows)


# ---------------------------------------------------------------------------
# Cleaning rules, one job per rule


def require_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose raw pickup and dropoff text are present."""
    return cleaning.require_not_null(taxi_rows(spark, tables_dir)).select("file_path", "row_index")


def int_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five code columns as ints: -1 for missing, NULL for junk."""
    rows = taxi_rows(spark, tables_dir)
    pairs = [
        ("VendorID", "vendor_id"),
        ("RatecodeID", "rate_code_id"),
        ("PULocationID", "pu_location_id"),
        ("DOLocationID", "do_location_id"),
        ("payment_type", "payment_type"),
    ]
    return rows.select("file_path", "row_index", *[P.int_code(a).alias(b) for a, b in pairs])


def non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger count and distance: 0 for missing, junk or negative."""
    rows = taxi_rows(spark, tables_dir)
    return rows.select(
        "file_path",
        "row_index",
        P.non_negative("passenger_count", "int").alias("passenger_count"),
        P.non_negative("trip_distance", "float").alias("trip_distance"),
    )


MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]


def zero_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight money columns as floats, 0 for missing or junk."""
    rows = taxi_rows(spark, tables_dir)
    return rows.select("file_path", "row_index", *[P.zero_fill(c).alias(c) for c in MONEY_COLUMNS])


def normalize_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store-and-forward flag: default N, trimmed, upper case."""
    rows = taxi_rows(spark, tables_dir)
    return rows.select("file_path", "row_index", P.normalize_flag("store_and_fwd_flag").alias("store_and_fwd_flag"))


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup and dropoff parsed with the fixed layout; NULL otherwise."""
    rows = taxi_rows(spark, tables_dir)
    return rows.select(
        "file_path",
        "row_index",
        P.parse_timestamp("tpep_pickup_datetime").alias("pickup_datetime"),
        P.parse_timestamp("tpep_dropoff_datetime").alias("dropoff_datetime"),
    )


def stamp_ingestion(spark: SparkSession, tables_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Kept rows, each with the load's single ingestion time."""
    kept = cleaning.require_not_null(taxi_rows(spark, tables_dir)).select("file_path", "row_index")
    return cleaning.stamp_ingestion(kept, at)


def cleaned(spark: SparkSession, tables_dir: str, at: dt.datetime | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Cleaned trips with ``file_path``, ``row_index`` and ``landed_at``."""
    if rows is None:
        rows = taxi_rows(spark, tables_dir)
    return cleaning.clean_trips(rows, run_time(at), carry=("file_path", "row_index", "landed_at"))


def clean_trips(spark: SparkSession, tables_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Raw text trips filtered, renamed and typed into the bronze schema."""
    return cleaned(spark, tables_dir, at).select(*CLEAN_COLUMNS)


def deduped(spark: SparkSession, tables_dir: str, at: dt.datetime | None = None, rows: DataFrame | None = None) -> DataFrame:
    """One cleaned row per trip key, the most recently landed version."""
    return dedup.dedup_latest(cleaned(spark, tables_dir, at, rows))


def dedup_latest(spark: SparkSession, tables_dir: str, at: dt.datetime | None = None) -> DataFrame:
    return deduped(spark, tables_dir, at).select(*CLEAN_COLUMNS)


def with_pickup_day(df: DataFrame) -> DataFrame:
    return df.withColumn("pickup_day", P.utc_day("pickup_datetime"))


def bronze_rows(df: DataFrame) -> DataFrame:
    """Cleaned rows in bronze table layout: bronze columns plus ``pickup_day``."""
    return with_pickup_day(df).select(*cleaning.BRONZE_COLUMNS, "pickup_day")


# ---------------------------------------------------------------------------
# Reports on deduplicated trips


def daily_trip_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trips, passengers, revenue and tips per pickup day."""
    trips = with_pickup_day(deduped(spark, tables_dir))
    return trips.groupBy("pickup_day").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").cast("long").alias("passengers"),
        P.sum_money("total_amount").alias("revenue"),
        P.sum_money("tip_amount").alias("tips"),
    )


def top_pickup_locations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k pickup locations with the most trips on each pickup day.

    Trips are aggregated per (day, location) before ranking, so the window
    sees at most one row per location and day however hot a location is.
    """
    trips = with_pickup_day(deduped(spark, tables_dir).where(F.col("pickup_datetime").isNotNull()))
    per_location = trips.groupBy("pickup_day", "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"), P.sum_money("fare_amount").alias("fare_total")
    )
    w = Window.partitionBy("pickup_day").orderBy(F.col("trips").desc(), F.col("pu_location_id").asc_nulls_last())
    ranked = per_location.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("pickup_day", "rank", "pu_location_id", "trips", "fare_total")


def location_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, distance, fares and mean duration per pickup/dropoff pair."""
    trips = deduped(spark, tables_dir)
    minutes = (F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")) / F.lit(60_000_000.0)
    return trips.groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.when(P.is_finite("trip_distance"), F.col("trip_distance").cast("double"))).alias("distance"),
        P.sum_money("fare_amount").alias("fare_total"),
        F.avg(minutes).alias("avg_minutes"),
    )


def hourly_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, passengers and tips per pickup hour (UTC) and vendor."""
    trips = deduped(spark, tables_dir).where(F.col("pickup_datetime").isNotNull())
    return trips.groupBy(P.utc_hour("pickup_datetime").alias("pickup_hour"), "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").cast("long").alias("passengers"),
        P.sum_money("tip_amount").alias("tips"),
    )


def approx_distinct_trip_keys(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct trip keys per pickup day.

    Sizes the deduplication before running it: one pass with a fixed-size
    sketch per day, no shuffle of the rows themselves.
    """
    trips = with_pickup_day(cleaned(spark, tables_dir))
    return trips.groupBy("pickup_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(dedup.key_struct(), rsd).cast("long").alias("approx_keys"),
    )


QUANTILES = [0.25, 0.5, 0.75, 0.99]


def fare_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate fare and distance quartiles and 99th percentile per day.

    ``percentile_approx`` keeps a bounded sketch per day and returns actual
    values with rank error at most n / accuracy.
    """
    trips = with_pickup_day(deduped(spark, tables_dir).where(F.col("pickup_datetime").isNotNull()))
    distance = F.when(~F.isnan("trip_distance"), F.col("trip_distance"))
    agg = trips.groupBy("pickup_day").agg(
        F.percentile_approx("fare_amount", QUANTILES, accuracy).alias("f"),
        F.percentile_approx(distance, QUANTILES, accuracy).alias("d"),
    )
    names = ["p25", "p50", "p75", "p99"]
    return agg.select(
        "pickup_day",
        *[F.col("f")[i].cast("float").alias(f"fare_{n}") for i, n in enumerate(names)],
        *[F.col("d")[i].cast("float").alias(f"distance_{n}") for i, n in enumerate(names)],
    )


VALUE_COLUMNS = [c for c in cleaning.BRONZE_COLUMNS if c not in TRIP_KEY and c != "ingestion_timestamp"]


def conflicting_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip keys that arrive more than once, with their number of versions.

    Rows are ranked within their key by value and by file; the highest ranks
    are the numbers of distinct values and files (NaN equals NaN, NULL equals
    NULL).  Nothing is held in memory per key before the shuffle, and sorting
    spills to disk.
    """
    rows = cleaned(spark, tables_dir)
    same_key = Window.partitionBy(*TRIP_KEY)
    ranked = rows.select(*TRIP_KEY, F.dense_rank().over(same_key.orderBy(*VALUE_COLUMNS)).alias("version"), "file_path")
    ranked = ranked.withColumn("file", F.dense_rank().over(same_key.orderBy("file_path")))
    per_key = ranked.groupBy(*TRIP_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("version").cast("long").alias("versions"),
        F.max("file").cast("long").alias("files"),
    )
    return per_key.where(F.col("rows") >= 2).select(
        *TRIP_KEY, "rows", "versions", "files", (F.col("versions") == 1).alias("exact_repeat")
    )


def null_key_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated trips with NULL key parts, by which parts are NULL."""
    trips = deduped(spark, tables_dir)
    parts = F.filter(F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in TRIP_KEY]), lambda x: x.isNotNull())
    return (
        trips.select(parts.alias("null_parts"))
        .where(F.size("null_parts") > 0)
        .groupBy("null_parts")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def late_pickups(spark: SparkSession, tables_dir: str, hours: float = 72.0) -> DataFrame:
    """Per pickup day, trips that landed more than ``hours`` after pickup."""
    rows = with_pickup_day(cleaned(spark, tables_dir).where(F.col("pickup_datetime").isNotNull()))
    delay = (F.unix_micros(P.ntz_as_utc("landed_at")) - F.unix_micros("pickup_datetime")) / F.lit(3_600_000_000.0)
    late = rows.select("pickup_day", delay.alias("delay")).where(F.col("delay") > F.lit(hours))
    return late.groupBy("pickup_day").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("delay").alias("max_delay_hours")
    )


SPAN_START = dt.date(2024, 1, 1)
SPAN_END = dt.date(2024, 1, 31)


def column_quality_profile(
    spark: SparkSession, tables_dir: str, span: tuple[dt.date, dt.date] = (SPAN_START, SPAN_END)
) -> DataFrame:
    """Per raw column: NULLs, unreadable values, negatives and out-of-span times.

    All columns are profiled in a single pass with one global aggregate; the
    wide result is turned into one row per column at the end.
    """
    rows = taxi_rows(spark, tables_dir)
    rule_of = {raw: rule for raw, _, rule in cleaning.TRIP_RULES}
    rule_of["airport_fee"] = "zero_fill"
    lo, hi = F.lit(span[0]), F.lit(span[1])
    aggs, names = [], []
    for c in TRIP_TEXT_COLUMNS:
        raw = F.col(c)
        rule = rule_of[c]
        if rule in ("int_code", "non_negative_int"):
            value = P.lenient_int(raw)
        elif rule in ("zero_fill", "non_negative_float"):
            value = P.lenient_float(raw)
        elif rule == "timestamp":
            value = P.parse_timestamp(raw)
        else:
            value = None
        junk = F.lit(0) if value is None else F.count_if(raw.isNotNull() & value.isNull())
        if rule == "timestamp":
            negatives = F.lit(0)
            day = P.utc_day(value)
            out_of_span = F.count_if(value.isNotNull() & ((day < lo) | (day > hi)))
        elif value is None:
            negatives, out_of_span = F.lit(0), F.lit(0)
        else:
            negatives, out_of_span = F.count_if(value < 0), F.lit(0)
        names.append(c)
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(raw.isNull()).alias("nulls"),
                junk.cast("long").alias("junk"),
                negatives.cast("long").alias("negatives"),
                out_of_span.cast("long").alias("out_of_span"),
            ).alias(c)
        )
    wide = rows.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.col(n) for n in names])).alias("p")).select("p.*")


def bronze_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip keys held by two or more rows of the existing bronze table."""
    bronze = read_table(spark, tables_dir, "bronze_trips")
    others = [c for c in bronze.columns if c not in TRIP_KEY]
    return (
        bronze.groupBy(*TRIP_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("ingestion_timestamp").alias("load_times"),
            F.count_distinct(F.struct(*[F.col(c) for c in others], dedup.null_key_mask(others).alias("_n"))).alias(
                "_versions"
            ),
        )
        .where(F.col("rows") >= 2)
        .select(*TRIP_KEY, "rows", "load_times", (F.col("_versions") == 1).alias("identical"))
    )


# ---------------------------------------------------------------------------
# Upserts as DataFrames


def merge_upsert(spark: SparkSession, tables_dir: str, at: dt.datetime | None = None, null_safe: bool = True) -> DataFrame:
    """The existing bronze table after a null-safe upsert, each row labelled."""
    target = read_table(spark, tables_dir, "bronze_trips")
    source = bronze_rows(deduped(spark, tables_dir, at))
    return upsert.merge_upsert(target.select(*source.columns), source, null_safe=null_safe)


def merge_upsert_null_unsafe(spark: SparkSession, tables_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """The same upsert with plain equality, so NULL-key rows are inserted again."""
    return merge_upsert(spark, tables_dir, at, null_safe=False)


def touched_days(spark: SparkSession, tables_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Per pickup day in the load: source rows and table rows before and after."""
    target = read_table(spark, tables_dir, "bronze_trips")
    source = bronze_rows(deduped(spark, tables_dir, at))
    merged = upsert.merge_upsert(target.select(*source.columns), source)
    src = source.groupBy("pickup_day").agg(F.count(F.lit(1)).alias("source_rows"))
    before = target.groupBy("pickup_day").agg(F.count(F.lit(1)).alias("rows_before"))
    after = merged.groupBy("pickup_day").agg(F.count(F.lit(1)).alias("rows_after"))
    out = src.join(before, src.pickup_day.eqNullSafe(before.pickup_day), "left").select(
        src.pickup_day, "source_rows", F.coalesce("rows_before", F.lit(0)).alias("rows_before")
    )
    return out.join(after, out.pickup_day.eqNullSafe(after.pickup_day), "left").select(
        out.pickup_day, "source_rows", "rows_before", F.coalesce("rows_after", F.lit(0)).alias("rows_after")
    )


def trip_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing trips whose values a load of the raw zone changes.

    One row per such trip: the changed columns, its total before and after,
    and when the existing row was loaded.
    """
    new = deduped(spark, tables_dir).select(*cleaning.BRONZE_COLUMNS).alias("new")
    old = dedup.best_versions(read_table(spark, tables_dir, "bronze_trips")).alias("old")
    same_key = reduce(lambda a, b: a & b, [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in TRIP_KEY])
    values = [c for c in cleaning.BRONZE_COLUMNS if c not in (*TRIP_KEY, "ingestion_timestamp")]
    changed = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]))
    return (
        old.join(new, same_key)
        .select(
            *[F.col(f"new.{k}").alias(k) for k in TRIP_KEY],
            changed.alias("changed"),
            F.col("old.total_amount").alias("old_total"),
            F.col("new.total_amount").alias("new_total"),
            F.col("old.ingestion_timestamp").alias("loaded_before"),
        )
        .where(F.size("changed") > 0)
    )
