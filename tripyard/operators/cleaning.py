"""Cleaning raw text trips into the typed bronze schema.

The rules are data: one entry per bronze column naming its raw source column
and the parsing rule, so the same ``select`` serves other presets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions import parsing as P

# Raw column -> bronze column and the rule that types it (taxi trip preset).
TRIP_RULES: list[tuple[str, str, str]] = [
    ("VendorID", "vendor_id", "int_code"),
    ("tpep_pickup_datetime", "pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "dropoff_datetime", "timestamp"),
    ("passenger_count", "passenger_count", "non_negative_int"),
    ("trip_distance", "trip_distance", "non_negative_float"),
    ("RatecodeID", "rate_code_id", "int_code"),
    ("store_and_fwd_flag", "store_and_fwd_flag", "flag"),
    ("PULocationID", "pu_location_id", "int_code"),
    ("DOLocationID", "do_location_id", "int_code"),
    ("payment_type", "payment_type", "int_code"),
    ("fare_amount", "fare_amount", "zero_fill"),
    ("extra", "extra", "zero_fill"),
    ("mta_tax", "mta_tax", "zero_fill"),
    ("tip_amount", "tip_amount", "zero_fill"),
    ("tolls_amount", "tolls_amount", "zero_fill"),
    ("improvement_surcharge", "improvement_surcharge", "zero_fill"),
    ("total_amount", "total_amount", "zero_fill"),
    ("congestion_surcharge", "congestion_surcharge", "zero_fill"),
]

RAW_COLUMNS = [raw for raw, _, _ in TRIP_RULES]

# Raw columns that must be present (non-NULL text) for a row to be kept.
REQUIRED_RAW = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]

BRONZE_COLUMNS = [b for _, b, _ in TRIP_RULES] + ["ingestion_timestamp"]

RULES = {
    "int_code": P.int_code,
    "timestamp": P.parse_timestamp,
    "non_negative_int": lambda c: P.non_negative(c, "int"),
    "non_negative_float": lambda c: P.non_negative(c, "float"),
    "flag": P.normalize_flag,
    "zero_fill": P.zero_fill,
}


def _raw(df: DataFrame, name: str) -> Column:
    return F.col(f"`{name}`") if name in df.columns else F.lit(None).cast("string")


def require_not_null(df: DataFrame, cols: list[str] = REQUIRED_RAW) -> DataFrame:
    """Drop rows whose raw text in any of ``cols`` is NULL.

    Empty or unparsable text counts as present; it becomes a NULL key part
    after typing, which the upsert matches null-safely.
    """
    return df.na.drop(how="any", subset=cols)


def ingestion_time(at: dt.datetime | None = None) -> Column:
    """One ingestion time for a whole load.

    ``at`` is used as given (a naive value is taken as UTC); without it,
    ``current_timestamp()`` is folded to a single constant per query.
    """
    if at is None:
        return F.current_timestamp()
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return F.lit(at).cast("timestamp")


def stamp_ingestion(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Add ``ingestion_timestamp``, the same value on every row of the load."""
    return df.withColumn("ingestion_timestamp", ingestion_time(at))


def typed_columns(df: DataFrame, rules: list[tuple[str, str, str]] = TRIP_RULES) -> list[Column]:
    return [RULES[rule](_raw(df, raw)).alias(out) for raw, out, rule in rules]


def clean_trips(
    df: DataFrame,
    at: dt.datetime | None = None,
    rules: list[tuple[str, str, str]] = TRIP_RULES,
    carry: tuple[str, ...] = ("file_path", "row_index"),
) -> DataFrame:
    """Filter raw text trips, then rename and type them into the bronze schema.

    One ``where`` and one ``select``: other raw columns (``airport_fee``...)
    are dropped; ``carry`` columns that exist are kept to identify the row.
    """
    kept = require_not_null(df)
    front = [c for c in carry if c in df.columns]
    return kept.select(*front, *typed_columns(kept, rules), ingestion_time(at).alias("ingestion_timestamp"))
