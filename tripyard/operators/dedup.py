"""Keeping one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard import TRIP_KEY

# Columns that pick the surviving version of a trip, all descending: the file
# landed last, then the greater path, then the later row in the file.
LATEST_FIRST = ["landed_at", "file_path", "row_index"]


def dedup_latest(df: DataFrame, keys: list[str] = TRIP_KEY, order_by: list[Column] | None = None) -> DataFrame:
    """Keep the first row per key under ``order_by``; NULL key parts group together.

    ``order_by`` (default: ``LATEST_FIRST`` descending) must be a total order or the survivor is arbitrary.  The
    ``row_number() = 1`` shape is planned as a window group limit, which
    keeps only the best row per key inside each map task before the shuffle,
    so a key held by a large share of all rows costs one row per task.
    """
    if order_by is None:
        order_by = [F.col(c).desc() for c in LATEST_FIRST]
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def best_versions(df: DataFrame, keys: list[str] = TRIP_KEY, newest: str = "ingestion_timestamp") -> DataFrame:
    """One row per key of a loaded table: the one ingested last.

    Of several, the greater value in the first column that differs decides, so
    the choice does not depend on row order (NULL is lowest, NaN highest).
    """
    order = [newest] + [c for c in df.columns if c != newest and c not in keys]
    return dedup_latest(df, keys, [F.col(c).desc_nulls_last() for c in order])


def null_key_mask(keys: list[str] = TRIP_KEY) -> Column:
    """A bit mask of which key parts are NULL (bit i for ``keys[i]``)."""
    bits = [F.when(F.col(k).isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, k in enumerate(keys)]
    out = bits[0]
    for b in bits[1:]:
        out = out + b
    return out


def key_struct(keys: list[str] = TRIP_KEY) -> Column:
    """A non-NULL value per key, distinct for distinct keys with NULLs equal.

    Hashes skip NULL fields, so the NULL mask is included to keep
    ``(NULL, x)`` and ``(x, NULL)`` apart.
    """
    return F.struct(*[F.col(k) for k in keys], null_key_mask(keys).alias("_nulls"))
