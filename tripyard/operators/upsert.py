"""Upserting deduplicated rows into a table on a logical key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard import TRIP_KEY


def _key_condition(left: DataFrame, right: DataFrame, keys: list[str], prefix: str, null_safe: bool) -> Column:
    parts = [
        left[k].eqNullSafe(right[prefix + k]) if null_safe else (left[k] == right[prefix + k]) for k in keys
    ]
    return reduce(lambda a, b: a & b, parts)


def with_keys_in(df: DataFrame, other: DataFrame, keys: list[str] = TRIP_KEY, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose key, NULLs equal, is in ``other`` (``left_semi``) or is not (``left_anti``)."""
    found = other.select(*[F.col(k).alias("_k_" + k) for k in keys])
    return df.join(found, _key_condition(df, found, keys, "_k_", True), how)


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: list[str] = TRIP_KEY,
    null_safe: bool = True,
    change_col: str | None = "change",
    place: Column | None = None,
) -> DataFrame:
    """MERGE by key: matched target rows are replaced, new rows inserted.

    Every target row whose key matches no source row is kept unchanged
    (labelled ``kept``, repeats included); every source row is labelled
    ``updated`` if its key matched at least one target row, else
    ``inserted``.  With ``null_safe`` a NULL key part equals a NULL; without
    it a NULL never matches, which re-inserts NULL-key rows on every run.

    Rows of both sides meet by key in one shuffle, and a key's rows beyond a
    few thousand are kept on disk.  With ``place``, a value that depends on
    the key alone, all rows of a place end up in one task, so that the result
    can be written without another shuffle.  The source must be unique on the key.
    """
    cols = target.columns
    both = target.withColumn("_new", F.lit(False)).unionByName(source.select(*cols, F.lit(True).alias("_new")))
    same = keys
    if place is not None:
        both = both.withColumn("_place", place).repartition("_place")
        same = ["_place", *keys]
    window = Window.partitionBy(*same)
    matched = F.min("_new").over(window) != F.max("_new").over(window)
    if not null_safe:
        matched = matched & reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    change = F.when(~F.col("_new"), F.lit("kept")).when(F.col("_matched"), F.lit("updated")).otherwise(F.lit("inserted"))
    out = both.withColumn("_matched", matched).where(F.col("_new") | ~F.col("_matched"))
    return out.select(*cols, *([] if change_col is None else [change.alias(change_col)]))
