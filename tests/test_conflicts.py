"""The report on trip keys with several versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripyard import TRIP_KEY
from tripyard.plans import trips


def test_versions_are_counted_without_multiplying_rows(spark, monkeypatch):
    """NaN and NULL values equal themselves, NULL keys too, and each row is shuffled once."""
    nan = float("nan")
    rows = [(1, nan, "a"), (1, nan, "b"), (2, None, "a"), (2, 0.0, "a"), (2, 1.0, "a"), (None, 1.0, "a"), (None, 1.0, "a"), (3, 1.0, "a")]
    given = spark.createDataFrame(rows, "vendor_id int, total_amount float, file_path string")
    others = [c for c in [*TRIP_KEY, *trips.VALUE_COLUMNS] if c not in given.columns]
    monkeypatch.setattr(trips, "cleaned", lambda *_: given.select("*", *[F.lit(None).cast("int").alias(c) for c in others]))
    found = trips.conflicting_duplicates(spark, "")
    got = {r["vendor_id"]: (r["rows"], r["versions"], r["files"], r["exact_repeat"]) for r in found.collect()}
    assert got == {1: (2, 1, 2, True), 2: (3, 3, 1, False), None: (2, 1, 1, True)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
