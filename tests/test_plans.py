"""Physical plans of the trip jobs: the shapes the design relies on at scale."""

from __future__ import annotations

from tripyard.plans import trips


def test_daily_revenue_plan(spark, data_root):
    df = trips.daily_trip_revenue(spark, f"{data_root}/sf0.01")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "BatchEvalPython" not in formatted and "ArrowEvalPython" not in formatted
    assert "WindowGroupLimit" in formatted, "latest-per-key should pre-limit before its shuffle"
    assert "BroadcastHashJoin" in formatted, "the file listing should be broadcast, not shuffled with the rows"
    scans = [line for line in formatted.splitlines() if "ReadSchema" in line and "file_path:string,row_index" in line]
    assert scans and all("airport_fee" not in s and "mta_tax" not in s for s in scans), scans
    assert plan


def test_location_report_pre_aggregates(spark, data_root):
    df = trips.top_pickup_locations(spark, f"{data_root}/sf0.01")
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert formatted.count("HashAggregate") >= 2, "partial then final aggregation around the shuffle"
