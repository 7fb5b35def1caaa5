"""Inputs that once lost rows or stopped a job; all of them are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripyard.functions.parsing import parse_timestamp
from tripyard.operators.messages import decode_chunk_messages
from tripyard.plans.bronze import landing_hour
from tripyard.sinks.tables import PartitionedTable, create_partitioned_table, upsert_table
from tripyard.sources import raw_zone


def test_timestamps_need_real_seconds_and_no_line_break(spark):
    texts = ["2024-01-05 10:20:59", "2024-01-05 10:20:60", "2024-01-05 10:20:30\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp("t").isNotNull())
    assert [r[0] for r in rows.collect()] == [True, False, False]


def test_files_in_a_folder_with_a_space_are_read(spark, scratch):
    folder = f"{scratch}/my dir"
    spark.range(5).selectExpr("id AS a").coalesce(1).write.parquet(folder)
    with open(f"{folder}/broken.parquet", "wb") as broken:
        broken.write(b"PAR1 not really")
    listing = raw_zone.list_raw_zone(spark, folder)
    probed = raw_zone.probe_files(listing.where(F.col("path").endswith(".parquet")))
    assert sorted(r[0] for r in probed.select("readable").collect()) == [False, True]
    assert raw_zone.read_drifted_parquet(spark, probed).count() == 5


def test_a_day_whose_rows_all_moved_is_emptied(spark, scratch):
    schema = "k int, day date, v int"
    old, new = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    table = PartitionedTable(path=f"{scratch}/table", partition_col="day")
    create_partitioned_table(spark, spark.createDataFrame([(1, old, 1)], schema), table)
    source = spark.createDataFrame([(1, new, 2)], schema)
    upsert_table(spark, source, table, keys=["k"], days=[old, new])
    assert [tuple(r) for r in table.read(spark).select("k", "day", "v").collect()] == [(1, new, 2)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_landing_hours_do_not_follow_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00' AS modified_at").select(landing_hour()).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == dt.datetime(2024, 3, 10, 2)
