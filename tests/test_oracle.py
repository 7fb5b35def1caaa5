"""Jobs against their expected-result SQL, on the sf0.01 tables and the odd tables
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from tripyard.plans import  trips, trips_sql


RUN_TIME_CASES = {
    "clean_trips": (trips.clean_trips, trips_sql.CLEANED_TRIPS_SQL),
    "dedup_latest": (trips.dedup_latest, trips_sql.LATEST_TRIPS_SQL),
    "merge_upsert": (trips.merge_upsert, trips_sql.MERGED_TRIPS_SQL),
    "merge_upsert_null_unsafe": (trips.merge_upsert_null_unsafe, trips_sql.MERGED_TRIPS_NULL_UNSAFE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(RUN_TIME_CASES))
def test_job_matches_expected_sql_apart_from_run_time(spark, data_root, name, folder):
    job, sql = RUN_TIME_CASES[name]
    tables = f"{data_root}/{folder}"
    df = job(spark, tables)
    assert df.select("ingestion_timestamp").distinct().count() >= 1
    assert_same(df.drop("ingestion_timestamp"), duck(tables), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_partition_stats_match_expected_sql(spark, data_root, folder):
    from tripyard.plans import bronze

    tables = f"{data_root}/{folder}"
    merged = trips.merge_upsert(spark, tables).drop("change")
    assert_same(bronze.partition_stats(merged).drop("last_ingestion"), duck(tables), trips_sql.PARTITION_STATS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repaired_table_matches_expected_sql(spark, data_root, scratch, folder):
    from tripyard.sinks import tables as T
    from tripyard.sources.tables import read_table

    tables = f"{data_root}/{folder}"
    bronze = read_table(spark, tables, "bronze_trips")
    table = T.PartitionedTable(path=f"{scratch}/bronze")
    T.create_partitioned_table(spark, bronze, table)
    removed = T.repair_duplicates(spark, table)
    left = assert_same(table.read(spark).select(*bronze.columns), duck(tables), trips_sql.REPAIRED_TRIPS_SQL)
    assert removed == bronze.count() - left
    assert T.repair_duplicates(spark, table) == 0
