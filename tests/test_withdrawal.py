"""Withdrawing an upload gives the table of a load that never saw its files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripyard.plans import bronze, withdrawal
from tripyard.sinks.tables import PartitionedTable, create_partitioned_table
from tripyard.sources.tables import read_table

AT = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize(("folder", "first_load"), [("odd", False), ("sf0.001", True)])
def test_table_is_as_if_the_upload_had_never_landed(spark, data_root, scratch, folder, first_load):
    tables = f"{data_root}/{folder}"
    listing, rows = read_table(spark, tables, "raw_files"), read_table(spark, tables, "raw_trips")
    start = read_table(spark, tables, "bronze_trips").select(*bronze.BRONZE_ORDER)
    upload = F.regexp_extract("path", "/upload_id=([^/]+)/", 1)
    readable = listing.where("column_names IS NOT NULL AND path LIKE 's3a://raw/taxi/%'")
    upload_id = readable.groupBy(upload.alias("u")).count().orderBy(F.desc("count"), "u").first()["u"]

    def loaded(name: str, files):
        table = PartitionedTable(path=f"{scratch}/{name}")
        if not first_load:
            create_partitioned_table(spark, start, table)
        bronze.raw_to_bronze(spark, files, rows, table, AT, work_dir=f"{scratch}/{name}-work")
        return table

    def content(table):
        return sorted(map(str, table.read(spark).select(*bronze.BRONZE_ORDER).collect()))

    table = loaded("with", listing)
    before = content(table)
    assert withdrawal.withdraw_upload(spark, listing, rows, table, "unknown", AT).days == []
    assert content(table) == before
    found = withdrawal.withdraw_upload(spark, listing, rows, table, upload_id, AT)
    without = content(loaded("without", listing.where(upload != upload_id)))
    assert content(table) == without != before
    assert found.gone > 0 and (first_load or found.returned > 0)
    assert withdrawal.withdraw_upload(spark, listing, rows, table, upload_id, AT).days == []
    bronze.raw_to_bronze(spark, listing, rows, table, AT, work_dir=f"{scratch}/again")
    assert content(table) == without
