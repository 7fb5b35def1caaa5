"""Loads of files that no earlier load took, and of single late files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripyard.plans import bronze
from tripyard.sinks import tables as T
from tripyard.sources import raw_zone
from tripyard.sources.tables import read_table

AT = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
VALUES = [c for c in bronze.BRONZE_ORDER if c != "ingestion_timestamp"]


def content(rows, columns=VALUES):
    return sorted(map(str, rows.select(*columns).collect()))


def raw(spark, tables):
    return [read_table(spark, tables, name) for name in ("raw_files", "raw_trips", "bronze_trips")]


def test_late_file_rewrites_only_files_with_a_replaced_trip(spark, data_root, scratch):
    listing, rows, trips = raw(spark, f"{data_root}/sf0.001")
    files = raw_zone.probe_files(raw_zone.discover_files(listing)).where("readable")
    path = raw_zone.file_row_counts(files, rows).where("rows >= 30").orderBy("rows", "path").first()["path"]
    late = files.where(F.col("path") == path)
    by_day, by_file = T.PartitionedTable(path=f"{scratch}/days"), T.PartitionedTable(path=f"{scratch}/files", rows_per_file=5, order=("pickup_datetime",))
    for table in (by_day, by_file):
        T.create_partitioned_table(spark, trips.select(*bronze.BRONZE_ORDER), table)
    bronze.raw_to_bronze(spark, listing.where(F.col("path") == path), rows, by_day, AT)
    for _ in range(2):  # the second load meets days that are spread over several loads' files
        version = by_file.notes(spark)["version"]
        before = by_file.read(spark, file_col="file").select("file").distinct().count()
        counts = bronze.late_files_to_bronze(spark, late, rows, by_file, AT)
        assert content(by_file.read(spark), bronze.BRONZE_ORDER) == content(by_day.read(spark), bronze.BRONZE_ORDER)
        assert 0 < counts.files_rewritten < before
    assert counts.inserted == 0

    moves = T.row_moves(spark, by_file, version)
    assert moves.count() == by_file.read(spark).count()
    assert moves.where("old_file != data_file").select("old_file").distinct().count() <= counts.files_rewritten
    earlier = by_file.read(spark, version, "old_file").groupBy("old_file").count()
    stayed = moves.where("old_file = data_file").groupBy("old_file").count()
    assert stayed.exceptAll(earlier).isEmpty()
