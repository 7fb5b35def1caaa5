"""Taking an upload back out of the bronze table."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import TRIP_KEY
from tripyard.functions import parsing as P
from tripyard.operators import cleaning, dedup
from tripyard.operators.upsert import with_keys_in
from tripyard.plans.bronze import BRONZE_ORDER, SOURCE_COLUMNS, of_upload, without_uploads
from tripyard.session import new_work_dir
from tripyard.sinks.tables import PartitionedTable, clean_up, day_filter, extra_matched_days, replace_days, touched_days
from tripyard.sources import raw_zone


@dataclasses.dataclass
class Withdrawal:
    """Trips of the upload that left the table, and those that are back as another file or the earlier table had them."""

    gone: int
    returned: int
    days: list


def withdraw_upload(
    spark: SparkSession,
    listing: DataFrame,
    rows: DataFrame,
    table: PartitionedTable,
    upload_id: str,
    at: dt.datetime,
    glob: str = raw_zone.DEFAULT_RAW_GLOB,
) -> Withdrawal:
    """Make a folder table what it would be if an upload's files had never landed.

    A trip of the upload comes back as the best remaining raw file has it,
    with ingestion time ``at``, else as the table had it before its first load
    from the raw zone, repeats included; without either it is gone.  Only
    days that hold such a trip are rewritten.  Later loads leave the upload's
    files out.  An unknown upload, or one withdrawn before, changes nothing.
    """
    clean_up(spark, table)
    notes = table.notes(spark)
    withdrawn = notes.get("withdrawn", [])
    probed = without_uploads(raw_zone.probe_files(raw_zone.discover_files(listing, glob)), withdrawn)
    if probed.where("readable").where(of_upload(upload_id)).isEmpty():
        return Withdrawal(0, 0, [])

    def trips(files: DataFrame) -> DataFrame:
        text = raw_zone.scan_drifted_rows(rows, files)
        return cleaning.clean_trips(text, at, carry=("file_path", "row_index", "landed_at"))

    columns = [c for c in table.read(spark).columns if c in BRONZE_ORDER + SOURCE_COLUMNS]
    work = new_work_dir(spark, "withdrawal")
    own = trips(probed.where(of_upload(upload_id))).select(*TRIP_KEY).distinct()
    own.withColumn("pickup_day", P.utc_day("pickup_datetime")).write.parquet(f"{work}/own")
    own = spark.read.parquet(f"{work}/own")
    others = probed.where(~of_upload(upload_id))
    if others.where("readable").isEmpty():
        best = table.read(spark).select(*columns).limit(0)
    else:
        best = dedup.dedup_latest(with_keys_in(trips(others), own))
        best = best.withColumns({"pickup_day": P.utc_day("pickup_datetime"), "data_source": F.col("file_path")}).select(*columns)
    best.write.parquet(f"{work}/best")
    best = spark.read.parquet(f"{work}/best")

    days = touched_days(own)
    days += extra_matched_days(spark, own, table, days, TRIP_KEY, "pickup_datetime", True)
    back = best
    if "base" in notes:
        days += extra_matched_days(spark, own, table, days, TRIP_KEY, "pickup_datetime", True, notes["base"])
        earlier = table.read(spark, notes["base"]).where(day_filter(days)).select(*BRONZE_ORDER)
        back = best.unionByName(with_keys_in(with_keys_in(earlier, own), best, how="left_anti"), allowMissingColumns=True)
    back.write.parquet(f"{work}/back")
    back = spark.read.parquet(f"{work}/back")
    kept = with_keys_in(table.read(spark).where(day_filter(days)).select(*columns), own, how="left_anti")
    replace_days(spark, kept.unionByName(back), days, table, notes={"withdrawn": [*withdrawn, upload_id]})
    returned = back.select(F.count_distinct(dedup.key_struct())).first()[0]
    return Withdrawal(own.count() - returned, returned, days)
