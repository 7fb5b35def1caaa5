"""Bronze load jobs that start from the catalogue tables.

``create_partitioned_table`` creates a new catalogue table from the
deduplicated raw zone; loads into an existing table are composed by callers
from ``plans.bronze.raw_to_bronze`` with a ``PartitionedTable``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tripyard.plans import bronze
from tripyard.plans.trips import run_time
from tripyard.session import new_work_dir
from tripyard.sinks.tables import PartitionedTable
from tripyard.sources.tables import read_table


def create_partitioned_table(
    spark: SparkSession, tables_dir: str, at: dt.datetime | None = None, name: str | None = None
) -> DataFrame:
    """Create ``bronze_<id>.taxi_trips`` from one load's deduplicated rows.

    The namespace is created if missing, with its location in the shared
    work folder; the table is partitioned by pickup day (with a NULL-day
    partition) and stored as Snappy Parquet.  Returns the table read back.
    """
    work = new_work_dir(spark, "create-table")
    table_name = name or f"bronze_{uuid.uuid4().hex[:10]}.taxi_trips"
    table = PartitionedTable(name=table_name, location=f"{work}/warehouse")
    listing = read_table(spark, tables_dir, "raw_files")
    rows = read_table(spark, tables_dir, "raw_trips")
    return bronze.create_table_from_raw(spark, listing, rows, table, run_time(at))
