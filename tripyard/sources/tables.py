"""Reading the catalogue tables the jobs start from.

Each table is one Parquet dataset ``{root}/{name}.parquet``.  Reads are lazy,
so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
