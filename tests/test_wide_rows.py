"""Wide parsed rows are written without a method that the JVM only interprets, and the session stays as it was."""

from __future__ import annotations

from tripyard.operators import cleaning
from tripyard.session import COMPILED_METHOD_BYTES, write_wide_rows

LIMIT = "spark.sql.codegen.hugeMethodLimit"


def test_setting_holds_for_the_write_only(spark, scratch, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    seen, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (seen.append(spark.conf.get(LIMIT)), write(self, path)))
    before = spark.conf.get(LIMIT)
    text = spark.range(3).selectExpr(*[f"'1.5' AS {name}" for name in cleaning.RAW_COLUMNS])
    rows = cleaning.clean_trips(text)
    write_wide_rows(rows, f"{scratch}/rows")
    assert seen == [str(COMPILED_METHOD_BYTES)] and spark.conf.get(LIMIT) == before
    assert spark.read.parquet(f"{scratch}/rows").drop("ingestion_timestamp").collect() == rows.drop("ingestion_timestamp").collect()
