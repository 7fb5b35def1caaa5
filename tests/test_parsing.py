"""Cleaning rules on hand-made edge values."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tripyard.functions import parsing as P


def _apply(spark, values, rule):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(rule(F.col("s"))).collect()]


def test_int_code_truncates_and_defaults(spark):
    got = _apply(spark, [None, "1.0", "-1.9", " 2 ", ".5", "+7", "1."], P.int_code)
    assert got == [-1, 1, -1, 2, 0, 7, 1]


def test_int_code_junk_is_null(spark):
    assert _apply(spark, ["", "abc", "1e2", "3000000000", "1.5f", "2,5"], P.int_code) == [None] * 6


def test_non_negative_float(spark):
    got = _apply(spark, [None, "abc", "-0.5", "NaN", " 1.25 ", "1e2", "-inf"], lambda c: P.non_negative(c, "float"))
    assert got[:3] == [0.0, 0.0, 0.0]
    assert math.isnan(got[3])
    assert got[4:] == [1.25, 100.0, 0.0]


def test_non_negative_int(spark):
    assert _apply(spark, [None, "-2", "2.9", "x"], lambda c: P.non_negative(c, "int")) == [0, 0, 2, 0]


def test_zero_fill_keeps_negatives(spark):
    got = _apply(spark, [None, "n/a", "-4.5", "1e2", "2,5", "Infinity", "1.5d"], P.zero_fill)
    assert got == [0.0, 0.0, -4.5, 100.0, 0.0, float("inf"), 0.0]


def test_normalize_flag(spark):
    assert _apply(spark, [None, " y ", "", "\ty", "n"], P.normalize_flag) == ["N", "Y", "", "\tY", "N"]


def test_parse_timestamp_strict_layout(spark):
    got = _apply(
        spark,
        [
            "2024-01-05 10:11:12",
            "junk",
            "2020-02-30 00:00:00",
            "2020-04-01T00:41:22",
            "2020-04-01 00:41:22.5",
            "2020-4-1 0:41:22",
            "2024-01-05 24:00:00",
            "",
        ],
        P.parse_timestamp,
    )
    assert got[0] == dt.datetime(2024, 1, 5, 10, 11, 12)
    assert got[1:] == [None] * 7


def test_utc_day_and_hour_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2024-01-05 02:30:00",)], "s string").select(P.parse_timestamp("s").alias("t"))
        day, hour_micros = df.select(P.utc_day("t"), F.unix_micros(P.utc_hour("t"))).first()
        assert day == dt.date(2024, 1, 5)
        assert hour_micros == int(dt.datetime(2024, 1, 5, 2, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_money_rounds_per_value_and_skips_nan(spark):
    df = spark.createDataFrame([(1.005,), (2.0,), (float("nan"),), (float("inf"),)], "x float")
    assert str(df.select(P.sum_money("x")).first()[0]) in ("3.00", "3.01")
