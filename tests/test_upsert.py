"""Upsert semantics and day-partitioned table loads on hand-made rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tripyard.operators.upsert import merge_upsert
from tripyard.sinks import snapshots
from tripyard.sinks import tables as T

SCHEMA = "k1 int, k2 int, v string, day date"
KEYS = ["k1", "k2"]
D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_null_safe_merge_replaces_null_keys(spark):
    target = _frame(spark, [(1, None, "old", D1), (1, None, "old-repeat", D1), (2, 2, "keep", D1), (2, 2, "keep2", D1)])
    source = _frame(spark, [(1, None, "new", D1), (3, 3, "ins", D2)])
    got = sorted((r["k1"], r["k2"], r["v"], r["change"]) for r in merge_upsert(target, source, KEYS).collect())
    assert got == [(1, None, "new", "updated"), (2, 2, "keep", "kept"), (2, 2, "keep2", "kept"), (3, 3, "ins", "inserted")]


def test_null_unsafe_merge_inserts_null_keys_again(spark):
    target = _frame(spark, [(1, None, "old", D1)])
    source = _frame(spark, [(1, None, "new", D1)])
    out = merge_upsert(target, source, KEYS, null_safe=False)
    assert sorted(r["change"] for r in out.collect()) == ["inserted", "kept"]
    again = merge_upsert(out.drop("change"), source, KEYS, null_safe=False)
    assert again.count() == out.count() + 1


def _files(root):
    out = {}
    for dirpath, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(dirpath, n)
                out[p] = os.path.getmtime(p)
    return out


def test_upsert_rewrites_only_touched_days(spark, scratch):
    table = T.PartitionedTable(path=f"{scratch}/t", partition_col="day")
    start = _frame(spark, [(1, 1, "a", D1), (2, 2, "b", D2), (3, None, "c", None)])
    T.create_partitioned_table(spark, start, table)
    before = _files(f"{scratch}/t")
    source = _frame(spark, [(2, 2, "b2", D2), (4, 4, "d", D3), (3, None, "c2", None)])
    counts = T.upsert_table(spark, source, table, keys=KEYS, stage_dir=f"{scratch}/stage")
    after = _files(f"{scratch}/t")
    untouched = [p for p in before if "day=2024-01-01" in p]
    assert untouched and all(p in after and after[p] == before[p] for p in untouched)
    assert (counts.inserted, counts.updated, counts.rows_before, counts.rows_after) == (1, 2, 3, 4)
    got = sorted((r["k1"], r["v"]) for r in table.read(spark).collect())
    assert got == [(1, "a"), (2, "b2"), (3, "c2"), (4, "d")]


def test_repeat_upsert_changes_nothing(spark, scratch):
    table = T.PartitionedTable(path=f"{scratch}/t", partition_col="day")
    T.create_partitioned_table(spark, _frame(spark, [(1, None, "a", None)]), table)
    source = _frame(spark, [(1, None, "b", None), (5, 5, "e", D1)])
    T.upsert_table(spark, source, table, keys=KEYS, stage_dir=f"{scratch}/s1")
    first = sorted(tuple(r) for r in table.read(spark).select("k1", "k2", "v").collect())
    T.upsert_table(spark, source, table, keys=KEYS, stage_dir=f"{scratch}/s2")
    assert sorted(tuple(r) for r in table.read(spark).select("k1", "k2", "v").collect()) == first
    assert table.read(spark).where(F.col("day").isNull()).count() == 1


def test_upsert_finds_rows_whose_day_disagrees_with_their_key(spark, scratch):
    """A row with no pickup time but a day, and one with a time but no day,
    are still matched and replaced."""
    schema = "t timestamp, k int, v string, day date"
    t1 = dt.datetime(2024, 1, 1, 5, tzinfo=dt.timezone.utc)
    table = T.PartitionedTable(path=f"{scratch}/t", partition_col="day")
    start = spark.createDataFrame(
        [(None, 1, "day-without-time", D2), (None, 9, "other", D2), (t1, 2, "time-without-day", None), (t1, 3, "x", D1)], schema
    )
    T.create_partitioned_table(spark, start, table)
    source = spark.createDataFrame([(None, 1, "new1", None), (t1, 2, "new2", D1)], schema)
    counts = T.upsert_table(spark, source, table, keys=["t", "k"], stage_dir=f"{scratch}/stage", day_source="t")
    got = sorted((r["k"], r["v"]) for r in table.read(spark).collect())
    assert got == [(1, "new1"), (2, "new2"), (3, "x"), (9, "other")]
    assert (counts.updated, counts.inserted) == (2, 0)


@pytest.mark.parametrize("step", ["write_load", "publish"])
@pytest.mark.parametrize("first", [True, False])
def test_load_that_dies_changes_nothing_and_the_next_one_works(spark, scratch, monkeypatch, step, first):
    """A load, the table's first one or a later one, stops with half-written files or before it publishes them."""
    table = T.PartitionedTable(path=f"{scratch}/t", partition_col="day")
    if not first:
        T.create_partitioned_table(spark, _frame(spark, [(1, 1, "a", D1), (2, 2, "b", D1), (3, 3, "c", D2)]), table)
    source = _frame(spark, [(2, 2, "b2", D1)])
    write = snapshots.write_load

    def load():
        T.create_partitioned_table(spark, source, table) if first else T.upsert_table(spark, source, table, keys=KEYS)

    def stops(*args):
        if step == "write_load":
            write(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(snapshots, step, stops)
        load()
    assert table.exists(spark) != first
    if not first:
        assert sorted((r["k1"], r["v"]) for r in table.read(spark).collect()) == [(1, "a"), (2, "b"), (3, "c")]
    assert len(snapshots.unpublished_loads(spark, table.path)) == 1
    load()
    assert sorted((r["k1"], r["v"]) for r in table.read(spark).collect()) == ([(2, "b2")] if first else [(1, "a"), (2, "b2"), (3, "c")])
    assert snapshots.unpublished_loads(spark, table.path) == []


def test_earlier_versions_stay_readable(spark, scratch):
    table = T.PartitionedTable(path=f"{scratch}/t", partition_col="day")
    T.create_partitioned_table(spark, _frame(spark, [(1, 1, "a", D1)]), table)
    rows = table.read(spark)
    T.upsert_table(spark, _frame(spark, [(1, 1, "b", D1)]), table, keys=KEYS)
    assert [[r["v"] for r in df.collect()] for df in (rows, table.read(spark, 1), table.read(spark))] == [["a"], ["a"], ["b"]]
    with pytest.raises(ValueError, match="already holds"):
        T.create_partitioned_table(spark, rows, table)


def test_day_whose_rows_all_move_is_emptied(spark, scratch):
    schema = "t timestamp, k int, v string, day date"
    table = T.PartitionedTable(path=f"{scratch}/t", partition_col="day")
    T.create_partitioned_table(spark, spark.createDataFrame([(None, 1, "old", D2)], schema), table)
    T.upsert_table(spark, spark.createDataFrame([(None, 1, "new", None)], schema), table, keys=["t", "k"], day_source="t")
    assert [(r["k"], r["v"], r["day"]) for r in table.read(spark).collect()] == [(1, "new", None)]


def test_days_of_any_size_have_several_data_files(spark, scratch):
    """Also where all rows of a day are equal; a larger day has no more files than its rows need."""
    table = T.PartitionedTable(path=f"{scratch}/t", partition_col="day", rows_per_file=50, order=("k1",), files_per_day=4)
    rows = [(1, 1, "a", D1)] * 8 + [(i, 1, "b", D2) for i in range(100)] + [(i, 1, "c", None) for i in range(400)]
    T.create_partitioned_table(spark, _frame(spark, rows), table)
    files = table.read(spark, file_col="file").groupBy("day").agg(F.countDistinct("file").alias("files"), F.count("*").alias("rows"))
    got = {r["day"]: (r["files"], r["rows"]) for r in files.collect()}
    assert got[D1] == (4, 8) and got[D2] == (4, 100)
    assert got[None][1] == 400 and 8 <= got[None][0] <= 12


def test_merged_rows_are_shuffled_once(spark, scratch):
    """The rows of a load and of the days it touches meet by key in one shuffle, which also serves the write."""
    schema = "t timestamp, k int, v string, day date"
    t1 = dt.datetime(2024, 1, 1, 5, tzinfo=dt.timezone.utc)
    table = T.PartitionedTable(path=f"{scratch}/t", partition_col="day")
    T.create_partitioned_table(spark, spark.createDataFrame([(t1, 1, "a", D1), (t1, 2, "b", D1)], schema), table)
    source = spark.createDataFrame([(t1, 2, "c", D1)], schema)
    merged, _ = T.merged_days(spark, source, table, ["t", "k"], day_source="t", slices=2)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert sorted((r["k"], r["v"], r["change"]) for r in merged.collect()) == [(1, "a", "kept"), (2, "c", "updated")]


def test_days_cut_into_slices_keep_every_row(spark, scratch, monkeypatch):
    monkeypatch.setattr(T, "ROWS_PER_SLICE", 3)
    schema = "t timestamp, k int, v string, day date"
    t1 = dt.datetime(2024, 1, 1, 5, tzinfo=dt.timezone.utc)
    table = T.PartitionedTable(path=f"{scratch}/t", partition_col="day")
    T.create_partitioned_table(spark, spark.createDataFrame([(t1, k, "old", D1) for k in range(20)], schema), table)
    source = spark.createDataFrame([(t1, k, "new", D1) for k in range(10, 30)], schema)
    counts = T.upsert_table(spark, source, table, keys=["t", "k"], day_source="t")
    assert sorted((r["k"], r["v"]) for r in table.read(spark).collect()) == [(k, "old" if k < 10 else "new") for k in range(30)]
    assert (counts.inserted, counts.updated, counts.kept_in_touched_days, counts.rows_after) == (10, 10, 10, 30)
