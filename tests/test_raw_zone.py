"""Raw-zone discovery, probing and drift reconciliation, on listings and on
real Parquet files written by the test."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tripyard.sources import raw_zone


def _listing(spark, rows):
    return spark.createDataFrame(rows, raw_zone.LISTING_SCHEMA)


T0 = dt.datetime(2024, 1, 2, 3, 4, 5)
NAMES = ["VendorID", "trip_distance"]


def test_glob_selects_one_level():
    rx = raw_zone.glob_to_regex("s3a://raw/taxi/*/*.parquet")
    import re

    assert re.match(rx, "s3a://raw/taxi/upload_id=1/chunk_1.parquet")
    assert not re.match(rx, "s3a://raw/taxi/upload_id=1/retry/chunk_1.parquet")
    assert not re.match(rx, "s3a://raw/taxi_green/upload_id=1/chunk_1.parquet")


def test_discover_fails_when_nothing_matches(spark):
    listing = _listing(spark, [("s3a://raw/taxi/README.txt", 1, T0, "# Ra", None, None)])
    with pytest.raises(FileNotFoundError):
        raw_zone.discover_files(listing)


def test_probe_skips_junk_and_fails_without_readable_files(spark):
    good = ("s3a://raw/taxi/u=1/a.parquet", 10, T0, "PAR1", NAMES, ["bigint", "float"])
    junk = ("s3a://raw/taxi/u=1/b.parquet", 10, T0, "junk", None, None)
    probed = raw_zone.probe_files(raw_zone.discover_files(_listing(spark, [good, junk])))
    got = {r["path"]: (r["readable"], r["error"]) for r in probed.collect()}
    assert got == {good[0]: (True, None), junk[0]: (False, "not a parquet file")}
    with pytest.raises(ValueError):
        raw_zone.probe_files(raw_zone.discover_files(_listing(spark, [junk])))


def test_union_fails_on_different_column_sets_unless_allowed(spark):
    a = ("s3a://raw/taxi/u=1/a.parquet", 10, T0, "PAR1", NAMES, ["bigint", "float"])
    b = ("s3a://raw/taxi/u=1/b.parquet", 10, T0, "PAR1", ["trip_distance", "VendorID", "airport_fee"], ["double", "bigint", "double"])
    probed = raw_zone.probe_files(raw_zone.discover_files(_listing(spark, [a, b])))
    rows = spark.createDataFrame(
        [(a[0], 0, "1", "1.5", "9"), (b[0], 0, "2", "2.5", "0.0")],
        "file_path string, row_index bigint, VendorID string, trip_distance string, airport_fee string",
    )
    with pytest.raises(ValueError, match="different column sets"):
        raw_zone.union_raw_rows(rows, probed, allow_missing=False)
    got = {r["file_path"]: r["airport_fee"] for r in raw_zone.union_raw_rows(rows, probed, allow_missing=True).collect()}
    assert got == {a[0]: None, b[0]: "0.0"}


def test_real_files_with_drifting_types(spark, scratch):
    root = os.path.join(scratch, "raw", "taxi")
    os.makedirs(os.path.join(root, "upload_id=1"))
    os.makedirs(os.path.join(root, "upload_id=2"))
    pq.write_table(
        pa.table({"VendorID": pa.array([1, 2], pa.int64()), "trip_distance": pa.array([0.1, 2.5], pa.float32())}),
        os.path.join(root, "upload_id=1", "chunk_1.parquet"),
    )
    pq.write_table(
        pa.table({"trip_distance": pa.array([0.1], pa.float64()), "VendorID": pa.array([3.0], pa.float64())}),
        os.path.join(root, "upload_id=1", "chunk_2.parquet"),
    )
    pq.write_table(
        pa.table({"VendorID": pa.array([4], pa.int64()), "trip_distance": pa.array([" 1.25 "], pa.string())}),
        os.path.join(root, "upload_id=2", "chunk_1.parquet"),
    )
    with open(os.path.join(root, "upload_id=2", "chunk_2.parquet"), "wb") as f:
        f.write(b"not parquet at all")  # made up for the test: a corrupt file with a Parquet name
    with open(os.path.join(root, "upload_id=2", "notes.txt"), "w") as f:
        f.write("x")

    listing = raw_zone.list_raw_zone(spark, f"file://{os.path.join(scratch, 'raw')}")
    probed = raw_zone.probe_files(raw_zone.discover_files(listing, f"file:{root}/*/*.parquet"))
    flags = {os.path.basename(os.path.dirname(r["path"])) + "/" + os.path.basename(r["path"]): r["readable"] for r in probed.collect()}
    assert flags == {
        "upload_id=1/chunk_1.parquet": True,
        "upload_id=1/chunk_2.parquet": True,
        "upload_id=2/chunk_1.parquet": True,
        "upload_id=2/chunk_2.parquet": False,
    }
    rows = raw_zone.read_drifted_parquet(spark, probed)
    got = sorted((r["VendorID"], r["trip_distance"]) for r in rows.collect())
    # Each file keeps its own type's text: FLOAT 0.1 prints as 0.1, not 0.10000000149.
    assert got == [("1", "0.1"), ("2", "2.5"), ("3.0", "0.1"), ("4", " 1.25 ")]
    assert sorted(r["row_index"] for r in rows.collect()) == [0, 0, 0, 1]


def test_odd_names_and_broken_files_do_not_stop_a_load(spark, scratch):
    """Files are made up for the test: names with pattern characters, and every way of not being Parquet."""
    root = os.path.join(scratch, "raw", "taxi", "upload_id=[1]")
    os.makedirs(root)
    names = ["chunk_[1].parquet", "chunk 2%20.parquet", "año{3,4}.parquet", "a*?.parquet", "back\\slash.parquet"]
    moment = dt.datetime(2024, 10, 27, 0, 30, tzinfo=dt.timezone.utc)  # an hour that some zones have twice
    for i, name in enumerate(names):
        pq.write_table(pa.table({"VendorID": [i], "at": pa.array([moment], pa.timestamp("us", "UTC"))}), os.path.join(root, name))
    with open(os.path.join(root, names[0]), "rb") as file:
        good = file.read()
    broken = {
        "empty": b"",
        "not_parquet": b"<html>an error page</html>",
        "truncated": good[:-20],
        "bad_footer": good[:-60] + bytes(range(52)) + good[-8:],
    }
    for reason, content in {**broken, "short": b"PAR1PAR1", "huge": good[:-8] + b"\xff\xff\xff\x7fPAR1"}.items():
        with open(os.path.join(root, f"{reason}.parquet"), "wb") as file:
            file.write(content)
    found = raw_zone.list_raw_zone(spark, os.path.join(scratch, "raw"))
    report = {os.path.basename(r["path"]): r for r in found.collect()}
    assert {n: (r["rows"], r["reason"]) for n, r in report.items()} == {
        **dict.fromkeys(names, (1, None)),
        **{f"{reason}.parquet": (None, reason) for reason in broken},
        "short.parquet": (None, "not_parquet"),
        "huge.parquet": (None, "bad_footer"),
    }
    assert all((r["error"] is None) == (r["reason"] is None) for r in report.values())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        rows = raw_zone.read_drifted_parquet(spark, raw_zone.probe_files(found)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {(os.path.basename(r["file_path"]), r["VendorID"], r["at"]) for r in rows} == {
        (name, str(i), "2024-10-27 00:30:00") for i, name in enumerate(names)
    }
