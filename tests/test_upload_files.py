"""Reading real uploaded CSV files as numbered lines, across many splits."""

from __future__ import annotations

import os

from tripyard.sources.upload_files import read_upload_lines


def _write(path: str, data: bytes) -> None:
    with open(path, "wb") as f:
        f.write(data)


def _expected(data: bytes):
    text = data.decode("utf-8")
    parts = text.split("\n")
    if parts and parts[-1] == "":
        parts = parts[:-1]
        ends = [True] * len(parts)
    else:
        ends = [True] * (len(parts) - 1) + [False]
    return [(i, line, end) for i, (line, end) in enumerate(zip(parts, ends))]


def test_lines_keep_order_bytes_and_endings_across_splits(spark, scratch):
    # Made up for the test: CRLF rows, a blank line, multi-byte text, a BOM.
    big = "\ufeffVendorID,fare\r\n" + "".join(f"{i % 3},{i}.5 é😀\r\n" for i in range(3000)) + "\r\n" + "tail,1"
    files = {
        "big.csv": big.encode("utf-8"),
        "plain.csv": b"a,b\n1,2\n\n3,4\n",
        "header_only.csv": b"a,b",
        "bom_unterminated.csv": "\ufeffx\n1".encode("utf-8"),
    }
    for name, data in files.items():
        _write(os.path.join(scratch, name), data)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_upload_lines(spark, [os.path.join(scratch, n) for n in files]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file: dict[str, list] = {}
    for r in got:
        by_file.setdefault(os.path.basename(r["file_path"]), []).append((r["line_no"], r["line"], r["terminated"]))
    for name, data in files.items():
        assert sorted(by_file[name]) == _expected(data), name
