"""Chunking laws on hand-made uploads, and the segmented running total."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripyard.operators import chunking
from tripyard.operators.ordered import running_total


def _lines(spark, upload, texts, terminated_last=True):
    rows = [(upload, i, t, terminated_last or i < len(texts) - 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "upload_id string, line_no bigint, line string, terminated boolean")


def _ids_by_rows(spark, n_data, n):
    lines = _lines(spark, "u", ["h"] + [f"r{i}" for i in range(n_data)])
    out = chunking.chunk_by_rows(chunking.data_lines(lines), n).groupBy("chunk_id").count().orderBy("chunk_id")
    return [r["count"] for r in out.collect()]


def test_chunk_by_rows_edges(spark):
    assert _ids_by_rows(spark, 0, 100) == []
    assert _ids_by_rows(spark, 100, 100) == [100]
    assert _ids_by_rows(spark, 101, 100) == [100, 1]
    assert _ids_by_rows(spark, 250, 100) == [100, 100, 50]


def _size_chunks(spark, texts, size):
    lines = _lines(spark, "u", ["header"] + texts)
    out = chunking.chunk_by_size(chunking.data_lines(lines), size)
    return [r["chunk_id"] for r in out.orderBy("line_no").collect()]


def test_chunk_by_size_keeps_rows_whole(spark):
    # Five rows of 4 bytes with the newline, 10-byte blocks: rows end at 4, 8, 12, 16, 20.
    assert _size_chunks(spark, ["abc"] * 5, 10) == [1, 1, 2, 2, 2]


def test_chunk_by_size_ids_have_no_gaps(spark):
    # Rows of 4, 24 and 4 bytes: ends 4, 28, 32 fall in blocks 0, 2, 3.
    assert _size_chunks(spark, ["abc", "x" * 23, "abc"], 10) == [1, 2, 3]


def test_chunk_by_size_counts_bytes_not_characters(spark):
    # "é" is two bytes in UTF-8; CRLF keeps its carriage return.
    assert _size_chunks(spark, ["é", "a\r", ""], 4) == [1, 2, 2]


@settings(max_examples=15, deadline=None)
@given(
    sizes=st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=60),
    segment=st.integers(min_value=1, max_value=7),
)
def test_segmented_running_total_equals_one_window(spark, sizes, segment):
    df = spark.createDataFrame([("u", i, s) for i, s in enumerate(sizes)], "g string, n bigint, v bigint")
    got = running_total(df, ["g"], "n", "v", "t", segment=segment).orderBy("n").select("t").collect()
    w = Window.partitionBy("g").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("t", F.sum("v").over(w)).orderBy("n").select("t").collect()
    assert [r[0] for r in got] == [r[0] for r in want]


def test_reassembly_is_lossless(spark):
    texts = ["VendorID,x", "1,a", "", "2,é😀", "3,b\r"]
    lines = _lines(spark, "u1", texts, terminated_last=False)
    reqs = spark.createDataFrame(
        [("u1", "taxi", "f.csv", "size", 1, 10, "http://h", None)],
        "upload_id string, dataset_name string, file_name string, chunk_type string, chunk_size_mb bigint, "
        "chunk_rows bigint, base_url string, received_at timestamp_ntz",
    )
    check = chunking.chunk_reassembly_check(reqs, lines).first()
    assert check["ok"] and check["data_lines"] == 4 and check["n_chunks"] == 1


def test_extract_headers_strips_bom_and_crlf(spark):
    lines = _lines(spark, "u", ["\ufeffVendorID, fare ,x\r"])
    got = chunking.extract_headers(lines).first()
    assert got["headers"] == ["VendorID", " fare ", "x"] and got["n_columns"] == 3


def test_validate_upload_requests_first_broken_rule(spark):
    reqs = spark.createDataFrame(
        [
            ("a", "taxi", "data.CSV", "size", 1, 1),
            ("b", "taxi", "data.csv", "count", 1, 1),
            ("c", "../x", "data.csv", "rows", 1, 1),
            ("d", "taxi", "data.csv", "rows", 1, 0),
            ("e", "taxi", None, " size", 0, 0),
            ("f", "taxi", "data.csv", "size", 1, 0),
        ],
        "upload_id string, dataset_name string, file_name string, chunk_type string, chunk_size_mb bigint, chunk_rows bigint",
    )
    got = {r["upload_id"]: r["reason"] for r in chunking.validate_upload_requests(reqs).collect()}
    assert got == {"a": "file_name", "b": "chunk_type", "c": "dataset_name", "d": "limit", "e": "file_name"}


def test_duplicate_uploads_matches_brute_force(spark):
    uploads = {
        "u1": ["h1", "a", "b\r"],
        "u2": ["h2", "a", "b"],
        "u3": ["h3", "a"],
        "u4": ["h4", "b", "a"],
        "u5": ["h5"],
        "u6": ["h6", "a", "b"],
    }
    rows = [(u, i, t, True) for u, ts in uploads.items() for i, t in enumerate(ts)]
    lines = spark.createDataFrame(rows, "upload_id string, line_no bigint, line string, terminated boolean")
    got = sorted((tuple(r["uploads"]), r["lines"]) for r in chunking.duplicate_uploads(lines).collect())
    seqs: dict[tuple, list] = {}
    for u, ts in uploads.items():
        data = tuple(t.rstrip("\r") for t in ts[1:])
        if data:
            seqs.setdefault(data, []).append(u)
    want = sorted((tuple(sorted(us)), len(k)) for k, us in seqs.items() if len(us) > 1)
    assert got == want


def _brute_size_chunks(texts, size):
    ids, end, blocks = [], 0, {}
    for t in texts:
        end += len(t.encode("utf-8")) + 1
        block = (end - 1) // size
        blocks.setdefault(block, len(blocks) + 1)
        ids.append(blocks[block])
    return ids


@settings(max_examples=12, deadline=None)
@given(
    texts=st.lists(st.text(alphabet="ab,é😀\r ", max_size=12), min_size=1, max_size=40),
    size=st.integers(min_value=1, max_value=30),
)
def test_chunk_by_size_matches_brute_force(spark, texts, size):
    assert _size_chunks(spark, texts, size) == _brute_size_chunks(texts, size)
