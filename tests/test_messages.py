"""Message decoding, encoding round trips and log publishing."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripyard.operators import messages as M
from tripyard.sinks import message_log

TS = dt.datetime(2024, 1, 5, 1, 2, 3)


def test_publish_keeps_uploads_in_one_partition_in_chunk_order(spark, scratch):
    msgs = spark.createDataFrame(
        [(f"u{u}", json.dumps({"c": c}), c) for u in range(6) for c in (3, 1, 2)], "key string, value string, chunk_id bigint"
    )
    message_log.publish_to_folder(spark, msgs, f"{scratch}/log", dt.datetime(2024, 1, 1))
    message_log.publish_to_folder(spark, msgs.where(F.col("chunk_id") == 1), f"{scratch}/log", dt.datetime(2024, 1, 1))
    log = spark.read.parquet(f"{scratch}/log").select(F.decode("key", "UTF-8").alias("k"), "partition", "offset", F.decode("value", "UTF-8").alias("v"))
    rows = log.collect()
    by_part: dict[int, list[int]] = {}
    for r in rows:
        by_part.setdefault(r["partition"], []).append(r["offset"])
    assert all(sorted(v) == list(range(len(v))) for v in by_part.values())
    for u in range(6):
        mine = sorted((r["offset"], json.loads(r["v"])["c"]) for r in rows if r["k"] == f"u{u}")
        assert len({r["partition"] for r in rows if r["k"] == f"u{u}"}) == 1
        assert [c for _, c in mine][:3] == [1, 2, 3]



@settings(max_examples=10, deadline=None)
@given(
    chunks=st.lists(
        st.tuples(
            st.text(alphabet="abc-é😀", min_size=1, max_size=8),
            st.sampled_from(["taxi", "taxi_green", "a_b_c"]),
            st.integers(min_value=1, max_value=10**6),
            st.text(alphabet='ab,"\r\né', max_size=30),
        ),
        min_size=1,
        max_size=5,
        unique_by=lambda t: (t[0], t[2]),
    )
)
def test_decoding_inverts_encoding(spark, chunks):
    store = spark.createDataFrame(
        [(f"/data/chunks/{u}/{ds}_{c}_17.csv", u, f"{ds}_{c}_17.csv", body) for u, ds, c, body in chunks],
        "file_path string, upload_id string, file_name string, content string",
    )
    reqs = spark.createDataFrame(
        [(u, ds, "http://h") for u, ds, _, _ in {(u, ds, 0, "") for u, ds, _, _ in chunks}],
        "upload_id string, dataset_name string, base_url string",
    ).dropDuplicates(["upload_id"])
    encoded = M.encode_chunk_messages(store, reqs, dt.datetime(2024, 1, 2, 3, 4, 5, 6))
    log = encoded.select(
        F.encode("key", "UTF-8").alias("key"),
        F.encode("value", "UTF-8").alias("value"),
        F.lit("t").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.lit(TS).cast("timestamp_ntz").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    decoded = {(r["upload_id"], r["chunk_id"], r["filename"], r["valid"]) for r in M.decode_chunk_messages(log).collect()}
    want = {(u, c, f"{ds}_{c}_17.csv", True) for u, ds, c, _ in chunks}
    assert decoded == want
