"""Expected-result SQL (DuckDB) for the message-log and chunk-store jobs.

Each constant states in plain SQL what one job of ``plans.messages`` (or
``plans.uploads.upload_status_report``) returns, over the tables registered
as views under their own names.  JSON field types are read with
``json_type`` so that a chunk id written as text is not an integer.
"""

from __future__ import annotations


def _text(field: str) -> str:
    return (
        f"CASE WHEN is_object THEN CASE WHEN json_type(t, '$.{field}') = 'VARCHAR' "
        f"THEN json_extract_string(t, '$.{field}') END END"
    )


def _integer(field: str) -> str:
    return (
        f"CASE WHEN is_object THEN CASE WHEN json_type(t, '$.{field}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract(t, '$.{field}') AS BIGINT) END END"
    )


# Every log row with its value as text and the landing fields it carries.
DECODED = f"""
WITH raw AS (
  SELECT topic, "partition", "offset", "timestamp", decode(value) AS t FROM chunk_messages
), typed AS (
  SELECT *, coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false) AS is_object FROM raw
), decoded AS (
  SELECT topic, "partition", "offset", "timestamp", t, is_object,
    {_text('upload_id')} AS upload_id, {_text('dataset_name')} AS dataset_name,
    {_integer('chunk_id')} AS chunk_id, {_text('api_endpoint')} AS api_endpoint,
    {_text('filename')} AS filename, {_integer('row_count')} AS row_count
  FROM typed
), valid AS (
  SELECT * FROM decoded WHERE is_object AND upload_id IS NOT NULL AND dataset_name IS NOT NULL AND chunk_id IS NOT NULL
)
"""

DECODE_CHUNK_MESSAGES_SQL = DECODED + """
SELECT "partition", "offset", upload_id, dataset_name, chunk_id, api_endpoint,
       is_object AND upload_id IS NOT NULL AND dataset_name IS NOT NULL AND chunk_id IS NOT NULL AS valid
FROM decoded"""

MESSAGE_QUARANTINE_SQL = DECODED + """
SELECT "partition", "offset", reason FROM (
  SELECT d."partition", d."offset", CASE
      WHEN d.t IS NULL THEN 'null_value'
      WHEN NOT d.is_object THEN 'not_json'
      WHEN d.upload_id IS NULL OR d.dataset_name IS NULL OR d.chunk_id IS NULL OR d.filename IS NULL THEN 'missing_field'
      WHEN NOT EXISTS (SELECT 1 FROM chunk_files f WHERE f.upload_id = d.upload_id AND f.file_name = d.filename)
        THEN 'missing_chunk'
    END AS reason
  FROM decoded d)
WHERE reason IS NOT NULL"""

REPLAYED_MESSAGES_SQL = DECODED + """
SELECT upload_id, chunk_id, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT t) = 1 AS same_value
FROM valid GROUP BY 1, 2 HAVING count(*) > 1"""

CHUNK_STORE_ROW_COUNTS_SQL = DECODED + """
SELECT f.file_path, f.lines, greatest(f.lines - 1, 0) AS data_rows, f.bytes, a.announced_rows,
       CASE WHEN a.announced_rows IS NOT NULL THEN greatest(f.lines - 1, 0) = a.announced_rows END AS matches
FROM (SELECT file_path, upload_id, file_name,
             CAST(length(content) - length(replace(content, chr(10), '')) AS BIGINT) AS lines,
             CAST(strlen(content) AS BIGINT) AS bytes
      FROM chunk_files) f
LEFT JOIN (SELECT upload_id, filename, arg_min_null(row_count, ("partition", "offset")) AS announced_rows
           FROM valid GROUP BY 1, 2) a
  ON a.upload_id = f.upload_id AND a.filename = f.file_name"""

MESSAGE_TIME_SKEW_SQL = """
SELECT topic, "partition", count(*) AS messages, count(*) FILTER (ts < prev) AS backwards,
       coalesce(max(CASE WHEN ts < prev THEN (epoch_us(prev) - epoch_us(ts)) / 1000000.0 END), 0.0) AS max_lag_seconds,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT topic, "partition", "timestamp" AS ts,
             max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM chunk_messages)
GROUP BY 1, 2"""

MISSING_CHUNKS_SQL = DECODED + """
, uploads AS (SELECT upload_id FROM valid UNION SELECT upload_id FROM chunk_files)
, ann AS (SELECT upload_id, count(DISTINCT chunk_id) AS announced, max(chunk_id) AS max_chunk_id,
                 list(DISTINCT chunk_id) AS ids FROM valid GROUP BY 1)
, st AS (SELECT upload_id, count(*) AS stored FROM chunk_files GROUP BY 1)
, ans AS (SELECT upload_id, count(*) AS n FROM (SELECT DISTINCT upload_id, chunk_id, filename FROM valid) p
          WHERE NOT EXISTS (SELECT 1 FROM chunk_files f WHERE f.upload_id = p.upload_id AND f.file_name IS NOT DISTINCT FROM p.filename)
          GROUP BY 1)
, sna AS (SELECT upload_id, count(*) AS n FROM chunk_files f
          WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.upload_id = f.upload_id AND v.filename = f.file_name)
          GROUP BY 1)
SELECT u.upload_id, coalesce(ann.announced, 0) AS announced, coalesce(st.stored, 0) AS stored,
       coalesce(ans.n, 0) AS announced_not_stored, coalesce(sna.n, 0) AS stored_not_announced,
       ann.max_chunk_id,
       CASE WHEN ann.max_chunk_id >= 1
            THEN list_sort(list_filter(range(1, ann.max_chunk_id + 1), lambda x: NOT list_contains(ann.ids, x)))
            ELSE CAST([] AS BIGINT[]) END AS gaps
FROM uploads u LEFT JOIN ann USING (upload_id) LEFT JOIN st USING (upload_id)
LEFT JOIN ans USING (upload_id) LEFT JOIN sna USING (upload_id)"""

FETCH_CHUNKS_SQL = DECODED + """
SELECT m."partition", m."offset", m.upload_id, m.filename, f.file_name IS NOT NULL AS found, f.content,
       f.file_name IS NOT NULL OR av.names IS NOT NULL AS upload_known,
       CASE WHEN f.file_name IS NULL THEN coalesce(av.names, CAST([] AS VARCHAR[])) END AS available
FROM (SELECT * FROM valid WHERE filename IS NOT NULL) m
LEFT JOIN chunk_files f ON f.upload_id = m.upload_id AND f.file_name = m.filename
LEFT JOIN (SELECT upload_id, list_sort(list(file_name)) AS names FROM chunk_files GROUP BY 1) av
  ON av.upload_id = m.upload_id"""

_LANDED = r"/upload_id=([^/]+)/"

UPLOAD_STATUS_REPORT_SQL = DECODED + f"""
SELECT r.upload_id, coalesce(l.n, 0) AS line_count, coalesce(s.n, 0) AS stored_chunks,
       coalesce(a.n, 0) AS announced_chunks, coalesce(f.n, 0) AS landed_files,
       CASE WHEN coalesce(f.n, 0) > 0 THEN 'landed' WHEN coalesce(a.n, 0) > 0 THEN 'announced'
            WHEN coalesce(s.n, 0) > 0 THEN 'stored' ELSE 'received' END AS stage
FROM upload_requests r
LEFT JOIN (SELECT upload_id, count(*) AS n FROM upload_lines GROUP BY 1) l USING (upload_id)
LEFT JOIN (SELECT upload_id, count(*) AS n FROM chunk_files GROUP BY 1) s USING (upload_id)
LEFT JOIN (SELECT upload_id, count(DISTINCT chunk_id) AS n FROM valid WHERE filename IS NOT NULL GROUP BY 1) a USING (upload_id)
LEFT JOIN (SELECT regexp_extract(path, '{_LANDED}', 1) AS upload_id, count(*) AS n FROM raw_files
           WHERE suffix(path, '.parquet') AND regexp_matches(path, '{_LANDED}') GROUP BY 1) f USING (upload_id)"""

