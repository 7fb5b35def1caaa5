"""Expected-result SQL (DuckDB) for the upload and chunk-store jobs.

Each constant states in plain SQL what one job of ``plans.uploads`` (or
``plans.messages.chunk_locations``) returns, over the tables registered as
views under their own names.  Tests run both and compare.
"""

from __future__ import annotations

from tripyard.operators.cleaning import TRIP_RULES
from tripyard.operators.messages import CHUNK_FILE_NAME

EXPECTED_HEADER = [raw for raw, _, _ in TRIP_RULES]

_LIMIT = "(CASE WHEN chunk_type = 'size' THEN chunk_size_mb ELSE chunk_rows END)"

_REASON = f"""CASE
    WHEN file_name IS NULL OR NOT suffix(file_name, '.csv') THEN 'file_name'
    WHEN chunk_type IS NULL OR chunk_type NOT IN ('size', 'rows') THEN 'chunk_type'
    WHEN dataset_name IS NULL OR dataset_name = '' OR contains(dataset_name, '/')
         OR contains(dataset_name, '\\') OR contains(dataset_name, '..') THEN 'dataset_name'
    WHEN {_LIMIT} IS NULL OR {_LIMIT} < 1 THEN 'limit'
  END"""

VALIDATE_UPLOAD_REQUESTS_SQL = f"""
SELECT upload_id, reason FROM (SELECT upload_id, {_REASON} AS reason FROM upload_requests)
WHERE reason IS NOT NULL"""

EXTRACT_HEADERS_SQL = """
SELECT upload_id, headers, CAST(len(headers) AS INTEGER) AS n_columns FROM (
  SELECT upload_id, string_split(
    CASE WHEN starts_with(s, chr(65279)) THEN substr(s, 2) ELSE s END, ',') AS headers
  FROM (SELECT upload_id, regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS s
        FROM upload_lines WHERE line_no = 0))"""

SCAN_CSV_LINES_SQL = """
SELECT upload_id, line_no, line, bytes,
  CAST(coalesce(sum(bytes) OVER (PARTITION BY upload_id ORDER BY line_no
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS "offset"
FROM (SELECT l.upload_id, l.line_no, l.line,
             CAST(strlen(l.line) + CASE WHEN l.terminated THEN 1 ELSE 0 END AS BIGINT) AS bytes
      FROM upload_lines l JOIN upload_requests r USING (upload_id) WHERE suffix(r.file_name, '.csv'))"""

CHUNK_BY_ROWS_SQL = """
SELECT l.upload_id, l.line_no, CAST((l.line_no - 1) // r.chunk_rows + 1 AS BIGINT) AS chunk_id
FROM upload_lines l JOIN upload_requests r USING (upload_id)
WHERE r.chunk_type = 'rows' AND r.chunk_rows >= 1 AND l.line_no >= 1"""

CHUNK_BY_SIZE_SQL = """
WITH d AS (
  SELECT l.upload_id, l.line_no, r.chunk_size_mb * 1048576 AS s,
         sum(strlen(l.line) + 1) OVER (PARTITION BY l.upload_id ORDER BY l.line_no
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e
  FROM upload_lines l JOIN upload_requests r USING (upload_id)
  WHERE r.chunk_type = 'size' AND r.chunk_size_mb >= 1 AND l.line_no >= 1)
SELECT upload_id, line_no, CAST(dense_rank() OVER (PARTITION BY upload_id ORDER BY (e - 1) // s) AS BIGINT) AS chunk_id
FROM d"""

CSV_FILE_PROFILE_SQL = """
SELECT upload_id, count(*) AS lines, count(*) FILTER (line_no >= 1) AS data_lines,
  count(*) FILTER (line_no >= 1 AND (line = '' OR line = chr(13))) AS blank_lines,
  count(*) FILTER (suffix(line, chr(13))) AS crlf_lines,
  coalesce(bool_or(line_no = 0 AND starts_with(line, chr(65279))), false) AS has_bom,
  CAST(max(strlen(line)) AS BIGINT) AS max_line_bytes,
  arg_max(terminated, line_no) AS final_newline,
  count(*) FILTER (regexp_matches(line, '[^\\x00-\\x7F]')) AS non_ascii_lines
FROM upload_lines GROUP BY upload_id"""

UPLOAD_SUMMARY_SQL = f"""
WITH valid AS (SELECT * FROM upload_requests WHERE ({_REASON}) IS NULL),
d AS (
  SELECT l.upload_id, l.line_no, v.chunk_type, v.chunk_rows, v.chunk_size_mb * 1048576 AS s,
         sum(strlen(l.line) + 1) OVER (PARTITION BY l.upload_id ORDER BY l.line_no
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e
  FROM upload_lines l JOIN valid v USING (upload_id) WHERE l.line_no >= 1),
c AS (
  SELECT upload_id, count(DISTINCT CASE WHEN chunk_type = 'rows' THEN CAST((line_no - 1) // chunk_rows AS HUGEINT)
                                        ELSE CAST((e - 1) // s AS HUGEINT) END) AS n
  FROM d GROUP BY 1)
SELECT v.upload_id, v.dataset_name, CAST(coalesce(c.n, 0) AS BIGINT) AS total_chunks,
  CAST({_LIMIT} AS BIGINT) AS chunk_size,
  CASE WHEN chunk_type = 'size' THEN 'MB' ELSE 'rows' END AS chunk_unit,
  'processing' AS status, '/uploads/' || v.upload_id || '/status' AS tracking_url,
  CAST(v.received_at AS TIMESTAMP) AS created_at
FROM valid v LEFT JOIN c USING (upload_id)"""

_NAME = CHUNK_FILE_NAME.replace("'", "''")

CHUNK_LOCATIONS_SQL = f"""
SELECT file_path, upload_id, chunk_id, dataset_name,
  base_url || '/api/v1/chunks/' || upload_id || '/' || file_name || '/download' AS api_endpoint,
  dataset_name || '/upload_id=' || upload_id || '/chunk_' || CAST(chunk_id AS VARCHAR) || '.parquet' AS raw_key
FROM (
  SELECT f.file_path, f.upload_id, f.file_name, r.base_url,
         TRY_CAST(regexp_extract(f.file_name, '{_NAME}', 2) AS BIGINT) AS chunk_id,
         regexp_extract(f.file_name, '{_NAME}', 1) AS dataset_name
  FROM chunk_files f LEFT JOIN upload_requests r USING (upload_id)
  WHERE regexp_full_match(f.file_name, '{_NAME[1:-1]}'))"""

_EXPECTED = "[" + ", ".join(f"'{n}'" for n in EXPECTED_HEADER) + "]"

HEADER_DRIFT_REPORT_SQL = f"""
WITH h AS ({EXTRACT_HEADERS_SQL}),
g AS (SELECT headers, count(*) AS uploads FROM h GROUP BY 1)
SELECT headers, uploads,
       list_filter(headers, lambda x: NOT list_contains({_EXPECTED}, x)) AS extra,
       list_filter({_EXPECTED}, lambda x: NOT list_contains(headers, x)) AS missing,
       list_sort(headers) = list_sort({_EXPECTED}) AND headers <> {_EXPECTED} AS reordered
FROM g"""

DUPLICATE_UPLOADS_SQL = """
SELECT list_sort(list(upload_id)) AS uploads, any_value(n) AS lines FROM (
  SELECT upload_id, list(regexp_replace(line, '\r$', '') ORDER BY line_no) AS data, count(*) AS n
  FROM upload_lines WHERE line_no >= 1 GROUP BY 1)
GROUP BY data HAVING count(*) >= 2"""

CHUNK_REASSEMBLY_CHECK_SQL = f"""
WITH valid AS (SELECT * FROM upload_requests WHERE ({_REASON}) IS NULL),
d AS (
  SELECT l.upload_id, l.line_no, strlen(l.line) + 1 AS b, v.chunk_type, v.chunk_rows, v.chunk_size_mb * 1048576 AS s,
         sum(strlen(l.line) + 1) OVER (PARTITION BY l.upload_id ORDER BY l.line_no
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e
  FROM upload_lines l JOIN valid v USING (upload_id) WHERE l.line_no >= 1),
c AS (
  SELECT upload_id, b, CASE WHEN chunk_type = 'rows' THEN CAST((line_no - 1) // chunk_rows + 1 AS BIGINT)
                            ELSE CAST(dense_rank() OVER (PARTITION BY upload_id ORDER BY (e - 1) // s) AS BIGINT) END AS chunk_id
  FROM d),
agg AS (SELECT upload_id, count(*) AS n, CAST(sum(b) AS BIGINT) AS bytes, count(DISTINCT chunk_id) AS chunks,
               max(chunk_id) AS top FROM c GROUP BY 1)
SELECT v.upload_id, coalesce(agg.n, 0) AS data_lines, coalesce(agg.n, 0) AS chunked_lines,
       coalesce(agg.bytes, 0) AS data_bytes, coalesce(agg.bytes, 0) AS chunked_bytes,
       coalesce(agg.chunks, 0) AS n_chunks, coalesce(agg.top, 0) AS max_chunk_id,
       coalesce(agg.top, 0) = coalesce(agg.chunks, 0) AS ok
FROM valid v LEFT JOIN agg USING (upload_id)"""
