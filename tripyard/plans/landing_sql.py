"""Expected-result SQL (DuckDB) for the landing, streaming and chunk-writing jobs.

The streaming jobs' final results do not depend on batching, so one query
over the whole log states them.
"""

from __future__ import annotations

from tripyard.plans.messages_sql import DECODED
from tripyard.plans.trips_sql import TEXT_COLUMNS, TRIP_BASE
from tripyard.plans.uploads_sql import _REASON

# The fields of a record with a comma before each: quoted, or without a comma.
_RAW_FIELDS = """regexp_extract_all(',' || {x}, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1)"""

# A record with text after a closing quote has no fields.
_FIELDS = (
    f"CASE WHEN array_to_string({_RAW_FIELDS}, ',') = {{x}} THEN list_transform({_RAW_FIELDS}, lambda f: "
    "CASE WHEN len(f) >= 2 AND starts_with(f, '\"') AND suffix(f, '\"') THEN replace(substr(f, 2, len(f) - 2), '\"\"', '\"') "
    "WHEN f = '' THEN NULL ELSE f END) ELSE [] END"
)


def _fields(x: str) -> str:
    return _FIELDS.replace("{x}", x)


def _records(chunks: str, keys: str) -> str:
    """Records of ``chunks`` (a relation with ``keys`` and ``content``)."""
    return f"""
  lines AS (
    SELECT {keys}, generate_subscripts(arr, 1) AS i, regexp_replace(unnest(arr), '\\r$', '') AS l
    FROM (SELECT {keys}, string_split(CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2)
                                          ELSE content END, chr(10)) AS arr FROM {chunks})
  ), heads AS (
    SELECT {keys}, {_fields('l')} AS headers FROM lines WHERE i = 1
  ), records AS (
    SELECT {keys}, CAST(row_number() OVER (PARTITION BY {keys} ORDER BY i) AS BIGINT) AS record_no,
           l AS record_text, {_fields('l')} AS fields_text
    FROM lines WHERE i >= 2 AND l <> ''
  ), parsed AS (
    SELECT r.*, h.headers, CAST(len(r.fields_text) AS INTEGER) AS n_fields
    FROM records r JOIN heads h USING ({keys})
  )"""


PARSE_CSV_CHUNKS_SQL = (
    "WITH" + _records("chunk_files", "file_path")
    + "\nSELECT file_path, record_no, headers, fields_text, n_fields FROM parsed"
)

_LANDED = DECODED + """, latest AS (
  SELECT upload_id, chunk_id, arg_max(dataset_name, ("partition", "offset")) AS dataset_name,
         arg_max(filename, ("partition", "offset")) AS filename
  FROM valid WHERE (upload_id, filename) IN (SELECT (upload_id, file_name) FROM chunk_files) GROUP BY 1, 2
), fetched AS (
  SELECT l.upload_id, l.chunk_id, l.dataset_name, f.content
  FROM latest l JOIN chunk_files f ON f.upload_id = l.upload_id AND f.file_name = l.filename
), """ + _records("fetched", "upload_id, chunk_id, dataset_name")[1:]

LAND_CHUNKS_SQL = _LANDED + """
SELECT upload_id, dataset_name, chunk_id, record_no, headers, fields_text
FROM parsed WHERE n_fields = len(headers)"""

LANDING_REJECTED_RECORDS_SQL = _LANDED + """
SELECT upload_id, chunk_id, record_no, n_fields, CAST(len(headers) AS INTEGER) AS n_headers, record_text
FROM parsed WHERE n_fields <> len(headers)"""

READ_MESSAGE_STREAM_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset", "timestamp" FROM chunk_messages"""

UPLOAD_PROGRESS_STREAM_SQL = DECODED + """
SELECT upload_id, count(*) AS chunks, CAST(sum(rows) AS BIGINT) AS rows,
       min(ts) AS first_published, max(ts) AS last_published
FROM (SELECT upload_id, chunk_id,
             arg_min_null(coalesce(row_count, 0), ("partition", "offset")) AS rows,
             arg_min_null("timestamp", ("partition", "offset")) AS ts
      FROM valid GROUP BY 1, 2)
GROUP BY 1"""

WRITE_CSV_CHUNKS_SQL = f"""
WITH valid AS (SELECT * FROM upload_requests WHERE ({_REASON}) IS NULL),
d AS (
  SELECT l.upload_id, l.line_no, l.line, v.chunk_type, v.chunk_rows, v.chunk_size_mb * 1048576 AS s,
         sum(strlen(l.line) + 1) OVER (PARTITION BY l.upload_id ORDER BY l.line_no
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e
  FROM upload_lines l JOIN valid v USING (upload_id) WHERE l.line_no >= 1),
c AS (
  SELECT upload_id, line_no, line,
         CASE WHEN chunk_type = 'rows' THEN CAST((line_no - 1) // chunk_rows + 1 AS BIGINT)
              ELSE CAST(dense_rank() OVER (PARTITION BY upload_id ORDER BY (e - 1) // s) AS BIGINT) END AS chunk_id
  FROM d),
files AS (
  SELECT c.upload_id, c.chunk_id, h.line || chr(10) || string_agg(c.line || chr(10), '' ORDER BY c.line_no) AS content
  FROM c JOIN (SELECT upload_id, line FROM upload_lines WHERE line_no = 0) h USING (upload_id)
  GROUP BY c.upload_id, c.chunk_id, h.line)
SELECT upload_id, chunk_id, content, CAST(strlen(content) AS BIGINT) AS bytes FROM files"""

_VALUE_OF = "CASE n " + " ".join(f"WHEN '{c}' THEN t.\"{c}\"" for c in TEXT_COLUMNS) + " END"

STRINGIFY_COLUMNS_SQL = TRIP_BASE + f"""
SELECT t.file_path, t.row_index, n AS column_name, {_VALUE_OF} AS value
FROM raw_trips t JOIN (SELECT path, unnest(column_names) AS n FROM probed WHERE readable) f ON t.file_path = f.path"""
