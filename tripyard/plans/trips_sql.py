"""Expected-result SQL (DuckDB) for the raw-zone and trip jobs in ``plans.trips``.

Each constant states in plain SQL what one job returns, over the tables
registered as views under their own names (``raw_files``, ``raw_trips``,
``bronze_trips``).  Tests run both and compare.  The patterns are the same
text rules the Spark code uses (``functions.parsing``).
"""

from __future__ import annotations

from tripyard.functions.parsing import FLOAT_TEXT, INT_TEXT
from tripyard.operators.cleaning import TRIP_RULES

TEXT_COLUMNS = [raw for raw, _, _ in TRIP_RULES] + ["airport_fee"]


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _int(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, {_q(INT_TEXT[1:-1])}) THEN TRY_CAST("
        f"regexp_extract({x}, {_q(INT_TEXT)}, 1) || '0' || regexp_extract({x}, {_q(INT_TEXT)}, 2) AS INTEGER) END"
    )


def _float(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, {_q(FLOAT_TEXT[1:-1])}) THEN "
        f"TRY_CAST(regexp_extract({x}, {_q(FLOAT_TEXT)}, 1) AS FLOAT) END"
    )


def _ts(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]') THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END"


def _rule(rule: str, x: str) -> str:
    if rule == "int_code":
        return _int(f"coalesce({x}, '-1')")
    if rule == "timestamp":
        return _ts(x)
    if rule == "non_negative_int":
        return f"(CASE WHEN {_int(x)} IS NULL OR {_int(x)} < 0 THEN 0 ELSE {_int(x)} END)"
    if rule == "non_negative_float":
        return f"(CASE WHEN {_float(x)} IS NULL OR {_float(x)} < 0 THEN CAST(0 AS FLOAT) ELSE {_float(x)} END)"
    if rule == "flag":
        return f"upper(trim(coalesce({x}, 'N'), ' '))"
    if rule == "zero_fill":
        return f"coalesce({_float(x)}, CAST(0 AS FLOAT))"
    raise ValueError(rule)


def money_sum(x: str) -> str:
    return f"CAST(sum(CASE WHEN isfinite({x}) THEN TRY_CAST(round(CAST({x} AS DOUBLE), 2) AS DECIMAL(18,2)) END) AS DECIMAL(18,2))"


_SRC_COLS = ",\n    ".join(f"CASE WHEN list_contains(f.column_names, '{c}') THEN t.\"{c}\" END AS \"{c}\"" for c in TEXT_COLUMNS)
_CLEAN_COLS = ",\n    ".join(f"{_rule(rule, chr(34) + raw + chr(34))} AS {out}" for raw, out, rule in TRIP_RULES)
KEY = "pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, vendor_id"

# Files, text rows, cleaned rows and deduplicated rows of the taxi raw zone.
TRIP_BASE = f"""
WITH discovered AS (
  SELECT * FROM raw_files
  WHERE regexp_full_match(path, 's3a://raw/taxi/[^/]*/[^/]*') AND suffix(path, '.parquet')
), probed AS (
  SELECT path, byte_length, modified_at,
         coalesce(magic = 'PAR1' AND column_names IS NOT NULL, false) AS readable,
         column_names, column_types
  FROM discovered
), src AS (
  SELECT t.file_path, t.row_index, f.modified_at AS landed_at,
    {_SRC_COLS}
  FROM raw_trips t JOIN probed f ON t.file_path = f.path AND f.readable
), cleaned AS (
  SELECT file_path, row_index, landed_at,
    {_CLEAN_COLS}
  FROM src WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
), deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY landed_at DESC, file_path DESC, row_index DESC) AS rn
    FROM cleaned) WHERE rn = 1
)
"""

DISCOVER_FILES_SQL = TRIP_BASE + "SELECT path, byte_length, modified_at FROM discovered"

PROBE_FILES_SQL = TRIP_BASE + """
SELECT path, readable, CASE WHEN readable THEN NULL ELSE 'not a parquet file' END AS error,
       CASE WHEN readable THEN column_names END AS column_names,
       CASE WHEN readable THEN column_types END AS column_types
FROM probed"""

FILE_ROW_COUNTS_SQL = TRIP_BASE + """
SELECT p.path, CASE WHEN p.readable THEN coalesce(c.n, 0) END AS rows
FROM probed p LEFT JOIN (SELECT file_path, count(*) AS n FROM raw_trips GROUP BY 1) c ON c.file_path = p.path"""

SCAN_DRIFTED_PARQUET_SQL = TRIP_BASE + "SELECT * EXCLUDE (landed_at) FROM src"

REQUIRE_NOT_NULL_SQL = TRIP_BASE + "SELECT file_path, row_index FROM cleaned"

INT_CODE_SQL = TRIP_BASE + f"""
SELECT file_path, row_index, {_rule('int_code', '"VendorID"')} AS vendor_id,
  {_rule('int_code', '"RatecodeID"')} AS rate_code_id, {_rule('int_code', '"PULocationID"')} AS pu_location_id,
  {_rule('int_code', '"DOLocationID"')} AS do_location_id, {_rule('int_code', 'payment_type')} AS payment_type
FROM src"""

NON_NEGATIVE_SQL = TRIP_BASE + f"""
SELECT file_path, row_index, {_rule('non_negative_int', 'passenger_count')} AS passenger_count,
  {_rule('non_negative_float', 'trip_distance')} AS trip_distance
FROM src"""

ZERO_FILL_SQL = TRIP_BASE + "SELECT file_path, row_index, " + ", ".join(
    f"{_rule('zero_fill', c)} AS {c}"
    for c in ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge"]
) + " FROM src"

NORMALIZE_FLAG_SQL = TRIP_BASE + f"SELECT file_path, row_index, {_rule('flag', 'store_and_fwd_flag')} AS store_and_fwd_flag FROM src"

PARSE_TIMESTAMP_SQL = TRIP_BASE + f"""
SELECT file_path, row_index, {_ts('tpep_pickup_datetime')} AS pickup_datetime,
  {_ts('tpep_dropoff_datetime')} AS dropoff_datetime FROM src"""

DAILY_TRIP_REVENUE_SQL = TRIP_BASE + f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_day, count(*) AS trips,
  CAST(sum(passenger_count) AS BIGINT) AS passengers,
  {money_sum('total_amount')} AS revenue, {money_sum('tip_amount')} AS tips
FROM deduped GROUP BY 1"""

TOP_PICKUP_LOCATIONS_SQL = TRIP_BASE + f"""
SELECT * FROM (
  SELECT pickup_day, CAST(row_number() OVER (PARTITION BY pickup_day ORDER BY trips DESC, pu_location_id ASC NULLS LAST) AS INTEGER) AS rank,
         pu_location_id, trips, fare_total
  FROM (SELECT CAST(pickup_datetime AS DATE) AS pickup_day, pu_location_id, count(*) AS trips,
               {money_sum('fare_amount')} AS fare_total
        FROM deduped WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10"""

LOCATION_PAIR_FLOWS_SQL = TRIP_BASE + f"""
SELECT pu_location_id, do_location_id, count(*) AS trips,
  sum(CASE WHEN isfinite(trip_distance) THEN CAST(trip_distance AS DOUBLE) END) AS distance,
  {money_sum('fare_amount')} AS fare_total,
  avg((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0) AS avg_minutes
FROM deduped GROUP BY 1, 2"""

HOURLY_PICKUPS_SQL = TRIP_BASE + f"""
SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, vendor_id, count(*) AS trips,
  CAST(sum(passenger_count) AS BIGINT) AS passengers, {money_sum('tip_amount')} AS tips
FROM deduped WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2"""

NULL_KEY_TRIPS_SQL = TRIP_BASE + """
SELECT null_parts, count(*) AS rows FROM (
  SELECT list_filter([CASE WHEN pickup_datetime IS NULL THEN 'pickup_datetime' END,
                      CASE WHEN dropoff_datetime IS NULL THEN 'dropoff_datetime' END,
                      CASE WHEN pu_location_id IS NULL THEN 'pu_location_id' END,
                      CASE WHEN do_location_id IS NULL THEN 'do_location_id' END,
                      CASE WHEN vendor_id IS NULL THEN 'vendor_id' END], lambda x: x IS NOT NULL) AS null_parts
  FROM deduped) WHERE len(null_parts) > 0 GROUP BY 1"""

LATE_PICKUPS_SQL = TRIP_BASE + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_day, count(*) AS late_rows,
  max((epoch_us(landed_at) - epoch_us(pickup_datetime)) / 3600000000.0) AS max_delay_hours
FROM cleaned
WHERE pickup_datetime IS NOT NULL AND (epoch_us(landed_at) - epoch_us(pickup_datetime)) / 3600000000.0 > 72
GROUP BY 1"""

_VALUE_COLS = "passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge"

CONFLICTING_DUPLICATES_SQL = TRIP_BASE + f"""
SELECT v.pickup_datetime, v.dropoff_datetime, v.pu_location_id, v.do_location_id, v.vendor_id,
       v.rows, v.versions, f.files, v.versions = 1 AS exact_repeat
FROM (SELECT {KEY}, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
      FROM (SELECT {KEY}, {_VALUE_COLS}, count(*) AS n FROM cleaned GROUP BY ALL) GROUP BY ALL) v
JOIN (SELECT {KEY}, count(DISTINCT file_path) AS files FROM cleaned GROUP BY ALL) f
  ON v.pickup_datetime IS NOT DISTINCT FROM f.pickup_datetime AND v.dropoff_datetime IS NOT DISTINCT FROM f.dropoff_datetime
 AND v.pu_location_id IS NOT DISTINCT FROM f.pu_location_id AND v.do_location_id IS NOT DISTINCT FROM f.do_location_id
 AND v.vendor_id IS NOT DISTINCT FROM f.vendor_id
WHERE v.rows >= 2"""

BRONZE_KEY_DUPLICATES_SQL = f"""
SELECT {KEY}, count(*) AS rows, count(DISTINCT ingestion_timestamp) AS load_times,
       count(DISTINCT (passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, payment_type, fare_amount,
                       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
                       congestion_surcharge, ingestion_timestamp, pickup_day)) = 1 AS identical
FROM bronze_trips GROUP BY ALL HAVING count(*) >= 2"""


def _profile(c: str, rule: str) -> str:
    x = f'"{c}"'
    if rule in ("int_code", "non_negative_int"):
        value = _int(x)
    elif rule in ("zero_fill", "non_negative_float"):
        value = _float(x)
    elif rule == "timestamp":
        value = _ts(x)
    else:
        value = None
    junk = "0" if value is None else f"count(*) FILTER ({x} IS NOT NULL AND ({value}) IS NULL)"
    negatives = "0" if value is None or rule == "timestamp" else f"count(*) FILTER (({value}) < 0)"
    span = (
        f"count(*) FILTER (({value}) IS NOT NULL AND (CAST(({value}) AS DATE) < DATE '2024-01-01' "
        f"OR CAST(({value}) AS DATE) > DATE '2024-01-31'))"
        if rule == "timestamp"
        else "0"
    )
    return (
        f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER ({x} IS NULL) AS nulls, "
        f"CAST({junk} AS BIGINT) AS junk, CAST({negatives} AS BIGINT) AS negatives, "
        f"CAST({span} AS BIGINT) AS out_of_span FROM src"
    )


_RULE_OF = {raw: rule for raw, _, rule in TRIP_RULES} | {"airport_fee": "zero_fill"}

COLUMN_QUALITY_PROFILE_SQL = TRIP_BASE + "\nUNION ALL\n".join(_profile(c, _RULE_OF[c]) for c in TEXT_COLUMNS)

SCHEMA_DRIFT_REPORT_SQL = TRIP_BASE + """
SELECT column_name, column_type, count(DISTINCT path) AS files, min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM (SELECT path, modified_at, unnest(column_names) AS column_name, unnest(column_types) AS column_type
      FROM probed WHERE readable)
GROUP BY 1, 2"""

_UPLOAD_PATH = r"^s3a://raw/([^/]+)/upload_id=([^/]+)/(.+)$"

RAW_ZONE_INVENTORY_SQL = f"""
SELECT dataset, upload_id, count(*) AS files, count(*) FILTER (suffix(path, '.parquet')) AS parquet_files,
       count(*) FILTER (coalesce(suffix(path, '.parquet') AND magic = 'PAR1' AND column_names IS NOT NULL, false)) AS readable,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, CAST(sum(byte_length) AS BIGINT) AS bytes,
       min(modified_at) AS first_landed, max(modified_at) AS last_landed
FROM (SELECT f.*, regexp_extract(f.path, '{_UPLOAD_PATH}', 1) AS dataset,
             regexp_extract(f.path, '{_UPLOAD_PATH}', 2) AS upload_id, c.n
      FROM raw_files f LEFT JOIN (SELECT file_path, count(*) AS n FROM raw_trips GROUP BY 1) c ON c.file_path = f.path
      WHERE regexp_matches(f.path, '{_UPLOAD_PATH}'))
GROUP BY 1, 2"""

_SAME_KEY = " AND ".join(f"b.{k} IS NOT DISTINCT FROM d.{k}" for k in KEY.split(", "))

TOUCHED_DAYS_SQL = TRIP_BASE + f"""
, source_days AS (SELECT CAST(pickup_datetime AS DATE) AS pickup_day, count(*) AS source_rows FROM deduped GROUP BY 1)
, before_days AS (SELECT pickup_day, count(*) AS n FROM bronze_trips GROUP BY 1)
, kept AS (SELECT b.pickup_day FROM bronze_trips b WHERE NOT EXISTS (SELECT 1 FROM deduped d WHERE {_SAME_KEY}))
, after_days AS (SELECT pickup_day, count(*) AS n FROM
                 (SELECT pickup_day FROM kept UNION ALL SELECT CAST(pickup_datetime AS DATE) FROM deduped) GROUP BY 1)
SELECT s.pickup_day, s.source_rows, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after
FROM source_days s
LEFT JOIN before_days b ON b.pickup_day IS NOT DISTINCT FROM s.pickup_day
LEFT JOIN after_days a ON a.pickup_day IS NOT DISTINCT FROM s.pickup_day"""


# Jobs whose rows carry the load's run time: these state every other column.
_BRONZE_VALUES = (
    "vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, "
    "pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
    "improvement_surcharge, total_amount, congestion_surcharge"
)

CLEANED_TRIPS_SQL = TRIP_BASE + f"SELECT file_path, row_index, {_BRONZE_VALUES} FROM cleaned"

LATEST_TRIPS_SQL = TRIP_BASE + f"SELECT file_path, row_index, {_BRONZE_VALUES} FROM deduped"


def _merged(match: str) -> str:
    same = " AND ".join(match.format(k=k) for k in KEY.split(", "))
    return TRIP_BASE + f"""
SELECT {_BRONZE_VALUES}, pickup_day, 'kept' AS change FROM bronze_trips b
WHERE NOT EXISTS (SELECT 1 FROM deduped d WHERE {same})
UNION ALL
SELECT {_BRONZE_VALUES}, CAST(pickup_datetime AS DATE) AS pickup_day,
       CASE WHEN EXISTS (SELECT 1 FROM bronze_trips b WHERE {same}) THEN 'updated' ELSE 'inserted' END AS change
FROM deduped d"""


MERGED_TRIPS_SQL = _merged("b.{k} IS NOT DISTINCT FROM d.{k}")

MERGED_TRIPS_NULL_UNSAFE_SQL = _merged("b.{k} = d.{k}")

PARTITION_STATS_SQL = f"""
SELECT pickup_day, count(*) AS rows, count(DISTINCT ({KEY})) AS distinct_keys, {money_sum('total_amount')} AS revenue
FROM ({MERGED_TRIPS_SQL}) GROUP BY 1"""

_VERSION_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in f"ingestion_timestamp, {_VALUE_COLS}, pickup_day".split(", "))

REPAIRED_TRIPS_SQL = f"""
SELECT * EXCLUDE (place) FROM (
  SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY {_VERSION_ORDER}) AS place FROM bronze_trips)
WHERE place = 1"""

_CHANGED = ", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM d.{c} THEN '{c}' END" for c in _VALUE_COLS.split(", "))

TRIP_CORRECTIONS_SQL = TRIP_BASE + f"""
, pairs AS (
  SELECT {", ".join("d." + k for k in KEY.split(", "))},
         list_filter([{_CHANGED}], lambda c: c IS NOT NULL) AS changed,
         b.total_amount AS old_total, d.total_amount AS new_total, b.ingestion_timestamp AS loaded_before
  FROM deduped d JOIN ({REPAIRED_TRIPS_SQL}) b ON {_SAME_KEY})
SELECT * FROM pairs WHERE len(changed) > 0"""
