"""tripyard: a Spark-native ingestion engine for taxi trip data.

Trip data moves through three stages, each a set of DataFrame operators:

* upload: CSV files are read as physical lines, validated, cut into chunks by
  rows or by size, stored as chunk files and announced as JSON messages;
* landing: a Structured Streaming job consumes the messages, fetches each
  chunk, parses it as CSV and writes one Parquet file per chunk;
* bronze: the raw zone is listed and probed, files of drifting types are
  reconciled as text, cleaned by declarative rules, reduced to one row per
  trip key and upserted into a table partitioned by pickup day.

Operators take and return DataFrames (or Columns); pipelines in
``tripyard.plans`` compose them.
"""

TRIP_KEY = ["pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "vendor_id"]
