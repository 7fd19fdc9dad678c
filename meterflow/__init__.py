"""meterflow: Spark-native batch and streaming pipelines for taxi trip records.

The package turns landed trip rows (CSV files or their tabular form) into an
enriched, date-partitioned Parquet table and a daily revenue mart, with data
quality reports, deduplication, catalog publishing and incremental ingest.
Everything is expressed with DataFrame / SQL operators so Catalyst can prune,
push down and pipeline the work.
"""

__version__ = "0.1.0"
