"""Sources and sinks: landing CSV, the raw text feed, partitioned Parquet and the catalog."""
