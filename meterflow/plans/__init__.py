"""End-to-end jobs: monthly enrichment, backfill, text-feed ETL, revenue mart and reports."""
