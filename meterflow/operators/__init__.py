"""DataFrame -> DataFrame operators: enrichment, quality checks, aggregates, deduplication."""
