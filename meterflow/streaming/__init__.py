"""Structured Streaming jobs over the landing zone: each landed file processed once."""
