"""Jobs that ingest and validate landed JSON responses and merge them into tables."""
