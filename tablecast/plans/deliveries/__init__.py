"""Jobs that ingest delivered CSV lines and merge them into stored tables."""
