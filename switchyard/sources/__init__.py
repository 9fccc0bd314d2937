"""Input schemas, table readers and batch ingest."""
