"""The landed-batch ingest as a Structured Streaming query."""
