"""Incremental and streaming jobs: append-only state tables, late splits, watermarks, file ingest."""
