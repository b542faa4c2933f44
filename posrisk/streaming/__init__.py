"""Incremental jobs: streaming ingestion, feature maintenance and batch upserts."""
