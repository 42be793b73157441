"""Sales pipeline jobs: ingestion, processing, the end-to-end run, and backfill."""
