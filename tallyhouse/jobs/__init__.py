"""Batch jobs that modify the warehouse: ingestion, builds, refreshes and backfills."""
