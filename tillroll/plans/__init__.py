"""Batch jobs: ingestion, transformation, loading, staging, history, marts and daily runs."""
