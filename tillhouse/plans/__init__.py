"""Batch jobs for feed ingestion, warehouse loads and merges, audits and reports."""
