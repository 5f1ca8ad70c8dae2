"""Continuous jobs: envelope ingest into bronze and silver upserts."""
