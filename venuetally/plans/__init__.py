"""Whole jobs: fetching counts, ingesting snapshots, rebuilding and serving metrics."""
