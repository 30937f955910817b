"""Venue counts and quality metrics for cities, built on Spark DataFrames.

The package counts venues by region, type and rating, lands the counts as JSON
snapshot documents, flattens those documents into an append-only count history,
and derives each city's latest totals, top-rated share and rank together with
the datasets a dashboard reads.

Layout:

* ``functions``  -- Column expressions (paths, counts, text, time, rounding).
* ``sources``    -- typed table reads, landing-area files, history and ledger stores.
* ``operators``  -- DataFrame -> DataFrame steps (counts, snapshots, metrics, ...).
* ``plans``      -- whole jobs over a folder of tables (ingest, fetch, export, refresh).
* ``streaming``  -- Structured Streaming versions of the ingest and metrics jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
