"""Structured Streaming jobs.

Each job takes a streaming DataFrame (from a file folder, a message bus or
any other source) and runs ``foreachBatch`` with idempotent writes: every
micro-batch replaces only what it owns (its batch partitions, its epoch
folder, the dates it touched), so a micro-batch replayed after a failure
leaves the same result. Progress lives in the query's checkpoint folder.
"""
