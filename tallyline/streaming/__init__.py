"""Structured Streaming queries that incrementally update stored tables.

`aggregates` provides running aggregations backed by Spark's state store. Queries that must update earlier output or
split a hot key instead apply the merges from `tallyline.incremental` to each micro-batch. Both kinds accept any stream
of feed rows and write to their table through `sink.store_sink`.
"""
