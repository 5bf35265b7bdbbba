"""Structured Streaming helpers: idempotent per-batch sinks, final-state reads, resumable jobs,
and the windowed and keyed running aggregations used on log streams."""
