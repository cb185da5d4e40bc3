"""Structured Streaming ingest: append-only file sinks, merging micro-batches, fault detection."""
