"""Structured Streaming ingest of viewing events and replayable batch merges."""
