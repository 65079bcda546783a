"""Structured Streaming ingest and running reports over landing files."""
