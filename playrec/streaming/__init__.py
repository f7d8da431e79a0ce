"""Structured Streaming services: click ingestion and stateful click totals."""
