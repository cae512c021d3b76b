"""Structured Streaming jobs over tables read as file streams (ingest, scoring, monitoring)."""
