"""Readers and writers: declared-schema table scans, image versions, models."""
