"""Declared schemas and readers: stored tables, raw NDJSON files, generated records."""
