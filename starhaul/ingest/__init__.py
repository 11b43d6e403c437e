"""Ingestion of raw CSV into the typed staging table, and profiling of extracts before loading."""
