"""Schemas, readers and writers for input tables, CSV, raw session results and shared storage."""
