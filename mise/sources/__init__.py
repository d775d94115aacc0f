"""Typed reads and appends of tables; topic reads and writes."""
