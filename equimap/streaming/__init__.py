"""Incremental upkeep of field data as partner upload rows stream in."""
