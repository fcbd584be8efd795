"""Idempotent, restart-safe writers for plain Parquet and CSV directories."""
