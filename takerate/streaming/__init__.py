"""Structured Streaming tables, updated incrementally from settlement lines and listing edits."""
