"""Readers for the settlement tables, CSV sheet exports and raw workbook rows."""
