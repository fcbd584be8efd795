"""Intermediate report steps exposed as standalone queries, for tracing a metric to its source.

The steps call the same operators as the reports, so they match the reports' intermediate results.
"""
