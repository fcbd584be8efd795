"""Exact Jaccard similarity self-join on word shingles, used to cluster near-duplicates."""
