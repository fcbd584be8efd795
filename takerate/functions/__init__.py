"""Column expressions: cell parsing, commission arithmetic and photo links."""
