"""Row hashes and checksums for detecting changes to rows or groups of rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(column_names: Iterable[str]) -> Column:
    """Hash the given columns, regardless of their order. Names may contain any characters."""
    columns = [
        F.col("`" + name.replace("`", "``") + "`") for name in sorted(column_names)
    ]
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to an adjacent
    # null column.
    return F.xxhash64(*columns, *map(F.isnull, columns))


def table_checksum(hash_col: Column) -> Column:
    """Aggregate: sum the row hashes. Duplicates affect the result, but row order does not."""
    return F.coalesce(F.sum(hash_col.cast("decimal(28, 0)")), F.lit(0))
