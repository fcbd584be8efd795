"""Per-key deduplication, mode and top-N operators that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, *keys: str, order: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the first row per key by ``order``, including any null or empty values."""
    return _deduplicate_by_key(df, keys, F.min_by, order)


def last_per_key(
    df: DataFrame, *keys: str, order: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the last row per key by ``order``."""
    return _deduplicate_by_key(df, keys, F.max_by, order)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_func, order: Sequence[str]
) -> DataFrame:
    # Aggregate instead of using a window, so each task shuffles only one candidate row per key.
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*")


def most_frequent(value: Column | str, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by lowest value."""
    value = F.col(value) if isinstance(value, str) else value
    return F.min_by(
        value, F.when(value.isNotNull(), F.struct(-F.col(count_col), value))
    )


def top_n_per_key(
    df: DataFrame, key: str, order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``place``.

    Spark applies limits of up to 1000 in each task before the shuffle, which mitigates skew.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)
