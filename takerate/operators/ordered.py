"""Row numbers, running totals and rolling windows over groups of any size.

A standard window sorts each group in one task, or the whole table if it is unpartitioned. These
operators range-partition the rows into similarly sized partitions (slices), process each one
independently, and exchange only one small summary per group and slice. ``order_by`` must have no
ties within a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takerate.session import checkpoint

SortColumns = Sequence[Column | str]

CHUNK_ROWS = 50_000
# The low bits of ``monotonically_increasing_id`` hold the row index within a partition.
IDS_PER_PARTITION = 2**33


def with_exclusive_cumsum(
    df: DataFrame, order_by: SortColumns, value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` over all preceding rows, excluding the current row."""
    sliced_df = _slice(df, order_by)
    cumsum, _ = _global_exclusive_cumsum(sliced_df, value_col)
    return sliced_df.select(*df.columns, cumsum.alias(output_col))


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortColumns, output_col: str
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    sliced_df = _slice(df, [*keys, *order_by])
    slice_stats = sliced_df.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_size"), F.min("_index").alias("_first_index")
    )
    offset = (
        _window_exclusive_cumsum("_size", keys, "_slice") + 1 - F.col("_first_index")
    )
    offsets_df = slice_stats.select(*keys, "_slice", offset.alias("_shift"))
    joined_df = sliced_df.join(offsets_df, [*keys, "_slice"])
    return joined_df.select(
        *df.columns, (F.col("_index") + F.col("_shift")).alias(output_col)
    )


def with_running_share(
    df: DataFrame, order_by: SortColumns, value_col: str
) -> DataFrame:
    """Add a global rank (``place``) and the preceding rows' share of the total (``share_before``)."""
    sliced_df = _slice(df, order_by)
    cumsum, grand_total = _global_exclusive_cumsum(sliced_df, value_col)
    share = F.try_divide(cumsum, F.lit(grand_total)).alias("share_before")
    return sliced_df.select(*df.columns, _position(sliced_df).alias("place"), share)


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortColumns,
    window_size: int,
    aggregates: Mapping[str, Column],
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add aggregates over the preceding ``window_size`` rows of each row's group.

    The sorted rows are split into fixed-size chunks. The last rows of each chunk are replicated
    into the next one so that window frames are complete at chunk boundaries.
    """
    sliced_df = _slice(df, [*keys, *order_by])
    numbered_df = sliced_df.select(*df.columns, _position(sliced_df).alias("_position"))
    source_chunk = F.expr(f"_position div {chunk_rows}")
    last_chunk = F.expr(f"(_position + {window_size}) div {chunk_rows}")
    replicated_df = numbered_df.withColumn(
        "_chunk", F.explode(F.sequence(source_chunk, last_chunk))
    )
    window = (
        Window.partitionBy("_chunk", *keys)
        .orderBy("_position")
        .rowsBetween(-window_size, -1)
    )
    windowed_df = replicated_df.withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )
    return windowed_df.filter(F.col("_chunk") == source_chunk).drop(
        "_position", "_chunk"
    )


def _slice(df: DataFrame, order_by: SortColumns) -> DataFrame:
    """Range-partition and sort, adding a zero-based partition ID (``_slice``) and row ``_index``."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index = F.monotonically_increasing_id() % IDS_PER_PARTITION
    # Range bounds are sampled, so checkpoint to keep them stable across consumers and retries.
    return checkpoint(
        sorted_df.withColumns({"_slice": F.spark_partition_id(), "_index": index})
    )


def _position(sliced_df: DataFrame) -> Column:
    row_offset, _ = _compute_slice_offsets(sliced_df, F.count("*"))
    return row_offset + F.col("_index") + 1


def _global_exclusive_cumsum(
    sliced_df: DataFrame, value_col: str
) -> tuple[Column, float]:
    slice_offset, grand_total = _compute_slice_offsets(sliced_df, F.sum(value_col))
    return (
        slice_offset + _window_exclusive_cumsum(value_col, ["_slice"], "_index"),
        grand_total,
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, agg_expr: Column
) -> tuple[Column, float]:
    """Return the total of ``agg_expr`` over each row's preceding slices, and the grand total.

    Collects one value per slice to the driver.
    """
    slice_totals = dict(sliced_df.groupBy("_slice").agg(agg_expr).collect())
    ordered_totals = (
        slice_totals.get(n, 0) for n in range(max(slice_totals, default=0) + 1)
    )
    offsets = list(accumulate(ordered_totals, initial=0))
    return F.get(F.lit(offsets), "_slice"), offsets[-1]


def _window_exclusive_cumsum(
    value_col: str, keys: Sequence[str], order_by: str
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))
