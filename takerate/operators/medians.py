"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from takerate.operators.joins import skew_join
from takerate.session import materialize

SKETCH_ACCURACY = 10_000


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    few_groups: bool = False,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return the exact ``median`` and count (``n_values``) of each group's non-null values.

    Spark's built-in ``median`` holds every distinct value of a group in one task's memory. This
    function first uses a quantile sketch to find narrow bounds guaranteed to contain the median.
    Clamping values to those bounds preserves the median and lets them be counted map-side, so at
    most ``6 / accuracy`` of a group is sorted in one task.

    For an even count, the median is the mean of the two middle values. Keys must not be null.
    ``df`` is scanned twice; materialize it first if it is expensive to compute. ``few_groups``
    broadcasts the bounds, so set it only if the number of groups has a fixed upper limit.
    """
    df = df.select(*keys, value_col).filter(F.col(value_col).isNotNull())
    margin = 2 / accuracy
    bounds = df.groupBy(*keys).agg(
        F.percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_bracket"
        )
    )
    bounds = F.broadcast(bounds) if few_groups else materialize(bounds)
    clamped = F.least(F.greatest(value_col, F.col("_bracket")[0]), F.col("_bracket")[1])
    value_counts = (
        skew_join(df, bounds, keys).groupBy(*keys, clamped.alias("_value")).count()
    )

    running_window = Window.partitionBy(*keys).orderBy("_value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = value_counts.withColumns(
        {
            "_through": F.sum("count").over(running_window),
            "n_values": F.sum("count").over(full_window),
        }
    )
    midpoint = F.col("n_values") / 2
    running_count = F.col("_through")
    middle_values = cumulative_df.filter(
        midpoint.between(running_count - F.col("count"), running_count)
    )
    return middle_values.groupBy(*keys, "n_values").agg(F.avg("_value").alias("median"))
