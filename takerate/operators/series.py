"""Daily time series per key: gap filling, trailing windows and pivots.

Daily inputs have one row per key and day, so a key's row count is bounded by the period length and
its rows can safely be collected into a single map.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerate.operators.period import ReportPeriod, date_literal
from takerate.operators.totals import DAILY_METRICS, daily_metric_exprs, merge_agg_exprs


def collect_values_by_day(values: Sequence[Column | str]) -> Column:
    """Return an aggregate expression, ``by_day``, that maps ``rr_dt`` to a struct of ``values``."""
    entries = F.collect_list(F.struct("rr_dt", F.struct(*values)))
    return F.map_from_entries(entries).alias("by_day")


def aggregate_daily_series(daily_totals: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key, with totals across all days and daily metrics in ``by_day``."""
    return daily_totals.groupBy(*keys).agg(
        *merge_agg_exprs(), collect_values_by_day(daily_metric_exprs())
    )


def explode_days(series_df: DataFrame, key: str, period: ReportPeriod) -> DataFrame:
    """Expand ``by_day`` to one row per key and day in the period, with nulls for missing days."""
    date_spine = series_df.select(key, "by_day", period.each_day().alias("rr_dt"))
    return date_spine.withColumn("cell", F.col("by_day")[F.col("rr_dt")]).select(
        key, "rr_dt", "cell.*"
    )


def build_dense_panel(
    daily_totals: DataFrame, key: str, period: ReportPeriod
) -> DataFrame:
    """Return ``rk``, ``spp`` and ``total`` per key and day in the period, filling gaps with 0."""
    return explode_days(aggregate_daily_series(daily_totals, key), key, period).fillna(
        0.0, DAILY_METRICS
    )


def format_day_column_name(day: date, metric: str) -> str:
    """Return the wide-report column name for a day and metric, such as ``2024-03-31_RK``."""
    return f"{day}_{metric.upper()}"


def pivot_daily_metrics(series_df: DataFrame, period: ReportPeriod) -> DataFrame:
    """Pivot ``by_day`` into three columns per day, in date order, filling missing days with 0.

    Call this last: the output is too wide for whole-stage code generation.
    """
    metric_exprs = [
        f"coalesce(by_day[DATE'{day}'].{metric}, 0D) AS `{format_day_column_name(day, metric)}`"
        for day in period.days
        for metric in DAILY_METRICS
    ]
    return series_df.selectExpr("* EXCEPT (by_day)", *metric_exprs)


def build_metric_matrix(
    daily_totals: DataFrame, key: str, metric: str, period: ReportPeriod
) -> DataFrame:
    """Pivot one daily metric into a key-by-day matrix, with columns from ``d01`` (oldest) onwards."""
    if metric not in DAILY_METRICS:
        raise ValueError(
            f"metric must be one of {', '.join(DAILY_METRICS)}, not {metric!r}"
        )
    day_numbers = list(range(1, period.length + 1))
    day_no = F.datediff("rr_dt", period.first_day()) + 1
    daily_metrics = daily_totals.select(
        key, day_no.alias("day_no"), *daily_metric_exprs()
    )
    matrix = daily_metrics.groupBy(key).pivot("day_no", day_numbers).sum(metric)
    return matrix.toDF(key, *(f"d{n:02}" for n in day_numbers)).fillna(0.0)


def explode_trailing_windows(
    daily_df: DataFrame,
    window_days: int,
    first_end: date | None = None,
    last_end: date | None = None,
) -> DataFrame:
    """Replicate each daily row into every trailing window of ``window_days`` days that contains it.

    Windows are identified by ``window_end``. ``first_end`` and ``last_end`` are optional inclusive
    bounds on that date.
    """
    earliest_end = F.greatest("rr_dt", date_literal(first_end))
    latest_end = F.least(F.date_add("rr_dt", window_days - 1), date_literal(last_end))
    offsets = F.when(
        earliest_end <= latest_end,
        F.sequence(F.lit(0), F.datediff(latest_end, earliest_end)),
    )
    exploded_df = daily_df.withColumn("_step", F.explode(offsets))
    return exploded_df.withColumn("window_end", F.date_add(earliest_end, "_step")).drop(
        "_step"
    )
