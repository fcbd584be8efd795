"""Additive totals from which all reported amounts and means are derived.

Lines are first pre-aggregated map-side into sums and counts. These can be weighted, rolled up or
merged with stored totals, and means computed at the end still weight every line equally. Joins and
windows therefore process one row per key and day, regardless of key skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerate.functions.commission import sum_or_zero, total_rate

TOTALS_INPUT_COLUMNS = ("is_logistics", "contribution", "rate", "spp")
TOTALS_COLUMNS = ("n_lines", "commission_sum", "rate_sum", "rate_n", "spp_sum", "spp_n")
TOTALS_SCHEMA = (
    "n_lines bigint, commission_sum double, rate_sum double, rate_n bigint,"
    " spp_sum double, spp_n bigint"
)
DAILY_METRICS = ("rk", "spp", "total")


def line_agg_exprs() -> list[Column]:
    """Return the expressions that aggregate lines into totals.

    Logistics lines count toward the commission amount but are excluded from both means.
    """
    is_trade = ~F.col("is_logistics")
    rate = F.when(is_trade, F.col("rate"))
    spp = F.when(is_trade, F.col("spp"))
    return [
        F.count("*").alias("n_lines"),
        sum_or_zero("contribution").alias("commission_sum"),
        sum_or_zero(rate).alias("rate_sum"),
        F.count(rate).alias("rate_n"),
        sum_or_zero(spp).alias("spp_sum"),
        F.count(spp).alias("spp_n"),
    ]


def merge_agg_exprs() -> list[Column]:
    """Return the aggregate expressions that sum partial totals."""
    return [F.sum(name).alias(name) for name in TOTALS_COLUMNS]


def aggregate_line_totals(lines: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate lines into totals grouped by ``keys``."""
    return lines.groupBy(*keys).agg(*line_agg_exprs())


def merge_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up totals to the coarser grain given by ``keys``."""
    return totals.groupBy(*keys).agg(*merge_agg_exprs())


def mean_rate() -> Column:
    """Return the unweighted mean rate for a totals row, or null if it has no rates."""
    return F.try_divide("rate_sum", "rate_n")


def mean_discount() -> Column:
    """Return the unweighted mean buyer discount for a totals row, or null if it has no discounts."""
    return F.try_divide("spp_sum", "spp_n")


def _zero_filled_means(*aliases: str) -> list[Column]:
    # The total is computed before nulls are filled, so it is 0 if either mean is null.
    rate = mean_rate()
    discount = mean_discount()
    zero = F.lit(0.0)
    means = (rate, discount, total_rate(rate, discount))
    return [
        F.coalesce(mean, zero).alias(alias)
        for mean, alias in zip(means, aliases, strict=True)
    ]


def period_metric_exprs() -> list[Column]:
    """Return expressions for a period's commission, mean rate, mean discount and total rate."""
    return [F.col("commission_sum"), *_zero_filled_means("rk_avg", "spp_avg", "kvv")]


def daily_metric_exprs() -> list[Column]:
    """Return expressions for a day's mean rate, mean discount and total rate."""
    return _zero_filled_means(*DAILY_METRICS)
