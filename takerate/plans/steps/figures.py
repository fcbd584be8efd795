"""Steps that compute period and daily metrics, exposing the nulls that the reports fill with 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions import commission
from takerate.operators.mapping import compute_product_totals
from takerate.operators.series import explode_days, collect_values_by_day
from takerate.operators.totals import aggregate_line_totals, mean_discount, mean_rate
from takerate.plans.reports import read_period_lines
from takerate.sources.tables import read_table


def _load_product_totals(spark: SparkSession, source: str) -> DataFrame:
    lines, _ = read_period_lines(spark, source)
    return compute_product_totals(lines, read_table(spark, source, "barcode_map"))


def agg_commission_sum(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's commission amount and line count."""
    return _load_product_totals(spark, source).select("qr", "n_lines", "commission_sum")


def agg_conditional_means(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's mean rate and discount.

    A mean is null if the product has only logistics charges or unparseable values.
    """
    mean_exprs = [mean_rate().alias("rk_avg"), mean_discount().alias("spp_avg")]
    return _load_product_totals(spark, source).select("qr", *mean_exprs)


def total_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's mean rate, mean discount and their total (null if either is null)."""
    total = commission.total_rate(F.col("rk_avg"), F.col("spp_avg"))
    return agg_conditional_means(spark, source).withColumn("kvv", total)


def fill_zero(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean rate, mean discount and their total as reported, with nulls filled with 0."""
    return total_rate(spark, source).fillna(0.0)


def agg_daily_means(spark: SparkSession, source: str) -> DataFrame:
    """Return each barcode's mean rate and discount for every day with a sale or a return."""
    lines, _ = read_period_lines(spark, source)
    totals = aggregate_line_totals(
        lines.filter(~F.col("is_logistics")), "barcode", "rr_dt"
    )
    return totals.select(
        "barcode", "rr_dt", mean_rate().alias("rk"), mean_discount().alias("spp")
    )


def join_key_day_grid(spark: SparkSession, source: str) -> DataFrame:
    """Build the report's grid with one row per active barcode and day of the period."""
    lines, period = read_period_lines(spark, source)
    return lines.select("barcode").distinct().withColumn("rr_dt", period.each_day())


def join_daily_onto_grid(spark: SparkSession, source: str) -> DataFrame:
    """Return daily means on the barcode-by-day grid. Null distinguishes no data from a 0 rate."""
    lines, period = read_period_lines(spark, source)
    means_by_day = collect_values_by_day(
        [mean_rate().alias("rk"), mean_discount().alias("spp")]
    )
    daily_series = (
        aggregate_line_totals(lines, "barcode", "rr_dt")
        .groupBy("barcode")
        .agg(means_by_day)
    )
    return explode_days(daily_series, "barcode", period)
