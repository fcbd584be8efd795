"""Estimate the marketplace's tariff from settlement lines: levels, change points and day effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takerate.functions.commission import OPERATION_TYPES
from takerate.operators.keyed import first_per_key
from takerate.operators.lines import (
    has_valid_rate,
    select_priced_sales,
    get_report_period,
    select_lines,
)
from takerate.operators.medians import compute_exact_medians
from takerate.session import checkpoint
from takerate.sources.tables import read_table


def discount_pass_through(
    spark: SparkSession, source: str, *, min_lines: int = 10
) -> DataFrame:
    """Fit a least-squares regression of commission rate on buyer discount per category.

    Runs in a single pass. A slope of -1 means that the marketplace funds the entire discount out of
    its commission.
    """
    n_lines = F.count("*")
    slope = F.regr_slope("rate", "spp")
    residual_sum_squares = F.regr_syy("rate", "spp") - slope * F.regr_sxy("rate", "spp")
    return (
        select_priced_sales(read_table(spark, source, "operations"))
        .groupBy("subject_name")
        .agg(
            n_lines.alias("n_lines"),
            slope.alias("slope"),
            F.regr_intercept("rate", "spp").alias("intercept"),
            F.sqrt(F.greatest(residual_sum_squares, F.lit(0.0)) / n_lines).alias(
                "rmse"
            ),
            (F.min("spp") < F.max("spp")).alias("spp_varies"),
        )
        .filter((F.col("n_lines") >= min_lines) & F.col("spp_varies"))
        .drop("spp_varies")
    )


def tariff_change_days(
    spark: SparkSession, source: str, *, min_days: int = 7
) -> DataFrame:
    """Detect a single change point in each category's daily mean total rate.

    Selects the split into two constant levels that maximizes variance reduction. Each segment needs
    at least ``min_days`` days with sales.
    """
    daily_levels = (
        select_priced_sales(read_table(spark, source, "operations"))
        .groupBy("subject_name", F.col("rr_dt").alias("change_day"))
        .agg(F.avg("total").alias("level"))
    )
    category_window = Window.partitionBy("subject_name")
    before_window = category_window.orderBy("change_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    after_window = category_window.orderBy(F.desc("change_day")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    n_before = F.col("n_before")
    n_after = F.col("n_after")
    delta = F.col("level_after") - F.col("level_before")
    candidate_splits = (
        daily_levels.withColumns(
            {
                "n_before": F.count("*").over(before_window),
                "level_before": F.avg("level").over(before_window),
                "n_after": F.count("*").over(after_window),
                "level_after": F.avg("level").over(after_window),
            }
        )
        .filter((n_before >= min_days) & (n_after >= min_days))
        .withColumn(
            "misfit",
            -F.round(n_before * n_after / (n_before + n_after) * delta * delta, 6),
        )
    )
    best_splits = first_per_key(
        candidate_splits, "subject_name", order=("misfit", "change_day")
    )
    return best_splits.select(
        "subject_name", "change_day", "level_before", "level_after"
    )


def listing_day_effects(
    spark: SparkSession, source: str, *, sweeps: int = 5
) -> DataFrame:
    """Decompose daily listing rates into per-listing levels and shared day effects.

    Uses Tukey's median polish, which is robust to outliers. Each listing's daily rates are stored
    in one array, so its median needs no shuffle. Each day spans all listings and needs a
    distributed median. Only the day effects, one value per day of the period, are collected to the
    driver between sweeps.
    """
    if sweeps < 1:
        raise ValueError(f"median polish needs at least one sweep, not {sweeps}")
    operations = read_table(spark, source, "operations")
    period = get_report_period(operations)
    day_index = F.datediff("rr_dt", period.first_day()).alias("day_no")
    listing_series = checkpoint(
        select_lines(
            operations, OPERATION_TYPES.trades, period, having=has_valid_rate()
        )
        .filter(F.col("nm_id") != "")
        .groupBy("nm_id", "rr_dt")
        .agg(F.avg("rate").alias("rk"))
        .groupBy("nm_id")
        .agg(F.collect_list(F.struct("rr_dt", day_index, "rk")).alias("days"))
    )
    day_effects = F.array_repeat(F.lit(0.0), period.length)
    for _ in range(sweeps):
        daily_rates = _with_listing_levels(listing_series, day_effects)
        residuals = daily_rates.withColumn(
            "residual", F.col("rk") - F.col("listing_level")
        )
        medians = compute_exact_medians(
            residuals, ["day_no"], "residual", few_groups=True
        )
        median_by_day = dict(medians.select("day_no", "median").collect())
        day_effects = F.lit([median_by_day.get(i, 0.0) for i in range(period.length)])
    return daily_rates.select(
        "nm_id",
        "rr_dt",
        "rk",
        "listing_level",
        F.get(day_effects, "day_no").alias("day_effect"),
    )


def _with_listing_levels(listing_series: DataFrame, day_effects: Column) -> DataFrame:
    adjusted_rates = F.transform(
        "days", lambda day: day["rk"] - F.get(day_effects, day["day_no"])
    )
    median = F.expr("(rates[(size(rates) - 1) div 2] + rates[size(rates) div 2]) / 2")
    return (
        listing_series.withColumn("rates", F.sort_array(adjusted_rates))
        .withColumn("listing_level", median)
        .select("nm_id", "listing_level", F.inline("days"))
    )
