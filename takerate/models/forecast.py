"""Forecast each category's daily commission a week ahead.

The forecast is the category's weekly level, exponentially smoothed over the last four weeks, times
the weekday's share of weekly volume. The shares are pooled across categories, because most have
too little data to estimate their own weekly seasonality.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.operators.lines import kept_lines, get_report_period
from takerate.operators.period import DAYS_PER_WEEK, ReportPeriod
from takerate.operators.totals import aggregate_line_totals
from takerate.session import checkpoint
from takerate.sources.tables import read_table

# Exponential decay weights, most recent week first: the weight halves with each week of age.
WEEK_WEIGHTS = (8 / 15, 4 / 15, 2 / 15, 1 / 15)
HISTORY_DAYS = DAYS_PER_WEEK * len(WEEK_WEIGHTS)


def compute_weekly_forecast(
    daily_totals: DataFrame, history: ReportPeriod
) -> DataFrame:
    """Compute ``forecast`` for the seven days after ``history``, for each category active in it."""
    history_df = daily_totals.filter(history.contains(F.col("rr_dt")))
    amount = F.col("commission_sum")
    weekday_volumes = dict(
        history_df.groupBy(F.weekday("rr_dt")).agg(F.sum(F.abs(amount))).collect()
    )
    total_volume = sum(weekday_volumes.values()) or 1.0
    weekday_shares = F.lit(
        [
            weekday_volumes.get(weekday, 0.0) / total_volume
            for weekday in range(DAYS_PER_WEEK)
        ]
    )

    weeks_ago = F.floor(F.datediff(history.last_day(), "rr_dt") / DAYS_PER_WEEK).cast(
        "int"
    )
    weight = F.get(F.lit(list(WEEK_WEIGHTS)), weeks_ago)
    levels = history_df.groupBy("subject_name").agg(
        F.sum(weight * amount).alias("level")
    )
    horizon = ReportPeriod(
        history.last and history.last + timedelta(DAYS_PER_WEEK), DAYS_PER_WEEK
    )
    forecast = F.col("level") * F.get(weekday_shares, F.weekday("rr_dt"))
    return levels.withColumn("rr_dt", horizon.each_day()).select(
        "subject_name", "rr_dt", forecast.alias("forecast")
    )


def forecast_next_week(spark: SparkSession, source: str) -> DataFrame:
    """Forecast each category's commission for the seven days after the latest line date."""
    operations = read_table(spark, source, "operations")
    history = get_report_period(operations, HISTORY_DAYS)
    return compute_weekly_forecast(
        _aggregate_daily_commission(operations, history), history
    )


def forecast_weekly_commission(spark: SparkSession, source: str) -> DataFrame:
    """Backtest the latest week: compare ``actual`` commission with a prior-weeks ``forecast``."""
    operations = read_table(spark, source, "operations")
    latest_period = get_report_period(operations, HISTORY_DAYS)
    daily_totals = _aggregate_daily_commission(
        operations, latest_period.extended(DAYS_PER_WEEK)
    )
    actual = F.coalesce("commission_sum", F.lit(0.0)).alias("actual")
    join_keys = ["subject_name", "rr_dt"]
    backtest = compute_weekly_forecast(
        daily_totals, latest_period.earlier(DAYS_PER_WEEK)
    ).join(daily_totals, join_keys, "left")
    return backtest.select(*join_keys, actual, "forecast")


def _aggregate_daily_commission(
    operations: DataFrame, period: ReportPeriod
) -> DataFrame:
    totals = aggregate_line_totals(
        kept_lines(operations, period), "subject_name", "rr_dt"
    )
    return checkpoint(totals.select("subject_name", "rr_dt", "commission_sum"))
