"""Commission and sales trends over time.

Window functions here run over one row per key and day, so each window partition is bounded by the
number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takerate.functions.cells import utc_day
from takerate.functions.commission import OPERATION_TYPES, retained_percent, total_rate
from takerate.operators.edits import usable_edits
from takerate.operators.lines import (
    dated_lines,
    has_valid_rate,
    get_report_period,
    select_lines,
)
from takerate.operators.mapping import compute_product_totals
from takerate.operators.period import DAYS_PER_WEEK
from takerate.operators.series import explode_days, collect_values_by_day
from takerate.operators.totals import (
    TOTALS_COLUMNS,
    aggregate_line_totals,
    mean_discount,
    mean_rate,
)
from takerate.sources.tables import read_table, read_tables


def _select_comparison_periods(
    operations: DataFrame, type_names: Sequence[str], having: Column | None = None
) -> DataFrame:
    """Select lines in the report period (``is_now``) and the previous period of equal length."""
    period = get_report_period(operations)
    lines = select_lines(
        operations, type_names, period.extended(period.length), having=having
    )
    return lines.withColumn("is_now", F.col("rr_dt") >= period.first_day())


def _when_current_period(value: Column) -> Column:
    return F.when(F.col("is_now"), value)


def _when_previous_period(value: Column) -> Column:
    return F.when(~F.col("is_now"), value)


def period_over_period(spark: SparkSession, source: str) -> DataFrame:
    """Compare each product's commission and rate between the current and previous periods.

    New and lost products are included. Metrics are null rather than 0 for a period in which the
    product has no lines.
    """
    operations, barcode_map = read_tables(spark, source, "operations", "barcode_map")
    totals = compute_product_totals(
        _select_comparison_periods(operations, OPERATION_TYPES.reported),
        barcode_map,
        "is_now",
    )
    commission = F.col("commission_sum")
    rate = F.coalesce(mean_rate(), F.lit(0.0))
    status = (
        F.when(F.every("is_now"), "new")
        .when(F.some("is_now"), "both")
        .otherwise("lost")
    )
    return totals.groupBy("qr").agg(
        status.alias("status"),
        F.max(_when_current_period(commission)).alias("commission_now"),
        F.max(_when_previous_period(commission)).alias("commission_before"),
        F.max(_when_current_period(rate)).alias("rk_now"),
        F.max(_when_previous_period(rate)).alias("rk_before"),
    )


def rate_mix_decomposition(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each category's change in weighted rate into a rate effect and a mix effect.

    Only barcodes sold in both periods are included. ``rate_same_mix`` weights their current rates
    by their previous retail amounts. Its difference from ``rate_before`` is the rate effect, and
    the remainder is the mix effect.
    """
    sales = _select_comparison_periods(
        read_table(spark, source, "operations"), OPERATION_TYPES.sales, has_valid_rate()
    )
    retail_before = F.col("retail_before")
    retail_now = F.col("retail_now")
    barcode_totals = (
        sales.groupBy("subject_name", "barcode")
        .agg(
            F.sum(_when_previous_period(F.col("retail"))).alias("retail_before"),
            F.sum(_when_previous_period(F.col("pay"))).alias("pay_before"),
            F.sum(_when_current_period(F.col("retail"))).alias("retail_now"),
            F.sum(_when_current_period(F.col("pay"))).alias("pay_now"),
        )
        .filter(retail_before.isNotNull() & retail_now.isNotNull())
    )
    pay_at_previous_mix = retail_before * (F.col("pay_now") / retail_now)
    return barcode_totals.groupBy("subject_name").agg(
        F.count("*").alias("n_barcodes"),
        retained_percent(F.sum(retail_before), F.sum("pay_before")).alias(
            "rate_before"
        ),
        retained_percent(F.sum(retail_before), F.sum(pay_at_previous_mix)).alias(
            "rate_same_mix"
        ),
        retained_percent(F.sum(retail_now), F.sum("pay_now")).alias("rate_now"),
    )


def rolling_week_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute each traded product's 7-day rolling mean rate and discount for every report day.

    This smooths sparse daily rates. Means are taken over lines, windows can start before the report
    period, and a window with no values yields null.
    """
    operations, barcode_map = read_tables(spark, source, "operations", "barcode_map")
    period = get_report_period(operations)
    period_with_lookback = period.extended(DAYS_PER_WEEK - 1)
    active_products = (
        compute_product_totals(
            select_lines(operations, OPERATION_TYPES.trades, period_with_lookback),
            barcode_map,
            "rr_dt",
        )
        .groupBy("qr")
        .agg(collect_values_by_day(TOTALS_COLUMNS), F.max("rr_dt").alias("last_day"))
        .filter(period.contains(F.col("last_day")))
    )
    rolling_window = (
        Window.partitionBy("qr").orderBy("rr_dt").rowsBetween(1 - DAYS_PER_WEEK, 0)
    )
    return (
        explode_days(active_products, "qr", period_with_lookback)
        .withColumns(
            {name: F.sum(name).over(rolling_window) for name in TOTALS_COLUMNS}
        )
        .filter(period.contains(F.col("rr_dt")))
        .select(
            "qr",
            "rr_dt",
            F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
            mean_rate().alias("rk_week"),
            mean_discount().alias("spp_week"),
        )
    )


def daily_rate_jumps(
    spark: SparkSession, source: str, *, min_jump: float = 5.0
) -> DataFrame:
    """Find days on which a barcode's total rate changed by at least ``min_jump``.

    The full history is scanned. Days missing the mean rate or mean discount are skipped. Each day
    is compared with the barcode's previous trading day, however long ago that was.
    """
    trades = dated_lines(
        read_table(spark, source, "operations"), OPERATION_TYPES.trades
    )
    barcode_window = Window.partitionBy("barcode").orderBy("rr_dt")
    return (
        aggregate_line_totals(trades, "barcode", "rr_dt")
        .select(
            "barcode", "rr_dt", total_rate(mean_rate(), mean_discount()).alias("total")
        )
        .filter(F.isnotnull("total"))
        .withColumns(
            {
                "previous_day": F.lag("rr_dt").over(barcode_window),
                "previous_total": F.lag("total").over(barcode_window),
            }
        )
        .filter(F.round(F.abs(F.col("total") - F.col("previous_total")), 6) >= min_jump)
    )


def sales_gaps(
    spark: SparkSession, source: str, *, min_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Find gaps of at least ``min_days`` days without sales after a barcode's first sale.

    These gaps, such as stock-outs, explain the zeros in the daily reports. ``is_open`` flags a gap
    that extends to the anchor date (the last day of the report period).
    """
    operations = read_table(spark, source, "operations")
    anchor_date = get_report_period(operations).last_day()
    sales = dated_lines(operations, OPERATION_TYPES.sales).filter(
        F.col("barcode") != ""
    )
    next_sale = F.lead("rr_dt").over(Window.partitionBy("barcode").orderBy("rr_dt"))
    gap_end = F.coalesce(F.date_sub("next_sale", 1), anchor_date)
    return (
        sales.select("barcode", "rr_dt")
        .distinct()
        .withColumn("next_sale", next_sale)
        .select(
            "barcode",
            F.date_add("rr_dt", 1).alias("gap_start"),
            gap_end.alias("gap_end"),
            F.datediff(gap_end, "rr_dt").alias("n_days"),
            F.isnull("next_sale").alias("is_open"),
        )
        .filter(F.col("n_days") >= min_days)
    )


def card_edit_effect(spark: SparkSession, source: str) -> DataFrame:
    """Compare a listing's sales and mean rate in the week before and after each edit date.

    The UTC date of the edit is excluded from both weeks, and a sale may count toward several edits.
    Edits with no sales in either week are included.
    """
    operations, card_feed = read_tables(spark, source, "operations", "card_feed")
    sales = dated_lines(operations, OPERATION_TYPES.sales).select(
        F.col("nm_id").alias("nmid"), F.col("rr_dt").alias("day"), "rate", "is_sale"
    )
    edits = usable_edits(card_feed).select(
        "nmid", utc_day(F.col("updated_at")).alias("day"), F.lit(False).alias("is_sale")
    )
    # Union edits and sales into one daily series per listing, so two window frames replace a
    # range join.
    daily_activity = (
        sales.unionByName(edits, allowMissingColumns=True)
        .groupBy("nmid", "day")
        .agg(
            F.some(~F.col("is_sale")).alias("was_edited"),
            F.count_if("is_sale").alias("n_sales"),
            F.sum("rate").alias("rate_sum"),
            F.count("rate").alias("rate_n"),
        )
        .withColumn("day_no", F.unix_date("day"))
    )
    listing_window = Window.partitionBy("nmid").orderBy("day_no")
    week_windows = {
        "before": listing_window.rangeBetween(-DAYS_PER_WEEK, -1),
        "after": listing_window.rangeBetween(1, DAYS_PER_WEEK),
    }
    count_cols = {
        f"sales_{suffix}": F.coalesce(F.sum("n_sales").over(window), F.lit(0))
        for suffix, window in week_windows.items()
    }
    rate_cols = {
        f"rk_{suffix}": F.try_divide(
            F.sum("rate_sum").over(window), F.sum("rate_n").over(window)
        )
        for suffix, window in week_windows.items()
    }
    return (
        daily_activity.withColumns(count_cols | rate_cols)
        .filter("was_edited")
        .select("nmid", F.col("day").alias("edit_day"), *count_cols, *rate_cols)
    )
