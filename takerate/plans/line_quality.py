"""Data quality checks that show which settlement lines the reports exclude, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takerate.functions.cells import (
    day_fault,
    normalize_text,
    parse_day,
    parse_number,
    utc_day,
)
from takerate.functions.commission import OPERATION_TYPES, sum_or_zero
from takerate.operators.keyed import most_frequent
from takerate.operators.lines import (
    RAW_AMOUNT_COLUMNS,
    dated_lines,
    kept_lines,
    is_loaded_earlier,
    get_report_period,
    select_lines,
)
from takerate.operators.mapping import compute_catalog_coverage, weight_by_mapping
from takerate.operators.totals import aggregate_line_totals, mean_rate
from takerate.sources.tables import read_table, read_tables


def line_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate line counts and amounts by the first reason for exclusion from the product report.

    In order of precedence, the ``fate`` values are ``undated``, ``malformed_date``,
    ``before_window``, ``ignored_type``, ``unmapped``, ``unknown_product`` and ``reported``. Their
    counts sum to the total number of lines.
    """
    operations, barcode_map, products = read_tables(
        spark, source, "operations", "barcode_map", "products"
    )
    period = get_report_period(operations)
    lines = select_lines(operations.withColumn("day_cell", F.col("rr_dt")))
    exclusion_reason = (
        F.when(F.isnull("rr_dt"), day_fault(F.col("day_cell")))
        .when(~period.contains(F.col("rr_dt")), "before_window")
        .when(~F.col("is_reported"), "ignored_type")
    )
    # Pre-aggregate before the join, keeping the barcode only for lines that need the mapping lookup.
    partial_totals = (
        lines.withColumn("fate", exclusion_reason)
        .groupBy("fate", F.when(F.isnull("fate"), F.col("barcode")).alias("barcode"))
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("retail").alias("retail"),
            F.sum("pay").alias("pay"),
        )
    )
    mapping_status = (
        F.when(F.isnull("n_known"), "unmapped")
        .when(F.col("n_known") == 0, "unknown_product")
        .otherwise("reported")
    )
    return (
        partial_totals.join(
            compute_catalog_coverage(barcode_map, products), "barcode", "left"
        )
        .groupBy(F.coalesce("fate", mapping_status).alias("fate"))
        .agg(
            F.sum("n_lines").alias("n_lines"),
            sum_or_zero("retail").alias("retail_sum"),
            sum_or_zero("pay").alias("pay_sum"),
        )
    )


def cell_quality_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count blank and unparseable values per load day and parsed column.

    Parsing silently converts invalid values to null, so use this profile to detect export format
    changes. Values containing only spaces count as unparseable. ``top_unreadable`` is the most
    frequent unparseable value, with ties broken by the lowest value.
    """
    parsers = {
        "rr_dt": parse_day,
        **dict.fromkeys(RAW_AMOUNT_COLUMNS.values(), parse_number),
    }
    unparsed_values = [
        F.when(parse(F.col(name)).isNull(), F.col(name)).alias(name)
        for name, parse in parsers.items()
    ]
    # Valid values all become null, so lines aggregate into a few groups before the unpivot.
    value_counts = (
        read_table(spark, source, "operations")
        .fillna("")
        .groupBy(utc_day(F.col("loaded_at")).alias("load_day"), *unparsed_values)
        .count()
        .unpivot(["load_day", "count"], list(parsers), "column_name", "cell")
        .groupBy("load_day", "column_name", "cell")
        .agg(F.sum("count").alias("n"))
    )
    raw_value = F.col("cell")
    return value_counts.groupBy("load_day", "column_name").agg(
        F.sum("n").alias("n_cells"),
        sum_or_zero("n", raw_value == "").alias("n_blank"),
        sum_or_zero("n", raw_value != "").alias("n_unreadable"),
        most_frequent(F.when(raw_value != "", raw_value), "n").alias("top_unreadable"),
    )


def reconcile_reports(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile daily commission totals between the settlement lines and the two reports.

    ``barcode_total`` differs from ``line_total`` by the fan-out from barcodes with multiple mapping
    rows. It is the sum of the product report's amount (``qr_total``) and the amounts excluded for
    unmapped barcodes (``unmapped_total``) and products missing from the catalog (``unknown_total``).
    """
    operations, barcode_map, products = read_tables(
        spark, source, "operations", "barcode_map", "products"
    )
    totals = aggregate_line_totals(kept_lines(operations), "barcode", "rr_dt")
    amount = F.col("commission_sum")
    n_known = F.col("n_known")
    n_unknown = F.col("n_unknown")
    return (
        totals.join(compute_catalog_coverage(barcode_map, products), "barcode", "left")
        .groupBy("rr_dt")
        .agg(
            sum_or_zero(amount).alias("line_total"),
            sum_or_zero(amount * F.coalesce(n_known + n_unknown, F.lit(1))).alias(
                "barcode_total"
            ),
            sum_or_zero(amount, n_known.isNull()).alias("unmapped_total"),
            sum_or_zero(amount * n_unknown).alias("unknown_total"),
            sum_or_zero(amount * n_known).alias("qr_total"),
        )
    )


def ignored_charges(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the period's penalties, fees and misspelled types that commission reports exclude.

    ``resembles`` is the reported operation type that matches after trimming and ignoring case.
    """
    operations = read_table(spark, source, "operations")
    type_name = F.col("supplier_oper_name")
    lines = select_lines(operations, period=get_report_period(operations))
    type_matches = [
        F.when(normalize_text(type_name) == name.lower(), name)
        for name in OPERATION_TYPES.reported
    ]
    return (
        lines.filter(~F.col("is_reported"))
        .groupBy(type_name)
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct(F.nullif("barcode", F.lit(""))).alias("n_barcodes"),
            sum_or_zero("pay").alias("pay_sum"),
        )
        .withColumn("resembles", F.coalesce(*type_matches))
    )


def late_arrival_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return line counts and the cumulative share arrived, by operation type and arrival delay.

    Use this to determine when a day's data is complete. The delay is the number of days from the
    line's date to its UTC load date and may be negative.
    """
    lines = dated_lines(read_table(spark, source, "operations"))
    delay = F.datediff(utc_day(F.col("loaded_at")), "rr_dt").alias("delay_days")
    delay_counts = lines.groupBy("supplier_oper_name", delay).agg(
        F.count("*").alias("n_lines")
    )
    type_window = Window.partitionBy("supplier_oper_name")
    running_count = F.sum("n_lines").over(type_window.orderBy("delay_days"))
    return delay_counts.withColumn(
        "arrived_share", running_count / F.sum("n_lines").over(type_window)
    )


def restated_period_summary(
    spark: SparkSession, source: str, *, hours_ago: int = 168
) -> DataFrame:
    """Compare barcode metrics before and after late-arriving lines.

    The cutoff is ``hours_ago`` hours before the latest load, and the period is the report period as
    of that cutoff. Only barcodes with a late line in the period are returned. Lines count once per
    mapping row, as in the barcode report.
    """
    operations, barcode_map = read_tables(spark, source, "operations", "barcode_map")
    loaded_by_cutoff = is_loaded_earlier(operations, hours_ago)
    lines = kept_lines(
        operations, get_report_period(operations.filter(loaded_by_cutoff))
    )
    totals = aggregate_line_totals(lines, "barcode", loaded_by_cutoff.alias("is_early"))
    is_early = F.col("is_early")

    def zero_if_null(rate: Column) -> Column:
        return F.coalesce(rate, F.lit(0.0))

    return (
        weight_by_mapping(totals, barcode_map)
        .groupBy("barcode")
        .agg(
            sum_or_zero("n_lines", ~is_early).alias("n_late"),
            sum_or_zero("commission_sum", is_early).alias("commission_before"),
            sum_or_zero("commission_sum").alias("commission_after"),
            zero_if_null(F.max(F.when(is_early, mean_rate()))).alias("rk_before"),
            zero_if_null(F.try_divide(F.sum("rate_sum"), F.sum("rate_n"))).alias(
                "rk_after"
            ),
        )
        .filter(F.col("n_late") > 0)
    )
