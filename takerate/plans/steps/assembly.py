"""Steps that assemble metrics and attributes into wide, sorted and labelled report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.operators.layout import (
    BARCODE_REPORT_LABELS,
    CATALOG_LABELS,
    get_layout_columns,
    with_labels,
    with_sheet_constants,
)
from takerate.operators.lines import get_report_period
from takerate.operators.mapping import deduplicate_sheet, compute_product_totals
from takerate.operators.period import ReportPeriod
from takerate.operators.reports import ReportBuilder
from takerate.operators.series import (
    aggregate_daily_series,
    build_metric_matrix,
    pivot_daily_metrics,
)
from takerate.operators.stages import compute_stage_counts
from takerate.operators.totals import (
    DAILY_METRICS,
    aggregate_line_totals,
    period_metric_exprs,
)
from takerate.plans import reports
from takerate.sources.tables import REPORT_REQUIRED_COLUMNS, read_table


def _load_daily_product_totals(
    spark: SparkSession, source: str
) -> tuple[DataFrame, ReportPeriod]:
    lines, period = reports.read_period_lines(spark, source)
    return (
        compute_product_totals(
            lines, read_table(spark, source, "barcode_map"), "rr_dt"
        ),
        period,
    )


def day_metric_label(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot the product report's daily metrics, labelling each value with its report column."""
    unpivoted = reports.daily_panel_by_qr(spark, source).unpivot(
        ["qr", "rr_dt"], list(DAILY_METRICS), "metric", "value"
    )
    label = F.concat_ws("_", F.col("rr_dt").cast("string"), F.upper("metric"))
    return unpivoted.select("qr", label.alias("label"), "value")


def pivot_metric(
    spark: SparkSession, source: str, *, metric: str = "total"
) -> DataFrame:
    """Pivot one daily metric of the product report into a product-by-day matrix."""
    daily_totals, period = _load_daily_product_totals(spark, source)
    return build_metric_matrix(daily_totals, "qr", metric, period)


def pivot_interleaved(spark: SparkSession, source: str) -> DataFrame:
    """Return the product report's daily columns, interleaving rate, discount and total by day."""
    daily_totals, period = _load_daily_product_totals(spark, source)
    return pivot_daily_metrics(
        aggregate_daily_series(daily_totals, "qr").select("qr", "by_day"), period
    )


def sort_day_columns(spark: SparkSession, source: str) -> DataFrame:
    """Return the barcode report's daily columns, oldest first, regardless of input order."""
    lines, period = reports.read_period_lines(spark, source)
    daily_series = aggregate_daily_series(
        aggregate_line_totals(lines, "barcode", "rr_dt"), "barcode"
    )
    return pivot_daily_metrics(daily_series.select("barcode", "by_day"), period)


def join_report_blocks(spark: SparkSession, source: str) -> DataFrame:
    """Join the name, period metrics and daily metrics of every active product.

    Unlike the report, this includes products missing from the catalog, with a null name.
    """
    daily_totals, period = _load_daily_product_totals(spark, source)
    product_names = deduplicate_sheet(
        read_table(spark, source, "products"), "qr", "product"
    )
    joined = aggregate_daily_series(daily_totals, "qr").join(
        product_names, "qr", "left"
    )
    return pivot_daily_metrics(
        joined.select("qr", "product", *period_metric_exprs(), "by_day"), period
    )


def sort_rows_by_key(spark: SparkSession, source: str) -> DataFrame:
    """Return the product summary in report order. Keys sort lexicographically (Q10 before Q2)."""
    return reports.period_summary_by_qr(spark, source).orderBy("qr")


def project_constants(spark: SparkSession, source: str) -> DataFrame:
    """Select the barcode report's attribute columns, with each image formula after its link."""
    attributes = with_sheet_constants(reports.barcode_attributes(spark, source))
    return attributes.select(*get_layout_columns(attributes, BARCODE_REPORT_LABELS))


def project_rename_existing(spark: SparkSession, source: str) -> DataFrame:
    """Rename catalog columns to the report headers, skipping any that the catalog lacks."""
    products = read_table(spark, source, "products").fillna("")
    return with_labels(
        products.select(*get_layout_columns(products, CATALOG_LABELS)), CATALOG_LABELS
    )


def project_report_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the barcode report with its columns renamed to the spreadsheet headers."""
    return with_labels(reports.report_by_barcode(spark, source), BARCODE_REPORT_LABELS)


def agg_stage_counts(spark: SparkSession, source: str, *, key: str = "qr") -> DataFrame:
    """Compute the row and column counts a run would log for one report, without publishing it."""
    tables = {name: read_table(spark, source, name) for name in REPORT_REQUIRED_COLUMNS}
    builder = ReportBuilder(**tables, period=get_report_period(tables["operations"]))
    return compute_stage_counts(key, tables, builder.daily_totals, builder.by_key[key])
