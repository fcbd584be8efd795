"""Commission reports, from prepared lines to the wide product and barcode tables.

By default, each report covers the 30 days ending on the latest date of any line.
``types`` overrides the operation type names, and ``day_format`` enables parsing of non-ISO dates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.commission import OPERATION_TYPES, OperationTypes
from takerate.functions.photos import photo_link_from_json
from takerate.operators.attributes import describe_barcodes, spelt_totals
from takerate.operators.enrichment import attach_mapping, attach_sheets
from takerate.operators.lines import kept_lines, get_report_period, with_iso_days
from takerate.operators.mapping import compute_product_totals, weight_by_mapping
from takerate.operators.period import REPORT_DAYS, ReportPeriod
from takerate.operators.reports import build_barcode_report, build_product_report
from takerate.operators.series import build_dense_panel, build_metric_matrix
from takerate.operators.totals import (
    aggregate_line_totals,
    merge_totals,
    period_metric_exprs,
)
from takerate.sources.tables import REPORT_REQUIRED_COLUMNS, read_table, read_tables


def read_period_lines(
    spark: SparkSession,
    source: str,
    days: int = REPORT_DAYS,
    anchor: date | None = None,
    types: OperationTypes = OPERATION_TYPES,
    day_format: str | None = None,
) -> tuple[DataFrame, ReportPeriod]:
    """Return the lines filtered by report period and operation type, along with the period."""
    operations = with_iso_days(read_table(spark, source, "operations"), day_format)
    period = get_report_period(operations, days, anchor)
    return kept_lines(operations, period, types), period


def report_by_qr(
    spark: SparkSession,
    source: str,
    *,
    days: int = REPORT_DAYS,
    anchor: date | None = None,
    types: OperationTypes = OPERATION_TYPES,
    day_format: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the product report: attributes, period metrics and three columns per day for each qr.

    Products missing from the catalog are dropped, or cause an error if ``strict`` is set.
    """
    lines, period = read_period_lines(spark, source, days, anchor, types, day_format)
    barcode_map, products = read_tables(spark, source, "barcode_map", "products")
    daily_totals = aggregate_line_totals(lines, "barcode", "rr_dt")
    return build_product_report(
        daily_totals, barcode_map, products, period, strict=strict
    )


def report_by_barcode(
    spark: SparkSession,
    source: str,
    *,
    days: int = REPORT_DAYS,
    anchor: date | None = None,
    types: OperationTypes = OPERATION_TYPES,
    day_format: str | None = None,
) -> DataFrame:
    """Build the barcode report: product, listing, period metrics and three columns per day.

    Unlike the product report, it retains unmatched lines. Attributes missing from the lookup tables
    are left blank.
    """
    lines, period = read_period_lines(spark, source, days, anchor, types, day_format)
    barcode_map, products, cards = read_tables(
        spark, source, "barcode_map", "products", "cards"
    )
    totals = spelt_totals(lines)
    attributes = describe_barcodes(totals, barcode_map, products, cards)
    return build_barcode_report(
        merge_totals(totals, "barcode", "rr_dt"), barcode_map, attributes, period
    )


def prepare_operations(
    spark: SparkSession,
    source: str,
    *,
    days: int = REPORT_DAYS,
    anchor: date | None = None,
    types: OperationTypes = OPERATION_TYPES,
    day_format: str | None = None,
) -> DataFrame:
    """Return the period's parsed lines with rate and signed commission, once per mapping row.

    An unmapped line appears once, with a null ``map_row_id`` and ``qr``. Values are not rounded.
    """
    lines, _ = read_period_lines(spark, source, days, anchor, types, day_format)
    return attach_mapping(lines, read_table(spark, source, "barcode_map")).select(
        "row_id",
        "map_row_id",
        "barcode",
        "qr",
        "supplier_oper_name",
        "rr_dt",
        "retail",
        "pay",
        "spp",
        "rate",
        "contribution",
    )


def period_summary(
    spark: SparkSession,
    source: str,
    *,
    key: str = "nm_id",
    days: int = REPORT_DAYS,
    anchor: date | None = None,
    day_format: str | None = None,
) -> DataFrame:
    """Compute the commission amount, mean rate, mean discount and total rate per key.

    The key is ``qr`` or any string column of the lines, and defaults to the listing ID. For ``qr``
    and ``barcode``, a line counts once per mapping row, as in the wide reports. For any other key,
    it counts once.
    """
    lines, _ = read_period_lines(spark, source, days, anchor, day_format=day_format)
    totals = _aggregate_totals_by_key(lines, source, key)
    if key == "barcode":
        totals = weight_by_mapping(totals, read_table(spark, source, "barcode_map"))
    return totals.select(key, *period_metric_exprs())


def period_summary_by_qr(spark: SparkSession, source: str) -> DataFrame:
    """Summarize period commission per product, without joining the catalog."""
    return period_summary(spark, source, key="qr")


def period_summary_by_barcode(spark: SparkSession, source: str) -> DataFrame:
    """Summarize period commission per barcode, including unmapped barcodes."""
    return period_summary(spark, source, key="barcode")


def daily_panel(
    spark: SparkSession,
    source: str,
    *,
    key: str = "nm_id",
    days: int = REPORT_DAYS,
    anchor: date | None = None,
    day_format: str | None = None,
) -> DataFrame:
    """Return the rate, discount and total for each active key and day, by default per listing.

    A key is active even if it has only logistics charges. Days without a sale or a return are
    filled with 0.
    """
    lines, period = read_period_lines(
        spark, source, days, anchor, day_format=day_format
    )
    return build_dense_panel(
        _aggregate_totals_by_key(lines, source, key, "rr_dt"), key, period
    )


def daily_panel_by_qr(spark: SparkSession, source: str) -> DataFrame:
    """Return the gap-filled daily series for every active product."""
    return daily_panel(spark, source, key="qr")


def daily_panel_by_barcode(spark: SparkSession, source: str) -> DataFrame:
    """Return the gap-filled daily series for every active barcode."""
    return daily_panel(spark, source, key="barcode")


def category_rate_matrix(
    spark: SparkSession, source: str, *, key: str = "subject_name", metric: str = "rk"
) -> DataFrame:
    """Pivot the rate (``rk``), discount (``spp``) or their ``total`` into a key-by-day matrix.

    Columns run from ``d01``, the oldest day, to the anchor date. Missing values are filled with 0.
    """
    lines, period = read_period_lines(spark, source)
    return build_metric_matrix(
        _aggregate_totals_by_key(lines, source, key, "rr_dt"), key, metric, period
    )


def barcode_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each active barcode to one product, listing, category, article and photo."""
    lines, _ = read_period_lines(spark, source)
    return describe_barcodes(
        lines, *read_tables(spark, source, "barcode_map", "products", "cards")
    )


def card_photo_links(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main photo URL from each row of ``cards``, or ``''`` if the value is invalid."""
    cards = read_table(spark, source, "cards").fillna("")
    return cards.select(
        "row_id", "nmid", photo_link_from_json(F.col("photos")).alias("photo_link")
    )


def enrich_operations(spark: SparkSession, source: str) -> DataFrame:
    """Left join all raw lines to the mapping, product and listing tables for ad hoc analysis.

    Duplicate join keys fan out rows. Columns from a table with no match are null.
    """
    operations, barcode_map, products, cards = read_tables(
        spark, source, *REPORT_REQUIRED_COLUMNS
    )
    return attach_sheets(operations.fillna(""), barcode_map, products, cards).select(
        *("row_id", "map_row_id", "product_row_id", "card_row_id"),
        *("barcode", "nm_id", "supplier_oper_name", "rr_dt"),
        *("qr", "cost_price", "product_type", "product", "nmid", "updated_at"),
    )


def _aggregate_totals_by_key(
    lines: DataFrame, source: str, key: str, *extra_keys: str
) -> DataFrame:
    if key == "qr":
        return compute_product_totals(
            lines, read_table(lines.sparkSession, source, "barcode_map"), *extra_keys
        )
    return aggregate_line_totals(lines, key, *extra_keys)
