"""Steps that parse and filter raw spreadsheet data into the typed lines used by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions import cells
from takerate.functions.commission import OPERATION_TYPES
from takerate.functions.photos import photo_link_from_json, photo_link_from_list
from takerate.operators.lines import (
    RAW_AMOUNT_COLUMNS,
    get_latest_day,
    get_report_period,
    select_lines,
    type_lines,
)
from takerate.operators.period import REPORT_DAYS
from takerate.sources.tables import (
    LINE_COLUMNS,
    read_table,
    read_tables,
    require_columns,
)

_OUTPUT_COLUMNS = (
    "row_id",
    "barcode",
    "supplier_oper_name",
    "rr_dt",
    "retail",
    "pay",
    "spp",
)


def scan_named_table(
    spark: SparkSession, source: str, *, name: str = "operations"
) -> DataFrame:
    """Read a source table, by default the settlement lines, filling null strings with ``''``."""
    return read_table(spark, source, name).fillna("")


def project_columns(spark: SparkSession, source: str) -> DataFrame:
    """Select the line columns used by the reports, raising an error if any is missing."""
    operations = read_table(spark, source, "operations")
    require_columns(operations, "operations", LINE_COLUMNS)
    return operations.select("row_id", *LINE_COLUMNS).fillna("")


def parse_decimal_comma(spark: SparkSession, source: str) -> DataFrame:
    """Parse the three amount columns as numbers. Unparseable values become null."""
    return type_lines(read_table(spark, source, "operations")).select(
        "row_id", *RAW_AMOUNT_COLUMNS
    )


def parse_day(spark: SparkSession, source: str) -> DataFrame:
    """Return each line's raw date string with the parsed date or the reason parsing failed."""
    raw_date = F.col("rr_dt")
    return (
        read_table(spark, source, "operations")
        .fillna("")
        .select(
            "row_id",
            raw_date.alias("day_cell"),
            cells.parse_day(raw_date).alias("rr_dt"),
            cells.day_fault(raw_date).alias("fault"),
        )
    )


def agg_anchor_date(spark: SparkSession, source: str) -> DataFrame:
    """Return the anchor (report end) date: the latest date across lines of all operation types."""
    return get_latest_day(read_table(spark, source, "operations"))


def window_bounds(
    spark: SparkSession, source: str, *, days: int = REPORT_DAYS
) -> DataFrame:
    """Return the period's anchor date, first day and exclusive lower bound."""
    return agg_anchor_date(spark, source).withColumns(
        {
            "first_day": F.date_sub("anchor_day", days - 1),
            "threshold_day": F.date_sub("anchor_day", days),
        }
    )


def date_spine(
    spark: SparkSession, source: str, *, days: int = REPORT_DAYS
) -> DataFrame:
    """Generate one row per day of the period, including days without lines."""
    bounds = window_bounds(spark, source, days=days)
    return bounds.select(
        F.explode(F.sequence("first_day", "anchor_day")).alias("rr_dt")
    )


def filter_trailing_window(
    spark: SparkSession, source: str, *, days: int = REPORT_DAYS
) -> DataFrame:
    """Filter lines to the report period, regardless of operation type."""
    operations = read_table(spark, source, "operations")
    return select_lines(operations, period=get_report_period(operations, days)).select(
        *_OUTPUT_COLUMNS
    )


def filter_operation_types(spark: SparkSession, source: str) -> DataFrame:
    """Filter lines to sales, returns and logistics charges, even if the date is missing.

    Operation type names must match exactly.
    """
    return select_lines(
        read_table(spark, source, "operations"), OPERATION_TYPES.reported
    ).select(*_OUTPUT_COLUMNS)


def filter_exclude_logistics(spark: SparkSession, source: str) -> DataFrame:
    """Filter lines to the period's sales and returns, which are used for the reported means."""
    operations = read_table(spark, source, "operations")
    return select_lines(
        operations, OPERATION_TYPES.trades, get_report_period(operations)
    ).select(*_OUTPUT_COLUMNS)


def real_commission_pct(spark: SparkSession, source: str) -> DataFrame:
    """Return each line's commission rate and the amounts it is derived from."""
    lines = select_lines(read_table(spark, source, "operations"))
    return lines.select("row_id", "retail", "pay", "rate")


def signed_contribution(spark: SparkSession, source: str) -> DataFrame:
    """Return each line's signed contribution to the commission amount; 0 for unreported types."""
    lines = select_lines(read_table(spark, source, "operations"))
    return lines.select("row_id", "supplier_oper_name", "retail", "pay", "contribution")


def extract_photo_link(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main photo URL from each card (JSON string) and card feed update (array)."""
    cards, card_feed = read_tables(spark, source, "cards", "card_feed")

    def select_links(df: DataFrame, origin: str, extract_link) -> DataFrame:
        link = extract_link(F.col("photos")).alias("photo_link")
        return df.select(F.lit(origin).alias("origin"), "row_id", "nmid", link).fillna(
            ""
        )

    card_links = select_links(cards, "cards", photo_link_from_json)
    return card_links.union(select_links(card_feed, "card_feed", photo_link_from_list))
