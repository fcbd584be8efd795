"""Load and summarise the workbooks of many accounts at once.

Each job writes its result to the target along with a table of rejected inputs, so one invalid
workbook never blocks the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.cells import parse_formatted_date
from takerate.operators.joins import skew_join
from takerate.operators.lines import RAW_AMOUNT_COLUMNS, dated_lines
from takerate.operators.mapping import join_totals_to_products
from takerate.operators.period import REPORT_DAYS
from takerate.operators.totals import (
    aggregate_line_totals,
    merge_totals,
    period_metric_exprs,
)
from takerate.session import checkpoint, make_scratch_path
from takerate.sinks.tables import write_table
from takerate.sources.tables import LINE_COLUMNS, PRODUCT_ATTRIBUTES, read_table
from takerate.sources.workbooks import WorkbookTabs

SUMMARY_TABS = {
    "operations": (
        "barcode",
        "supplier_oper_name",
        "rr_dt",
        *RAW_AMOUNT_COLUMNS.values(),
    ),
    "match": ("barcode", "qr"),
}


def load_named_sheet(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    tab_name: str = "operations",
    columns: Sequence[str] = LINE_COLUMNS,
) -> DataFrame:
    """Load one tab of every workbook as text into ``loaded``; list invalid tabs in ``refused``."""
    target = target or make_scratch_path(spark, "sheet")
    tabs = WorkbookTabs(read_table(spark, source, "sheet_rows"), tab_name, columns)
    write_table(tabs.refused(), target, "refused")
    return write_table(tabs.table(), target, "loaded")


def load_product_sheets(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    day_format: str = "dd.MM.yyyy",
) -> DataFrame:
    """Combine all product tabs into one ``catalog``, keeping the first row per workbook and qr.

    Only ``qr`` is required; tabs without it are listed in ``refused``.
    """
    target = target or make_scratch_path(spark, "catalog")
    tabs = WorkbookTabs(
        read_table(spark, source, "sheet_rows"), "products", ["qr"], PRODUCT_ATTRIBUTES
    )
    first_row = F.min_by(F.struct(*PRODUCT_ATTRIBUTES), "row_id")
    created_on = parse_formatted_date(F.col("first.create_date"), day_format)
    catalog = (
        tabs.table()
        .groupBy("workbook", "qr")
        .agg(first_row.alias("first"), F.count("*").alias("n_rows"))
        .select("workbook", "qr", "first.*", created_on.alias("created_on"), "n_rows")
    )
    write_table(tabs.refused(), target, "refused")
    return write_table(catalog, target, "catalog")


def summary_per_workbook(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Write each workbook's product summary for its own reporting period to ``summaries``.

    Workbooks missing a required tab or column are listed in ``skipped`` with the reason.
    """
    target = target or make_scratch_path(spark, "workbook-summaries")
    sheet_rows = read_table(spark, source, "sheet_rows")
    tabs = {
        name: WorkbookTabs(sheet_rows, name, columns)
        for name, columns in SUMMARY_TABS.items()
    }
    write_table(_find_skipped_workbooks(sheet_rows, tabs), target, "skipped")

    lines = dated_lines(tabs["operations"].table(), type_names=None)
    # Unreported operation types only affect the anchor day: a null barcode joins to no product.
    barcode = F.when(F.col("is_reported"), F.col("barcode"))
    daily_totals = checkpoint(
        aggregate_line_totals(lines, "workbook", barcode.alias("barcode"), "rr_dt")
    )
    anchors = daily_totals.groupBy("workbook").agg(F.max("rr_dt").alias("anchor_day"))
    period_totals = skew_join(daily_totals, anchors, ["workbook"]).filter(
        F.datediff("anchor_day", "rr_dt") < days
    )
    product_totals = join_totals_to_products(
        period_totals, tabs["match"].table(), scope=["workbook"]
    )
    keys = ["workbook", "qr", "anchor_day"]
    summaries = merge_totals(product_totals, *keys).select(
        *keys, *period_metric_exprs()
    )
    return write_table(summaries, target, "summaries")


def _find_skipped_workbooks(
    sheet_rows: DataFrame, tabs: dict[str, WorkbookTabs]
) -> DataFrame:
    def build_skip_reason(name: str) -> Column:
        missing_message = F.format_string(f"tab {name} lacks %s", name)
        return F.when(F.isnull(name), f"no tab {name}").when(
            F.col(name) != "", missing_message
        )

    workbooks = sheet_rows.select("workbook").distinct()
    for name, workbook_tabs in tabs.items():
        missing = workbook_tabs.found().select(
            "workbook", F.col("missing_columns").alias(name)
        )
        workbooks = workbooks.join(missing, "workbook", "left")
    reasons = workbooks.select(
        "workbook", F.concat_ws("; ", *map(build_skip_reason, tabs)).alias("reason")
    )
    return reasons.filter(F.col("reason") != "")
