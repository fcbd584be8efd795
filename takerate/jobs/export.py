"""Export reports and sheets for downstream tools.

If no target is given, a job writes to a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from takerate.operators.lines import get_report_period, with_iso_days
from takerate.operators.period import REPORT_DAYS
from takerate.operators.reports import ReportBuilder
from takerate.plans.reports import report_by_qr
from takerate.session import make_scratch_path
from takerate.sinks.csv_sheets import write_sheet
from takerate.sinks.exports import ReportExport
from takerate.sinks.tables import write_table
from takerate.sources.csv_sheets import read_sheet, with_row_id
from takerate.sources.tables import REPORT_REQUIRED_COLUMNS, read_table

log = logging.getLogger(__name__)


def export_labelled_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    days: int = REPORT_DAYS,
    anchor: date | None = None,
    day_format: str | None = None,
    strict: bool = False,
    header: bool = True,
) -> DataFrame:
    """Write ``report_by_qr.csv`` and ``report_by_barcode.csv`` with spreadsheet column labels.

    The two files replace the previous export atomically; ``ReportExport.path`` gives their current
    location. If ``strict``, the export fails when a reported qr is missing from the catalog.

    Returns the column labels of both reports, read back from the header if there is one.
    Sheets that import the rows without a header can use them to keep their own header in sync.
    """
    export = ReportExport(spark, target or make_scratch_path(spark, "export"))
    sheets = {name: read_table(spark, source, name) for name in REPORT_REQUIRED_COLUMNS}
    sheets["operations"] = with_iso_days(sheets["operations"], day_format)
    period = get_report_period(sheets["operations"], days, anchor)
    export.publish(
        ReportBuilder(**sheets, period=period, strict=strict).by_key, header=header
    )
    log.info("the reports are in %s and %s", export.path("qr"), export.path("barcode"))
    return export.labels()


def store_product_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    day_format: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the product report as Parquet, sorted by key, and return the stored table."""
    report = report_by_qr(spark, source, day_format=day_format, strict=strict)
    return write_table(
        report, target or make_scratch_path(spark, "report"), "report_by_qr"
    ).orderBy("qr")


def cards_csv_round_trip(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the listings sheet as ``cards.csv``, then read it back and return it."""
    target = target or make_scratch_path(spark, "cards-export")
    path = write_sheet(read_table(spark, source, "cards"), target, "cards")
    return with_row_id(read_sheet(spark, path))
