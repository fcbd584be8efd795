"""Nightly job: load the four sheets, publish both reports and log the counts at each stage.

Layout under the target::

    sheets/NAME/     snapshot of the run's input, parsed once
    reports/KEY/     the reports by qr and by barcode
    export/          the same reports as labelled CSV, if requested
    run_log/         the stage counts of every run
"""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.operators.lines import get_report_period, with_iso_days
from takerate.operators.period import REPORT_DAYS
from takerate.operators.reports import ReportBuilder
from takerate.operators.stages import STAGE_SCHEMA, compute_stage_counts
from takerate.sinks.exports import ReportExport
from takerate.sinks.partitions import BatchLog
from takerate.sinks.snapshots import SnapshotTable
from takerate.sources.tables import REPORT_REQUIRED_COLUMNS, validate_table, read_table

log = logging.getLogger(__name__)


def get_published_report(spark: SparkSession, target: str, key: str) -> SnapshotTable:
    """Return the table that holds the report by ``qr`` or by ``barcode``."""
    return SnapshotTable(spark, f"{target}/reports/{key}")


def get_published_export(spark: SparkSession, target: str) -> ReportExport:
    """Return the labelled CSV export of the latest run that requested one."""
    return ReportExport(spark, f"{target}/export")


def run_nightly(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    run_no: int | None = None,
    days: int = REPORT_DAYS,
    day_format: str | None = None,
    strict: bool = False,
    export: bool = False,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Publish both reports for the same period and return the run's log.

    A restarted run resumes from its input snapshot and performs only the unfinished steps; readers
    see the previous reports until then. To pick up corrected input, pass a higher ``run_no``. The
    default, today's UTC date as ``YYYYMMDD00``, leaves room for such reruns.

    With ``export``, the published reports are also written as labelled CSV. Set ``line_breaks`` to
    state whether the operations export has multiline cells and skip the scan that detects them.
    """
    if run_no is None:
        run_no = int(datetime.now(UTC).strftime("%Y%m%d00"))
    run_log = BatchLog(spark, f"{target}/run_log", STAGE_SCHEMA, by="run_no")
    if not run_log.has(run_no):
        sheets = _snapshot_sheets(spark, source, target, run_no, line_breaks)
        sheets["operations"] = with_iso_days(sheets["operations"], day_format)
        period = get_report_period(sheets["operations"], days)
        builder = ReportBuilder(**sheets, period=period, strict=strict)
        stage_counts, published_reports = {}, {}
        for key, report in builder.by_key.items():
            table = get_published_report(spark, target, key)
            table.publish(report, run_no)
            log.info(
                "run %d: the report by %s up to %s is published",
                run_no,
                key,
                period.last,
            )
            published_reports[key] = table.read().orderBy(key)
            stage_counts[key] = compute_stage_counts(
                key, sheets, builder.daily_totals, table.read()
            )
        if export:
            get_published_export(spark, target).publish(
                published_reports, version=run_no
            )
        run_log.write(
            run_no, stage_counts["qr"].union(stage_counts["barcode"]).coalesce(1)
        )
    return run_log.read().filter(F.col("run_no") == run_no)


def _snapshot_sheets(
    spark: SparkSession, source: str, target: str, run_no: int, line_breaks: bool | None
) -> dict[str, DataFrame]:
    snapshots = {
        name: SnapshotTable(spark, f"{target}/sheets/{name}")
        for name in REPORT_REQUIRED_COLUMNS
    }
    latest_run = max(table.version() for table in snapshots.values())
    if latest_run > run_no:
        raise ValueError(
            f"run {run_no} cannot go on: run {latest_run} has started since"
        )
    pending = [name for name, table in snapshots.items() if not table.has(run_no)]
    for name in pending:
        validate_table(spark, source, name, REPORT_REQUIRED_COLUMNS[name])
    for name in pending:
        has_line_breaks = line_breaks if name == "operations" else None
        snapshots[name].publish(
            read_table(spark, source, name, line_breaks=has_line_breaks), run_no
        )
    return {name: table.read() for name, table in snapshots.items()}
