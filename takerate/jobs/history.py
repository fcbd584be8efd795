"""History tables partitioned by day. Each run overwrites only the partitions it covers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.commission import OPERATION_TYPES
from takerate.operators.lines import (
    dated_lines,
    kept_lines,
    get_report_period,
    select_lines,
    with_iso_days,
)
from takerate.operators.mapping import compute_product_totals
from takerate.operators.period import REPORT_DAYS, ReportPeriod, date_literal
from takerate.operators.series import explode_trailing_windows
from takerate.operators.totals import (
    daily_metric_exprs,
    aggregate_line_totals,
    merge_totals,
    period_metric_exprs,
)
from takerate.plans.reports import daily_panel
from takerate.session import checkpoint, make_scratch_path
from takerate.sinks.partitions import PartitionedTable
from takerate.sources.tables import read_table, read_tables

DAILY_RATES_SCHEMA = (
    "barcode string, rr_dt date, rk double, spp double, total double, run_no int"
)
SUMMARIES_SCHEMA = "anchor_day date, qr string, commission_sum double, rk_avg double, spp_avg double, kvv double"


class RateHistory:
    """Rates per barcode for each day with a sale or return, retained beyond the report period."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = PartitionedTable(spark, path, DAILY_RATES_SCHEMA)

    def record(self, operations: DataFrame, run_no: int) -> None:
        """Overwrite the day partitions in the input's report period that have a sale or return."""
        trades = select_lines(
            operations, OPERATION_TYPES.trades, get_report_period(operations)
        )
        rates = aggregate_line_totals(trades, "barcode", "rr_dt").select(
            "barcode", "rr_dt", *daily_metric_exprs()
        )
        self._table.replace(rates.withColumn("run_no", F.lit(run_no)))

    def read(self) -> DataFrame:
        return self._table.read()


def record_daily_rates(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    run_no: int,
    day_format: str | None = None,
) -> DataFrame:
    """Write the current report period to the daily barcode rate history and return the history."""
    history = RateHistory(spark, target)
    history.record(with_iso_days(read_table(spark, source), day_format), run_no)
    return history.read()


def store_daily_panel(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    key: str = "qr",
    anchor: date | None = None,
    day_format: str | None = None,
) -> DataFrame:
    """Overwrite one period's partitions with its gap-filled daily series and return the table."""
    panel = daily_panel(spark, source, key=key, anchor=anchor, day_format=day_format)
    table = PartitionedTable(
        spark, target or make_scratch_path(spark, "daily-panel"), panel.schema
    )
    table.replace(panel)
    return table.read()


def backfill_period_summaries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    first_anchor: date | None = None,
    last_anchor: date | None = None,
    days: int = REPORT_DAYS,
    day_format: str | None = None,
) -> DataFrame:
    """Backfill the product summary for every anchor day in a range and return the stored table.

    The range defaults to the full history. The lines are read once: each product's daily totals
    are summed into the trailing windows that contain them. Anchors outside the range are unchanged.
    """
    operations, barcode_map = read_tables(spark, source, "operations", "barcode_map")
    operations = with_iso_days(operations, day_format)
    target = target or make_scratch_path(spark, "summaries")
    table = PartitionedTable(spark, target, SUMMARIES_SCHEMA, ["anchor_day"])
    last_anchor = last_anchor or get_report_period(operations).last
    if last_anchor is None:
        return table.read()
    if first_anchor is None:
        lines = dated_lines(operations)
    else:
        anchor_range = ReportPeriod(last_anchor, (last_anchor - first_anchor).days + 1)
        lines = kept_lines(operations, anchor_range.extended(days - 1))

    # Repartition by product so the exploded rows are aggregated before they reach a shuffle.
    daily_totals = compute_product_totals(lines, barcode_map, "rr_dt").repartition("qr")
    windows = explode_trailing_windows(daily_totals, days, first_anchor, last_anchor)
    summaries = merge_totals(windows, "qr", "window_end").select(
        F.col("window_end").alias("anchor_day"), "qr", *period_metric_exprs()
    )
    if table.exists():
        summaries = checkpoint(summaries)
        _clear_stale_anchors(table, summaries, first_anchor or date.min, last_anchor)
    table.replace(summaries)
    return table.read()


def _clear_stale_anchors(
    table: PartitionedTable, summaries: DataFrame, first_anchor: date, last_anchor: date
) -> None:
    """Truncate the anchor partitions in the range for which the corrected input has no rows."""
    in_range = F.col("anchor_day").between(
        date_literal(first_anchor), date_literal(last_anchor)
    )
    stored_anchors = table.read().filter(in_range).select("anchor_day").distinct()
    for (anchor,) in stored_anchors.subtract(
        summaries.select("anchor_day").distinct()
    ).collect():
        table.empty(anchor)
