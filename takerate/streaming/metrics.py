"""Streaming commission metrics. No watermark is used, so arbitrarily late lines are accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.cells import SECONDS_PER_DAY, utc_day
from takerate.functions.commission import OPERATION_TYPES
from takerate.operators.keyed import last_per_key
from takerate.operators.lines import dated_lines, get_report_period
from takerate.operators.mapping import compute_product_totals, weight_by_mapping
from takerate.operators.period import REPORT_DAYS, ReportPeriod
from takerate.operators.totals import (
    TOTALS_INPUT_COLUMNS,
    TOTALS_SCHEMA,
    daily_metric_exprs,
    aggregate_line_totals,
    merge_totals,
    period_metric_exprs,
)
from takerate.session import checkpoint
from takerate.sinks.layers import LayeredTable
from takerate.sinks.partitions import BatchLog, JournaledTable
from takerate.streaming.live_table import (
    LiveTable,
    latest_per_barcode,
    filter_state_by_batch_keys,
)


class DailyMetrics(LiveTable):
    """Maintain the daily rate, discount and total for each product.

    Without a watermark a state store would grow unbounded, so the totals are kept only in the
    output table. Each batch is aggregated and merged into the affected days.
    """

    SCHEMA = f"qr string, rr_dt date, {TOTALS_SCHEMA}"

    def __init__(
        self, spark: SparkSession, target: str, barcode_map: DataFrame
    ) -> None:
        super().__init__(target)
        self.barcode_map = barcode_map
        self._totals = JournaledTable(spark, f"{target}/totals", self.SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return dated_lines(stream_df, OPERATION_TYPES.trades).select(
            "barcode", "rr_dt", *TOTALS_INPUT_COLUMNS
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        totals = compute_product_totals(batch, self.barcode_map, "rr_dt")
        self._totals.merge(batch_id, totals, lambda df: merge_totals(df, "qr", "rr_dt"))

    def read(self) -> DataFrame:
        return self._totals.read().select(
            "qr", "rr_dt", "n_lines", *daily_metric_exprs()
        )


class PeriodSummary(LiveTable):
    """Maintain the per-barcode summary for the period ending on the latest day seen so far.

    The state holds that period's totals by barcode and day, in a ring buffer with one partition per
    day. Each batch overwrites the affected partitions and clears expired ones. It publishes
    summaries for its own barcodes, or for all barcodes if it advances the period.
    """

    STATE_SCHEMA = f"barcode string, rr_dt date, {TOTALS_SCHEMA}, slot int"
    SUMMARY_SCHEMA = (
        "barcode string, anchor_day date, commission_sum double, rk_avg double, spp_avg double,"
        " kvv double, batch_id bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        barcode_map: DataFrame,
        *,
        days: int = REPORT_DAYS,
    ) -> None:
        super().__init__(target)
        self.barcode_map = barcode_map
        self.days = days
        self.state = JournaledTable(
            spark, f"{target}/state", self.STATE_SCHEMA, by="slot"
        )
        self._summary = LayeredTable(
            spark,
            f"{target}/summary",
            self.SUMMARY_SCHEMA,
            ["barcode"],
            _get_latest_summaries,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Lines of unreported operation types get a null barcode but still advance the anchor day.
        barcode = F.when(F.col("is_reported"), F.col("barcode"))
        lines = dated_lines(stream_df, type_names=None)
        return lines.select(barcode.alias("barcode"), "rr_dt", *TOTALS_INPUT_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._summary.has(batch_id):
            return
        batch_totals = checkpoint(aggregate_line_totals(batch, "barcode", "rr_dt"))
        published_anchors = self._summary.read().select(
            F.col("anchor_day").alias("rr_dt")
        )
        previous_period = get_report_period(published_anchors, self.days)
        anchors = filter(
            None, [previous_period.last, get_report_period(batch_totals).last]
        )
        period = ReportPeriod(max(anchors, default=None), self.days)
        if not self.state.has(batch_id):
            self._update_state(batch_totals, period, batch_id)

        totals = self.state.read()
        changed = (
            filter_state_by_batch_keys(batch_totals, totals, "barcode")
            if period == previous_period
            else totals
        )
        summary = weight_by_mapping(
            merge_totals(changed, "barcode"), self.barcode_map
        ).select(
            "barcode", period.last_day().alias("anchor_day"), *period_metric_exprs()
        )
        self._summary.append(batch_id, summary.withColumn("batch_id", F.lit(batch_id)))

    def read(self) -> DataFrame:
        return (
            _get_latest_summaries(self._summary.read())
            .filter(F.isnotnull("barcode"))
            .drop("batch_id")
        )

    def _update_state(
        self, batch_totals: DataFrame, period: ReportPeriod, batch_id: int
    ) -> None:
        in_period = period.contains(F.col("rr_dt"))
        batch_totals = batch_totals.filter(in_period).withColumn(
            "slot", F.pmod(F.unix_date("rr_dt"), self.days)
        )
        expired_slots = self.state.partitions_of(self.state.read().filter(~in_period))
        existing_totals = self.state.read(
            expired_slots | self.state.partitions_of(batch_totals)
        ).filter(in_period)
        totals = merge_totals(
            existing_totals.unionByName(batch_totals), "barcode", "rr_dt", "slot"
        )
        self.state.commit(batch_id, totals, expired_slots)


def _get_latest_summaries(summaries: DataFrame) -> DataFrame:
    """Return each barcode's latest summary for the most recent anchor day."""
    latest_anchor = summaries.agg(F.max("anchor_day")).scalar()
    return latest_per_barcode(summaries.filter(F.col("anchor_day") == latest_anchor))


class WeeklyCategoryCommission(LiveTable):
    """Aggregate commission per category over seven-day windows that slide by one day.

    The state (categories times days) is small enough for Spark's built-in streaming aggregation.
    Each batch writes its updated windows to ``changes``.
    """

    SCHEMA = "subject_name string, week_start date, n_lines bigint, commission_sum double, rk_avg double"
    output_mode = "update"

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(target)
        self.changes = BatchLog(spark, f"{target}/changes", self.SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Spark aligns windows to UTC, so convert dates to and from UTC midnight timestamps.
        utc_midnight = F.timestamp_seconds(
            F.unix_date("rr_dt").cast("bigint") * SECONDS_PER_DAY
        )
        lines = dated_lines(stream_df).withColumn("day", utc_midnight)
        weekly_totals = aggregate_line_totals(
            lines, "subject_name", F.window("day", "7 days", "1 day")
        )
        week_start = utc_day(F.col("window.start")).alias("week_start")
        return weekly_totals.select(
            "subject_name", week_start, "n_lines", *period_metric_exprs()
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.changes.write(batch_id, batch)

    def read(self) -> DataFrame:
        latest = last_per_key(
            self.changes.read(), "subject_name", "week_start", order=["batch_id"]
        )
        return latest.drop("batch_id")
