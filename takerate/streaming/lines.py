"""Streams that write settlement lines to tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.cells import day_fault
from takerate.operators.enrichment import attach_mapping
from takerate.operators.keyed import first_per_key
from takerate.operators.lines import dated_lines, get_report_period, type_lines
from takerate.operators.period import REPORT_DAYS
from takerate.sinks.layers import LayeredTable
from takerate.sinks.partitions import BatchLog, PartitionedTable, build_partition_filter
from takerate.sinks.snapshots import SnapshotTable
from takerate.sources.tables import SCHEMAS
from takerate.streaming.live_table import LiveTable, cached, filter_state_by_batch_keys


class PreparedLines(LiveTable):
    """Write typed lines enriched with product key, rate and commission amount, partitioned by day.

    Lines with a malformed date are written to ``quarantine`` with their raw values.
    """

    SCHEMA = (
        "row_id bigint, map_row_id bigint, barcode string, qr string, supplier_oper_name string,"
        " rr_dt date, spp double, rate double, contribution double, batch_id bigint"
    )

    def __init__(
        self, spark: SparkSession, target: str, barcode_map: DataFrame
    ) -> None:
        super().__init__(target)
        self.barcode_map = barcode_map
        self.quarantine = BatchLog(spark, f"{target}/quarantine", SCHEMAS["operations"])
        self._lines = PartitionedTable(
            spark, f"{target}/lines", self.SCHEMA, ["rr_dt", "batch_id"]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        enriched = attach_mapping(dated_lines(batch), self.barcode_map)
        self._lines.replace(enriched.withColumn("batch_id", F.lit(batch_id)))
        self.quarantine.write(
            batch_id, batch.filter(day_fault(F.col("rr_dt")) == "malformed_date")
        )

    def read(self) -> DataFrame:
        return self._lines.read().drop("batch_id")


class DeduplicatedLines(LiveTable):
    """Deduplicate lines redelivered by overlapping loads. Input must arrive in ``row_id`` order.

    A line is a duplicate if an earlier line has the same ``rrd_id``, day, retail and pay; a
    correction changes one of these and is kept. Duplicates can arrive arbitrarily late, so the
    output table doubles as the state: a state store would need a second copy of the full history.
    The output is sorted by day, so a batch can skip the days it does not contain.
    """

    SCHEMA = "row_id bigint, rrd_id string, barcode string, rr_dt date, retail double, pay double"
    IDENTITY = ("rrd_id", "rr_dt", "retail", "pay")

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(target)
        self._passed = LayeredTable(
            spark, f"{target}/lines", self.SCHEMA, ["rr_dt", "rrd_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return type_lines(stream_df).select("row_id", "barcode", *self.IDENTITY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        has_rrd_id = F.col("rrd_id") != ""
        with cached(batch) as lines:
            fallback_key = F.when(~has_rrd_id, F.col("row_id"))
            deduplicated = first_per_key(
                lines.withColumn("alone", fallback_key), *self.IDENTITY, "alone"
            )
            days = {row.rr_dt for row in lines.select("rr_dt").distinct().collect()}
            existing_lines = self._passed.read().filter(
                build_partition_filter("rr_dt", days) & has_rrd_id
            )
            dedup_key = F.struct(*self.IDENTITY).alias("identity")
            existing_keys = filter_state_by_batch_keys(
                lines, existing_lines, "rrd_id"
            ).select(dedup_key)
            new_lines = deduplicated.select("*", dedup_key).join(
                existing_keys, "identity", "left_anti"
            )
            self._passed.append(batch_id, new_lines)

    def read(self) -> DataFrame:
        return self._passed.read()


class LateLines(LiveTable):
    """Capture lines that arrived after their day left the report period, so no report counts them.

    Loads must arrive complete and in ``loaded_at`` order. The state has one row per calendar day
    with the load time of its first line. The anchor day at any time is the latest day seen by then.
    """

    SCHEMA = "row_id bigint, barcode string, rr_dt date, anchor_day date, contribution double"
    STATE_SCHEMA = "rr_dt date, loaded_at timestamp"

    def __init__(
        self, spark: SparkSession, target: str, *, days: int = REPORT_DAYS
    ) -> None:
        super().__init__(target)
        self.days = days
        self._missed = BatchLog(spark, f"{target}/lines", self.SCHEMA)
        self._calendar = SnapshotTable(spark, f"{target}/calendar", self.STATE_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return dated_lines(stream_df, type_names=None).select(
            "row_id", "barcode", "rr_dt", "contribution", "loaded_at", "is_reported"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as lines:
            load_times = self._calendar.read().union(lines.select("rr_dt", "loaded_at"))
            first_seen = load_times.groupBy("rr_dt").agg(
                F.min("loaded_at").alias("loaded_at")
            )
            self._calendar.publish(first_seen, batch_id)

            calendar = self._calendar.read()
            latest_period = get_report_period(calendar, self.days)
            loaded_days = F.filter(
                "calendar", lambda day: day["loaded_at"] <= F.col("loaded_at")
            )
            late_lines = (
                lines.filter(
                    F.col("is_reported") & (F.col("rr_dt") < latest_period.first_day())
                )
                .withColumn(
                    "calendar", calendar.agg(F.collect_list(F.struct("*"))).scalar()
                )
                .withColumn("anchor_day", F.array_max(loaded_days["rr_dt"]))
                .filter(F.datediff("anchor_day", "rr_dt") >= self.days)
            )
            self._missed.write(batch_id, late_lines)

    def read(self) -> DataFrame:
        return self._missed.read().drop("batch_id")
