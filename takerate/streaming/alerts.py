"""Alerting streams. Input lines must arrive in ``row_id`` order across micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.commission import OPERATION_TYPES
from takerate.operators.keyed import first_per_key, top_n_per_key
from takerate.operators.lines import has_valid_rate, select_lines
from takerate.operators.ordered import with_rolling_aggregates
from takerate.sinks.layers import LayeredTable
from takerate.sinks.partitions import BatchLog
from takerate.streaming.live_table import (
    LiveTable,
    cached,
    latest_per_barcode,
    filter_state_by_batch_keys,
)


class UnmappedAlerts(LiveTable):
    """Emit one alert per barcode missing from the barcode map, based on its first line."""

    SCHEMA = "barcode string, row_id bigint, nm_id string, sa_name string, loaded_at timestamp"

    def __init__(
        self, spark: SparkSession, target: str, barcode_map: DataFrame
    ) -> None:
        super().__init__(target)
        self.barcode_map = barcode_map
        self.alerts = BatchLog(spark, f"{target}/alerts", self.SCHEMA)
        self._alerted = LayeredTable(
            spark, f"{target}/alerted", "barcode string", ["barcode"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        lines = select_lines(stream_df, OPERATION_TYPES.reported).filter(
            F.col("barcode") != ""
        )
        return lines.select("barcode", "row_id", "nm_id", "sa_name", "loaded_at")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._alerted.has(batch_id):
            return
        with cached(first_per_key(batch, "barcode")) as first_lines:
            known_barcodes = self.barcode_map.select("barcode").union(
                self._alerted.read()
            )
            alerts = first_lines.join(
                filter_state_by_batch_keys(first_lines, known_barcodes, "barcode"),
                "barcode",
                "left_anti",
            )
            self.alerts.write(batch_id, alerts)
            self._alerted.append(batch_id, alerts)

    def read(self) -> DataFrame:
        return self.alerts.read().drop("batch_id")


class RateAlerts(LiveTable):
    """Alert on sales whose rate is more than ``excess`` points above the barcode's rolling mean.

    The mean covers the previous ``memory`` sales and requires at least ``min_sales``. A per-key
    stateful operator would send all of a hot barcode's rows to one task, so recent rates are stored
    in a state table and each batch is checked with a rolling window that is split across tasks.
    Each batch writes state only for the barcodes it contains.
    """

    SCHEMA = "row_id bigint, barcode string, rate double, baseline double"
    STATE_SCHEMA = "barcode string, rates array<double>, batch_id bigint"

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        *,
        excess: float = 10.0,
        memory: int = 20,
        min_sales: int = 5,
    ) -> None:
        super().__init__(target)
        self.excess = excess
        self.memory = memory
        self.min_sales = min_sales
        self.alerts = BatchLog(spark, f"{target}/alerts", self.SCHEMA)
        self._recent = LayeredTable(
            spark,
            f"{target}/recent",
            self.STATE_SCHEMA,
            ["barcode"],
            latest_per_barcode,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        with_barcode = stream_df.filter(F.col("barcode") != "")
        sales = select_lines(
            with_barcode, OPERATION_TYPES.sales, having=has_valid_rate()
        )
        return sales.select("barcode", "row_id", "rate")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._recent.has(batch_id):
            return
        with cached(batch) as sales:
            state = latest_per_barcode(
                filter_state_by_batch_keys(sales, self._recent.read(), "barcode")
            )
            # Write the state last: until it is committed, a restart reprocesses the batch.
            self.alerts.write(batch_id, self._find_alerts(sales, state))
            new_state = self._remember(sales, state).withColumn(
                "batch_id", F.lit(batch_id)
            )
            self._recent.append(batch_id, new_state)

    def recent_rates(self) -> DataFrame:
        """Return the most recent ``rates`` for each barcode, oldest first."""
        return latest_per_barcode(self._recent.read()).drop("batch_id")

    def read(self) -> DataFrame:
        return self.alerts.read().drop("batch_id")

    def _find_alerts(self, sales: DataFrame, state: DataFrame) -> DataFrame:
        previous_rates = state.select("barcode", F.posexplode("rates"), F.lit(False))
        all_rates = sales.withColumn("is_new", F.lit(True)).union(previous_rates)
        agg_exprs = {"baseline": F.avg("rate"), "n_before": F.count("rate")}
        with_baseline = with_rolling_aggregates(
            all_rates, ["barcode"], ["is_new", "row_id"], self.memory, agg_exprs
        )
        return with_baseline.filter(
            F.col("is_new")
            & (F.col("n_before") >= self.min_sales)
            & (F.round(F.col("rate") - F.col("baseline"), 6) > self.excess)
        )

    def _remember(self, sales: DataFrame, state: DataFrame) -> DataFrame:
        ordered_rates = F.sort_array(F.collect_list(F.struct("row_id", "rate")))["rate"]
        latest_sales = top_n_per_key(sales, "barcode", [F.desc("row_id")], self.memory)
        new_rates = latest_sales.groupBy("barcode").agg(ordered_rates.alias("added"))
        rates = F.concat(F.coalesce("rates", F.array()), "added")
        last_rates = F.reverse(F.slice(F.reverse(rates), 1, self.memory))
        return new_rates.join(state, "barcode", "left").select(
            "barcode", last_rates.alias("rates")
        )
