"""Streaming ingestion of listing edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.operators.edits import EDIT_SCHEMA, edit_fault, newest_edits, usable_edits
from takerate.sinks.layers import LayeredTable
from takerate.sinks.partitions import BatchLog
from takerate.sources.tables import SCHEMAS
from takerate.streaming.live_table import LiveTable


class LatestCards(LiveTable):
    """Maintain the latest text and main photo of each listing, tolerating out-of-order edits.

    Each batch writes only its own latest edits; superseded edits are dropped during compaction.
    Edits with no listing ID or timestamp are written to ``quarantine``.
    """

    QUARANTINE_SCHEMA = f"{SCHEMAS['card_feed']}, reason string"
    arrival_table = "card_feed"

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(target)
        self.quarantine = BatchLog(
            spark, f"{target}/quarantine", self.QUARANTINE_SCHEMA
        )
        self._edits = LayeredTable(
            spark, f"{target}/cards", EDIT_SCHEMA, ["nmid"], newest_edits
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._edits.append(batch_id, newest_edits(usable_edits(batch)))
        rejected = batch.withColumn("reason", edit_fault()).filter(
            F.isnotnull("reason")
        )
        self.quarantine.write(batch_id, rejected)

    def read(self) -> DataFrame:
        return newest_edits(self._edits.read())
