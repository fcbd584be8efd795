"""Base class and shared helpers for streaming tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from takerate.operators.joins import skew_join
from takerate.operators.keyed import last_per_key


class LiveTable(ABC):
    """Base class for a table stored under ``target`` and updated by a streaming query.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID. Every
    ``apply`` implementation is idempotent, so rows are neither lost nor duplicated.
    """

    arrival_table = "operations"
    output_mode = "append"

    def __init__(self, target: str) -> None:
        self.target = target

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming part of the plan. It should prune columns unused by ``apply``."""
        return stream_df

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of prepared rows and write the result."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the latest batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.target}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.apply)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch within the block so that it is not re-read and re-parsed on each use."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def filter_state_by_batch_keys(
    batch: DataFrame, state: DataFrame, key: str
) -> DataFrame:
    """Filter state to the keys in the batch. For a small batch, other rows are never shuffled."""
    return skew_join(state, batch.select(key).distinct(), [key], "left_semi")


def latest_per_barcode(state: DataFrame) -> DataFrame:
    """Return the row with the highest ``batch_id`` for each barcode."""
    return last_per_key(state, "barcode", order=["batch_id"])
