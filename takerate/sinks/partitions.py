"""Parquet tables that are updated incrementally by partition.

All are standard partitioned directories readable with ``spark.read.parquet``. Concurrent writers
are not supported.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Sequence, Set

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from takerate import files
from takerate.session import INTERMEDIATE_WRITE_OPTIONS, checkpoint, setting
from takerate.sources.tables import empty_table

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def build_partition_filter(column: str, values: Set) -> Column:
    """Build a null-aware ``IN`` predicate for a few values that allows partition pruning."""
    # Pass values as strings so legacy calendars do not shift dates with a mistyped year like 0224.
    is_in_values = F.col(column).isin(sorted(map(str, values - {None})))
    return is_in_values | F.isnull(column) if None in values else is_in_values


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


class PartitionedTable:
    """A Parquet table partitioned on the ``by`` columns, by date by default."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        by: Sequence[str] = ("rr_dt",),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.by = tuple(by)

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame before the first write."""
        return _read_or_empty(self.spark, self.path, self.schema)

    def append(self, df: DataFrame) -> None:
        # With the default attempt ID of 0, a job would also commit files left by a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbits(30) + 1
        }
        self._writer(df).mode("append").options(**attempt_options).parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.path)

    def empty(self, partition_value: object) -> None:
        """Truncate one partition, which the dynamic overwrite in ``replace`` cannot do."""
        empty_df = empty_table(self.spark, self.schema).drop(*self.by)
        empty_df.write.mode("overwrite").parquet(
            f"{self.path}/{self.by[0]}={partition_value}"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        rebalanced = df.select(*self.schema.names).hint("rebalance", *self.by)
        return rebalanced.write.partitionBy(*self.by)


class PrepartitionedTable(PartitionedTable):
    """A table that skips the shuffle for large writes from files already clustered by partition."""

    def replace(self, df: DataFrame) -> None:
        # Each write task sorts its rows by partition. One row group per task avoids spilling.
        row_group_bytes = INTERMEDIATE_WRITE_OPTIONS["parquet.block.size"]
        with setting(self.spark, "spark.sql.files.maxPartitionBytes", row_group_bytes):
            super().replace(df)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.select(*self.schema.names)
            .write.options(**INTERMEDIATE_WRITE_OPTIONS)
            .partitionBy(*self.by)
        )


class JournaledTable:
    """A partitioned table that merges each batch exactly once, keyed by batch ID.

    Partition overwrites are not atomic, so new contents are first staged in a write-ahead journal.
    If a run fails while copying them into the table, the next run replays the journal instead of
    merging the batch into a partially updated table.

    Set ``arranged`` to skip the shuffle when batches are already clustered, with few table
    partitions per task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        by: str = "rr_dt",
        *,
        arranged: bool = False,
    ) -> None:
        self.spark = spark
        self.by = by
        self._table = (PrepartitionedTable if arranged else PartitionedTable)(
            spark, path, schema, [by]
        )
        self._journal_options = INTERMEDIATE_WRITE_OPTIONS if arranged else {}
        self._staged = f"{path}/_journal/staged"
        self._applied = f"{path}/_journal/applied"

    def read(self, partitions: Set | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given partitions."""
        df = self._table.read()
        return (
            df
            if partitions is None
            else df.filter(build_partition_filter(self.by, partitions))
        )

    def applied_batches(self) -> list[str]:
        """Return the IDs of all applied batches, after recovering any interrupted batch."""
        self._finish_interrupted()
        return files.list_markers(self.spark, self._applied, "_batch_")

    def has(self, batch_id: str | int) -> bool:
        """Return whether a batch has been applied, after recovering any interrupted batch."""
        self._finish_interrupted()
        return self._is_installed(batch_id)

    def merge(
        self,
        batch_id: str | int,
        incoming: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge a batch, unless its ID has already been applied.

        ``merge_fn`` receives the union of the incoming rows and the existing rows in the affected
        partitions, and returns the new contents of those partitions.
        """
        if self.has(batch_id):
            return
        if self._table.exists():
            incoming = checkpoint(incoming)
            incoming = incoming.unionByName(self.read(self.partitions_of(incoming)))
        self.commit(batch_id, merge_fn(incoming))

    def commit(
        self, batch_id: str | int, df: DataFrame, vacated: Set = frozenset()
    ) -> None:
        """Apply a new batch by overwriting the partitions present in ``df``.

        Call ``has`` first. ``vacated`` lists the partitions that rows were removed from; any with
        no rows in ``df`` are truncated.
        """
        df.write.mode("overwrite").options(**self._journal_options).parquet(
            self._staged
        )
        if vacated:
            for value in vacated - self.partitions_of(self._staged_rows()):
                partition_name = NULL_PARTITION if value is None else value
                files.touch(self.spark, f"{self._staged}/_emptied_{partition_name}")
        files.touch(self.spark, f"{self._staged}/_batch_{batch_id}")
        self._install(batch_id)

    def partitions_of(self, df: DataFrame) -> set:
        """Collect the distinct partition values in ``df``."""
        return {value for (value,) in df.select(self.by).distinct().collect()}

    def _finish_interrupted(self) -> None:
        for batch_id in files.list_markers(self.spark, self._staged, "_batch_"):
            if not self._is_installed(batch_id):
                self._install(batch_id)

    def _is_installed(self, batch_id: str | int) -> bool:
        return files.exists(self.spark, f"{self._applied}/_batch_{batch_id}")

    def _install(self, batch_id: str | int) -> None:
        self._table.replace(self._staged_rows())
        for partition_name in files.list_markers(self.spark, self._staged, "_emptied_"):
            self._table.empty(partition_name)
        files.touch(self.spark, f"{self._applied}/_batch_{batch_id}")

    def _staged_rows(self) -> DataFrame:
        return self.spark.read.schema(self._table.schema).parquet(self._staged)


class BatchLog:
    """An append-only table with one partition per batch. Rewriting a batch overwrites its rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, by: str = "batch_id"
    ) -> None:
        self.spark = spark
        self.path = path
        self.by = by
        self.schema = StructType.fromDDL(f"{schema}, {by} bigint")

    def has(self, batch_id: int) -> bool:
        """Return whether a batch was fully written."""
        return files.exists(self.spark, f"{self._folder(batch_id)}/_done")

    def read(self) -> DataFrame:
        """Read all rows, including the batch ID column."""
        return _read_or_empty(self.spark, self.path, self.schema)

    def write(
        self, batch_id: int, df: DataFrame, compression: str | None = None
    ) -> None:
        writer = df.select(*self.schema.names[:-1]).write.mode("overwrite")
        writer.parquet(self._folder(batch_id), compression=compression)
        files.touch(self.spark, f"{self._folder(batch_id)}/_done")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{self.by}={batch_id}"
