"""Shuffle wide text rows once, as compressed Parquet blocks, and reuse the shuffle output.

In a row-based shuffle, a settlement line takes several times as much space as it does in Parquet.
Rows sent from one task to the same target partition (slice) are therefore batched and compressed
by column.

Functions that run on executors are nested so they are pickled by value: executors need pyarrow,
but not this package.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 64 << 20
MIN_SLICE_BYTES = 2 << 20
CELL_OVERHEAD_BYTES = 6


def estimate_text_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate expression estimating the in-memory size of the text columns, in bytes."""
    row_bytes = F.octet_length(F.concat_ws("", *columns)) + CELL_OVERHEAD_BYTES * len(
        columns
    )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def estimate_slice_count(spark: SparkSession, n_bytes: int) -> int:
    """Return enough slices for each to fit in a task, using every core unless slices get too small."""
    parallelism = min(spark.sparkContext.defaultParallelism, n_bytes // MIN_SLICE_BYTES)
    return max(1, parallelism, math.ceil(n_bytes / SLICE_BYTES))


class SlicedFrame:
    """Rows shuffled into ``n_slices`` partitions by their zero-based ``slice`` column."""

    def __init__(self, rows: DataFrame, n_slices: int) -> None:
        def serialize_by_slice(
            batches: list[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches).sort_by("slice")
            offset = 0
            string_columns = [
                field.name for field in table.schema if pa.types.is_string(field.type)
            ]
            for slice_stats in table["slice"].value_counts().to_pylist():
                sink = pa.BufferOutputStream()
                pq.write_table(
                    table.slice(offset, slice_stats["counts"]).drop_columns("slice"),
                    sink,
                    compression="zstd",
                    use_dictionary=string_columns,
                    write_statistics=False,
                    store_schema=False,
                )
                offset += slice_stats["counts"]
                slice_id = pa.array([slice_stats["values"]], pa.int32())
                yield pa.record_batch(
                    {"slice": slice_id, "rows": [sink.getvalue().to_pybytes()]}
                )

        def serialize_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffered_batches, n_bytes = [], 0
            for batch in batches:
                buffered_batches.append(batch)
                n_bytes += batch.nbytes
                if n_bytes >= SLICE_BYTES:
                    yield from serialize_by_slice(buffered_batches)
                    buffered_batches, n_bytes = [], 0
            if buffered_batches:
                yield from serialize_by_slice(buffered_batches)

        input_df = rows.withColumn("slice", F.col("slice").cast("int"))
        serialized_df = input_df.mapInArrow(
            serialize_partition, "slice int, rows binary"
        )
        shuffled_df = serialized_df.repartitionById(n_slices, "slice")
        # Each DataFrame query reruns the shuffle, whereas queries on one RDD reuse its shuffle files.
        self._bundles = shuffled_df.rdd.toDF(shuffled_df.schema)

    def map(
        self, func: Callable[[Iterator[pa.Table]], Iterable[pa.Table]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each non-empty slice's Arrow tables, with one output partition per slice."""

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffers = (
                value.as_buffer() for batch in batches for value in batch["rows"]
            )
            tables = (
                pq.ParquetFile(buffer).read(use_threads=False) for buffer in buffers
            )
            if (first_table := next(tables, None)) is not None:
                for table in func(chain([first_table], tables)):
                    yield from table.to_batches(max_chunksize=10_000)

        return self._bundles.mapInArrow(process_partition, schema)
