"""Sync stored settlement lines with full-sheet exports.

These exports have no row ids, and users insert, delete and sort rows between exports. Lines are
identified only by their cell values: duplicate counts matter, but row order does not. The job
maintains these datasets under the target path::

    operations.parquet/   raw lines partitioned by day, readable by the reports
    changes/              change log of the copies of each line added or removed per export
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from takerate import files
from takerate.functions.cells import parse_day, parse_number
from takerate.functions.commission import sum_or_zero
from takerate.functions.digests import row_hash, table_checksum
from takerate.operators.lines import with_iso_days
from takerate.operators.slices import (
    SLICE_BYTES,
    SlicedFrame,
    estimate_slice_count,
    estimate_text_bytes,
)
from takerate.sinks.deliveries import ROWS_PER_DELIVERY
from takerate.sinks.partitions import BatchLog, JournaledTable, build_partition_filter
from takerate.sources.tables import LINE_COLUMNS, validate_table, read_table

RAW_LINE_SCHEMA = ", ".join(f"{name} string" for name in LINE_COLUMNS)
STORED_SCHEMA = f"row_id bigint, {RAW_LINE_SCHEMA}, day date"
CHANGES_SCHEMA = f"{RAW_LINE_SCHEMA}, day date, n_copies bigint"
# Lines with the same barcode share most values, so sorting them together improves compression.
FILE_SORT_COLUMNS = ("day", *LINE_COLUMNS)


def sync_sheet_export(
    spark: SparkSession, source: str, target: str, *, day_format: str | None = None
) -> DataFrame:
    """Sync the stored lines with the source, overwriting only the day partitions that changed.

    Returns per-day counts of lines added and removed by this run, plus the count and total pay of
    the lines now stored. The sync is idempotent regardless of row order. An interrupted run is
    completed by the next one; until then, readers see the previous version.
    """
    validate_table(spark, source, "operations", LINE_COLUMNS)
    path = files.claim_output_path(spark, target, "operations.parquet")
    table = JournaledTable(spark, path, STORED_SCHEMA, by="day", arranged=True)
    sync_no = len(table.applied_batches()) + 1
    export_df = with_iso_days(read_table(spark, source), day_format).select(
        (F.col("row_id") + sync_no * ROWS_PER_DELIVERY).alias("row_id"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in LINE_COLUMNS),
        parse_day(F.col("rr_dt")).alias("day"),
    )

    signed_df = export_df.withColumn("sign", F.lit(1)).union(
        table.read().withColumn("sign", F.lit(-1))
    )
    checksum_diff = table_checksum(
        row_hash(LINE_COLUMNS).cast("decimal(19, 0)") * F.col("sign")
    )
    day_stats_df = signed_df.groupBy("day").agg(
        checksum_diff.alias("balance"),
        estimate_text_bytes(LINE_COLUMNS).alias("n_bytes"),
    )
    day_sizes = (
        day_stats_df.filter(F.col("balance") != 0).select("day", "n_bytes").collect()
    )
    changed_days = {row.day for row in day_sizes}
    change_log = get_change_log(spark, target)
    if changed_days or change_log.has(sync_no):
        slices = _partition_by_day(
            signed_df.filter(build_partition_filter("day", changed_days)), day_sizes
        )
        change_log.write(sync_no, _compute_net_changes(slices), compression="zstd")
        table.commit(sync_no, _get_exported_lines(slices), vacated=changed_days)
    return _summarize_changes_by_day(
        table.read(), change_log.read().filter(F.col("sync_no") == sync_no)
    )


def get_change_log(spark: SparkSession, target: str) -> BatchLog:
    """Return the log of lines changed by each export. ``n_copies`` is negative for removals."""
    return BatchLog(spark, f"{target}/changes", CHANGES_SCHEMA, by="sync_no")


def _partition_by_day(signed_df: DataFrame, days: Sequence[Row]) -> SlicedFrame:
    """Partition lines into evenly sized slices using each day's cumulative byte offset.

    Small days share a slice and large days span several. A line's offset within its day comes
    from its row hash, so all duplicates land in the same slice.
    """
    spark = signed_df.sparkSession
    *start_offsets, total_bytes = accumulate((row.n_bytes for row in days), initial=0)
    day_ranges_df = spark.createDataFrame(
        [
            (row.day, start, row.n_bytes)
            for row, start in zip(days, start_offsets, strict=True)
        ],
        "span_day date, start bigint, width bigint",
    )
    n_slices = estimate_slice_count(spark, total_bytes)
    offset = F.col("start") + F.pmod(row_hash(LINE_COLUMNS), F.col("width"))
    slice_id = F.floor(offset / (total_bytes // n_slices + 1)).alias("slice")
    joined_df = signed_df.join(
        F.broadcast(day_ranges_df), F.col("day").eqNullSafe(F.col("span_day"))
    )
    return SlicedFrame(joined_df.select(*signed_df.columns, slice_id), n_slices)


def _compute_net_changes(slices: SlicedFrame) -> DataFrame:
    """Return each distinct line whose count changed, comparing cell values rather than hashes."""
    group_keys = [*LINE_COLUMNS, "day"]

    def sum_signs(tables: list[pa.Table]) -> pa.Table:
        combined = pa.concat_tables(tables, promote_options="permissive")
        sums = combined.group_by(group_keys, use_threads=False).aggregate(
            [("sign", "sum")]
        )
        sums = sums.select([*group_keys, "sign_sum"]).rename_columns(
            [*group_keys, "sign"]
        )
        return sums.filter(pc.not_equal(sums["sign"], 0))

    def aggregate_slice(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
        buffer, buffered_bytes = [], 0
        for table in tables:
            # Only duplicates can make a slice oversized, so partial aggregation frees the memory.
            if buffered_bytes > SLICE_BYTES:
                buffer, buffered_bytes = [sum_signs(buffer)], 0
            buffer.append(table.select([*group_keys, "sign"]))
            buffered_bytes += buffer[-1].nbytes
        yield sum_signs(buffer)

    return slices.map(aggregate_slice, CHANGES_SCHEMA).sortWithinPartitions(
        *FILE_SORT_COLUMNS
    )


def _get_exported_lines(slices: SlicedFrame) -> DataFrame:
    def filter_exported(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for table in tables:
            yield table.filter(pc.greater(table["sign"], 0)).drop_columns("sign")

    return slices.map(filter_exported, STORED_SCHEMA).sortWithinPartitions(
        *FILE_SORT_COLUMNS
    )


def _summarize_changes_by_day(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    lines_df = stored_df.select(
        "day", "row_id", parse_number(F.col("ppvz_for_pay")).alias("pay")
    )
    combined_df = lines_df.unionByName(
        changes_df.select("day", "n_copies"), allowMissingColumns=True
    )
    return combined_df.groupBy(F.col("day").alias("rr_dt")).agg(
        F.sum(F.greatest("n_copies", F.lit(0))).alias("n_added"),
        F.sum(F.greatest(-F.col("n_copies"), F.lit(0))).alias("n_removed"),
        F.count("row_id").alias("n_stored"),
        sum_or_zero("pay").alias("pay_sum"),
    )
