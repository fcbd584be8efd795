"""Ingest raw settlement text into a typed table partitioned by day.

The typed table is ``operations.parquet`` under the target. Reports can read it instead of the raw
table, which avoids parsing and prunes the scan to the partitions of their period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate import files
from takerate.functions.cells import day_fault
from takerate.functions.digests import row_hash
from takerate.operators.lines import type_lines, with_iso_days
from takerate.session import materialize, make_scratch_path
from takerate.sinks.deliveries import check_row_id_conflicts, with_stable_row_ids
from takerate.sinks.partitions import PartitionedTable
from takerate.sources.tables import LINE_COLUMNS, validate_table, read_table

DISPLAY_COLUMNS = (
    "barcode",
    "nm_id",
    "supplier_oper_name",
    "rr_dt",
    "retail",
    "pay",
    "spp",
)


def ingest_operations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    day_format: str | None = None,
    all_new: bool = False,
) -> DataFrame:
    """Store validly dated lines as typed rows and quarantine the rest with raw values and a reason.

    Lines whose ``row_id`` is already stored are skipped, so reruns are idempotent, even after a
    failure. Returns all lines from both tables with their ``status``.

    The job fails before writing if a stored ``row_id`` arrives with different values, or if a
    subsequent CSV export has no ``row_id`` and ``all_new`` is not set.
    """
    validate_table(spark, source, "operations", LINE_COLUMNS)
    target = target or make_scratch_path(spark, "ingest")
    operations = with_stable_row_ids(read_table(spark, source), target, all_new=all_new)
    operations = with_iso_days(operations, day_format)

    def select_valid(lines: DataFrame) -> DataFrame:
        return type_lines(lines).filter(F.isnotnull("rr_dt"))

    def select_invalid(lines: DataFrame) -> DataFrame:
        return lines.withColumn("reason", day_fault(F.col("rr_dt"))).dropna(
            subset="reason"
        )

    operations_table = _table(
        select_valid(operations), target, "operations", by="rr_dt"
    )
    quarantine_table = _table(
        select_invalid(operations), target, "quarantine", by="reason"
    )

    def read_all_lines() -> DataFrame:
        lines = operations_table.read().withColumn("reason", F.lit("stored"))
        return lines.unionByName(type_lines(quarantine_table.read()))

    if operations_table.exists() or quarantine_table.exists():
        operations = _filter_new_rows(operations, read_all_lines())
    operations_table.append(select_valid(operations))
    quarantine_table.append(select_invalid(operations))
    return read_all_lines().select(
        "row_id", F.col("reason").alias("status"), *DISPLAY_COLUMNS
    )


def _table(lines: DataFrame, target: str, name: str, by: str) -> PartitionedTable:
    path = files.claim_output_path(lines.sparkSession, target, f"{name}.parquet")
    return PartitionedTable(lines.sparkSession, path, lines.schema, [by])


def _filter_new_rows(operations: DataFrame, stored_lines: DataFrame) -> DataFrame:
    # Row ids increase with each load, so a range filter lets Parquet skip nearly all stored lines.
    min_id, max_id = operations.agg(F.min("row_id"), F.max("row_id")).first()
    digest = row_hash(DISPLAY_COLUMNS).alias("digest")
    existing = materialize(
        stored_lines.filter(F.col("row_id").between(min_id, max_id)).select(
            "row_id", digest
        )
    )
    check_row_id_conflicts(type_lines(operations).select("row_id", digest), existing)
    return operations.join(existing, "row_id", "left_anti")
