"""Incrementally maintained totals per barcode and day, and the product report built from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate import files
from takerate.functions.digests import row_hash, table_checksum
from takerate.operators.joins import skew_join
from takerate.operators.lines import (
    dated_lines,
    get_report_period,
    type_lines,
    with_iso_days,
)
from takerate.operators.period import REPORT_DAYS, ReportPeriod
from takerate.operators.reports import build_product_report
from takerate.operators.totals import TOTALS_SCHEMA, aggregate_line_totals, merge_totals
from takerate.session import make_scratch_path
from takerate.sinks.deliveries import AmbiguousLinesError
from takerate.sinks.partitions import JournaledTable
from takerate.sources.csv_sheets import has_positional_row_ids
from takerate.sources.tables import empty_table, read_table, read_tables

KEYS = ("barcode", "rr_dt")
LOADS_SCHEMA = (
    "loaded_at timestamp, last_row_id bigint, digest decimal(38, 0), last_day date"
)
BATCH_MARKER_PREFIX = "_batch_"


class DailyTotals:
    """Additive totals partitioned by day, with a manifest of the loads already applied.

    Loads may arrive in any order, and a load may later gain lines with higher row ids. Lines
    without a valid ``loaded_at`` are treated as one additional load.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = JournaledTable(
            spark, path, f"barcode string, rr_dt date, {TOTALS_SCHEMA}"
        )
        # A refresh writes its manifest before committing, so alternate between two folders to
        # keep the previous manifest intact.
        self._records = [f"{path}/_loads/even", f"{path}/_loads/odd"]

    def refresh(self, operations: DataFrame) -> None:
        """Merge the lines not yet applied, rewriting only the affected day partitions.

        Raises before writing if the applied part of a load is present but has changed.
        """
        if has_positional_row_ids(operations):
            content_hash = row_hash(operations.drop("row_id").columns)
            operations = operations.withColumn("row_id", content_hash)
        last_batch_id, applied_loads = self._applied_loads()
        new_lines = _find_unapplied_lines(operations, applied_loads)
        if new_lines is None:
            return
        new_entries = type_lines(new_lines).select(
            "loaded_at", "row_id", F.xxhash64("row_id"), "rr_dt"
        )
        by_load = applied_loads.union(new_entries).groupBy("loaded_at")
        manifest = by_load.agg(
            F.max("last_row_id"), table_checksum(F.col("digest")), F.max("last_day")
        )
        manifest_path = self._records[(last_batch_id + 1) % 2]
        manifest.toDF(*applied_loads.columns).write.mode("overwrite").parquet(
            manifest_path
        )
        files.touch(
            self._spark, f"{manifest_path}/{BATCH_MARKER_PREFIX}{last_batch_id + 1}"
        )
        totals = aggregate_line_totals(dated_lines(new_lines), *KEYS)
        self._table.merge(last_batch_id + 1, totals, lambda df: merge_totals(df, *KEYS))

    def read(self) -> DataFrame:
        return self._table.read()

    def period(
        self, days: int = REPORT_DAYS, anchor: date | None = None
    ) -> ReportPeriod:
        """Return the period ending on ``anchor``, by default the latest day of any applied line."""
        _, applied_loads = self._applied_loads()
        return get_report_period(
            applied_loads.select(F.col("last_day").alias("rr_dt")), days, anchor
        )

    def _applied_loads(self) -> tuple[int, DataFrame]:
        """Return the id of the last committed batch and its manifest of all applied loads."""
        marker_lists = (
            files.list_markers(self._spark, folder, BATCH_MARKER_PREFIX)
            for folder in self._records
        )
        batch_id = max(
            (int(n) for markers in marker_lists for n in markers if self._table.has(n)),
            default=-1,
        )
        if batch_id < 0:
            return batch_id, empty_table(self._spark, LOADS_SCHEMA)
        return batch_id, self._spark.read.schema(LOADS_SCHEMA).parquet(
            self._records[batch_id % 2]
        )


def _find_unapplied_lines(
    operations: DataFrame, applied_loads: DataFrame
) -> DataFrame | None:
    """Return the unapplied lines, or ``None``. The check reads only ``loaded_at`` and ``row_id``."""
    load_key = F.struct("loaded_at")
    manifest = applied_loads.select(load_key.alias("load"), "last_row_id", "digest")
    joined = skew_join(
        operations.withColumn("load", load_key), manifest, ["load"], "left"
    )
    is_new = F.isnull("last_row_id") | (F.col("row_id") > F.col("last_row_id"))
    checksum = table_checksum(F.when(~is_new, F.xxhash64("row_id")))
    load_status = joined.groupBy("loaded_at", "digest").agg(
        F.bool_or(is_new).alias("has_new"),
        ((checksum != 0) & (checksum != F.col("digest"))).alias("has_changed"),
    )
    n_new, earliest_new_micros, n_changed, earliest_changed = load_status.agg(
        F.count_if("has_new"),
        F.min(F.when(F.col("has_new"), F.unix_micros("loaded_at"))),
        F.count_if("has_changed"),
        F.min(F.when(F.col("has_changed"), F.col("loaded_at"))).cast("string"),
    ).first()
    if n_changed:
        raise AmbiguousLinesError(
            f"the load of {earliest_changed} has changed since it was applied"
        )
    # Use the earliest new load as a literal bound so Parquet predicate pushdown skips older data.
    is_recent = F.col("loaded_at") >= F.timestamp_micros(
        F.lit(earliest_new_micros).cast("bigint")
    )
    return (
        joined.filter((is_recent | F.isnull("loaded_at")) & is_new) if n_new else None
    )


def update_daily_totals(
    spark: SparkSession, source: str, target: str, *, day_format: str | None = None
) -> DataFrame:
    """Apply the source's new loads to the totals at the target and return the totals."""
    totals = DailyTotals(spark, target)
    totals.refresh(with_iso_days(read_table(spark, source), day_format))
    return totals.read()


def report_from_daily_totals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    days: int = REPORT_DAYS,
    anchor: date | None = None,
    day_format: str | None = None,
) -> DataFrame:
    """Refresh the totals at the target and build the product report for any period from them.

    The result matches ``report_by_qr``, but each line's amounts are parsed once instead of on every
    nightly run in its period. The barcode map and the catalog are joined on each run, so
    corrections to them also apply to past days.
    """
    operations, barcode_map, products = read_tables(
        spark, source, "operations", "barcode_map", "products"
    )
    totals = DailyTotals(spark, target or make_scratch_path(spark, "daily-totals"))
    totals.refresh(with_iso_days(operations, day_format))
    period = totals.period(days, anchor)
    period_totals = totals.read().filter(period.contains(F.col("rr_dt")))
    return build_product_report(period_totals, barcode_map, products, period)
