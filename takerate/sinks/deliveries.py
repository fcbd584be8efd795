"""Assign stable row IDs to exports that have none.

These exports are numbered by position, which does not identify the same line across exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerate import files
from takerate.functions.digests import row_hash, table_checksum
from takerate.sources.csv_sheets import has_positional_row_ids

DELIVERY_MARKER_PREFIX = "_delivery_"
ROWS_PER_DELIVERY = 2**42


class AmbiguousLinesError(ValueError):
    """Raised when input lines cannot be reliably matched against those already stored."""


def with_stable_row_ids(lines: DataFrame, target: str, *, all_new: bool) -> DataFrame:
    """Offset an export's positional row IDs into a unique range, recorded under ``target``.

    Identical content always maps to the same range, so reruns are idempotent. A later export could
    be either incremental or a full snapshot, so it is rejected unless ``all_new`` is set. Lines
    that already have their own row IDs are returned unchanged.
    """
    if not has_positional_row_ids(lines):
        return lines
    spark = lines.sparkSession
    marker_dir = f"{target}/_deliveries"
    checksum = str(
        lines.agg(table_checksum(row_hash(lines.drop("row_id").columns))).first()[0]
    )
    delivery_ids = dict(
        marker.split("_")
        for marker in files.list_markers(spark, marker_dir, DELIVERY_MARKER_PREFIX)
    )
    if checksum not in delivery_ids:
        if not all_new and files.list_markers(spark, target, ""):
            raise AmbiguousLinesError(
                f"the export has no row_id, so its lines cannot be matched with those in {target}:"
                " pass all_new if it holds only new lines, or sync whole sheets with"
                " sync_sheet_export"
            )
        delivery_ids[checksum] = len(delivery_ids) + 1
        files.touch(
            spark,
            f"{marker_dir}/{DELIVERY_MARKER_PREFIX}{checksum}_{delivery_ids[checksum]}",
        )
    return lines.withColumn(
        "row_id", F.col("row_id") + int(delivery_ids[checksum]) * ROWS_PER_DELIVERY
    )


def check_row_id_conflicts(incoming: DataFrame, stored: DataFrame) -> None:
    """Raise if an incoming ``row_id`` is already stored with a different ``digest``."""
    matched = incoming.select("row_id", "digest").join(
        stored.select("row_id", F.col("digest").alias("stored_digest")), "row_id"
    )
    if conflict := matched.filter(F.col("digest") != F.col("stored_digest")).first():
        raise AmbiguousLinesError(
            f"row_id {conflict.row_id} is already stored with other cells"
        )
