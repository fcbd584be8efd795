"""A ledger that upserts settlement lines, keeping only the latest version of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.digests import row_hash
from takerate.operators.joins import skew_join
from takerate.operators.lines import TYPED_LINE_SCHEMA, type_lines, with_iso_days
from takerate.sinks.deliveries import check_row_id_conflicts, with_stable_row_ids
from takerate.sinks.layers import LayeredTable
from takerate.sources.tables import LINE_COLUMNS, read_table, require_columns

LOAD_COLUMNS = ("row_id", "rrd_id", *LINE_COLUMNS, "loaded_at")
# Columns retained for a superseded version after compaction.
STUB_COLUMNS = ("row_id", "rrd_id", "digest")


class Ledger:
    """Typed lines deduplicated by ``rrd_id``, with the number of versions seen.

    The version with the highest ``row_id`` replaces the entire row. Lines without an ``rrd_id``
    are never deduplicated. Batches may arrive out of order, repeat or overlap: the ledger tracks
    the row ids it has seen, so no line is counted twice.

    Each batch appends only its new lines. Superseded versions are filtered out on read and
    reduced to stubs when layers are compacted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{TYPED_LINE_SCHEMA}, digest bigint"
        self._table = LayeredTable(
            spark, path, schema, ["rr_dt", "row_id"], _stub_superseded_versions
        )

    def merge(self, operations: DataFrame, *, all_new: bool = False) -> None:
        """Upsert a batch of raw lines. See ``with_stable_row_ids`` for ``all_new``."""
        require_columns(operations, "operations", LOAD_COLUMNS)
        batch = with_stable_row_ids(operations, self._table.path, all_new=all_new)
        lines = type_lines(batch.select(*LOAD_COLUMNS))
        lines = lines.withColumn("digest", row_hash(lines.drop("loaded_at").columns))
        # Row ids increase with each load, so a range filter lets Parquet skip nearly all stored lines.
        min_id, max_id = lines.agg(F.min("row_id"), F.max("row_id")).first()
        existing = self._table.read().filter(F.col("row_id").between(min_id, max_id))
        if not existing.isEmpty():
            check_row_id_conflicts(lines, existing)
            lines = lines.join(existing, "row_id", "left_anti")
        if not lines.isEmpty():
            self._table.append(self._table.last_batch() + 1, lines)

    def read(self) -> DataFrame:
        """Return the latest version of each line.

        Date filters are pushed down to the main scan, but not to the scan of the two id columns.
        """
        flagged = _flag_latest_versions(self._table.read())
        return flagged.filter("is_newest").drop("is_newest", "digest")


def merge_into_ledger(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    day_format: str | None = None,
    all_new: bool = False,
) -> DataFrame:
    """Upsert the source's new settlement lines into the ledger at the target and return it.

    A subsequent CSV export without ``row_id`` is rejected unless ``all_new`` is set.
    """
    ledger = Ledger(spark, target)
    ledger.merge(with_iso_days(read_table(spark, source), day_format), all_new=all_new)
    return ledger.read()


def _flag_latest_versions(versions: DataFrame) -> DataFrame:
    """Add ``n_versions`` and ``is_newest``. Only the few ids with multiple versions are joined."""
    multi_version_ids = (
        versions.filter(F.col("rrd_id") != "")
        .groupBy("rrd_id")
        .agg(F.count("*").alias("n_versions"), F.max("row_id").alias("newest"))
        .filter(F.col("n_versions") > 1)
    )
    return skew_join(versions, multi_version_ids, ["rrd_id"], "left").select(
        *versions.columns,
        F.coalesce("n_versions", F.lit(1)).alias("n_versions"),
        (F.coalesce("newest", "row_id") == F.col("row_id")).alias("is_newest"),
    )


def _stub_superseded_versions(versions: DataFrame) -> DataFrame:
    payload_columns = versions.drop(*STUB_COLUMNS).columns
    masked_columns = {
        name: F.when(F.col("is_newest"), F.col(name)) for name in payload_columns
    }
    return (
        _flag_latest_versions(versions)
        .withColumns(masked_columns)
        .select(*versions.columns)
    )
