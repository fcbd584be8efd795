"""Joins that stay parallel under key skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SALTED_KEYS = 100
# Split hot keys into salt buckets smaller than a partition, so that hashing spreads them evenly.
SPLITS_PER_PARTITION = 8
# Maximum build-side bytes per task in a shuffle hash join, measured by stored size.
MAX_HASHED_BYTES = 32 << 20


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffle
    and no downstream operator depends on that partitioning. An adjacent aggregation on the same key
    breaks one of these conditions and silently leaves the hot key in one task. Adding the key hash
    to the join keys gives the join a partitioning that no other operator shares. Spark still
    broadcasts a side that is under its size threshold.
    """
    key_hash = F.xxhash64(*on)
    left = left.withColumn("_key_hash", key_hash)
    right = right.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *on], how).drop("_key_hash")


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join unaggregated rows to a smaller lookup table, salting hot keys.

    ``fact_df`` must have a ``row_id``. A lookup table under the session's broadcast threshold is
    broadcast. Otherwise one pass over the keys finds the hottest; their fact rows are salted across
    partitions and their lookup rows are replicated for each salt. AQE alone would detect them late,
    because it uses compressed sizes and a hot key's rows compress best. It still handles any
    remaining skewed keys.

    With a shuffle hash join, each task holds only its partition of the lookup table and streams the
    fact rows, so memory does not grow with their number. A lookup table too large for that falls
    back to a sort-merge join, which can spill.

    ``counted_on`` is an optional, cheaper DataFrame with the same keys to count instead, such as
    ``fact_df`` before an earlier join.
    """
    if is_broadcastable(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), list(on), how)
    if (
        _estimate_size_bytes(lookup_df)
        <= MAX_HASHED_BYTES * lookup_df.sparkSession._jconf.numShufflePartitions()
    ):
        lookup_df = lookup_df.hint("shuffle_hash")
    salt_counts = _compute_salt_counts(
        fact_df if counted_on is None else counted_on, on
    )
    if not salt_counts:
        return skew_join(fact_df, lookup_df, on, how)
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    n_salts = F.coalesce(salt_count_map[F.xxhash64(*on)], F.lit(1))
    salted_df = fact_df.withColumn("_salt", F.pmod(F.hash("row_id"), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return skew_join(salted_df, replicated_df, [*on, "_salt"], how).drop("_salt")


def lookup_with_found_flag(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Left-join a lookup table on ``key`` and add a ``found`` flag for matched rows."""
    return rows.join(lookup_df.withColumn("found", F.lit(True)), key, "left").fillna(
        False, "found"
    )


def strict_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, table_name: str
) -> DataFrame:
    """Join a lookup table on ``key``, failing the query with an error naming any unmatched key.

    The check is a filter because Spark would prune an assertion in an unused column.
    """
    joined = lookup_with_found_flag(rows, lookup_df, key)
    error_message = F.format_string(f"{key} '%s' is not in {table_name}", key)
    return joined.filter(F.assert_true("found", error_message).isNull()).drop("found")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    # PySpark has no public accessor for the optimizer's size estimate.
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _compute_salt_counts(rows: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Return salt bucket counts by key hash, for keys larger than half an average partition."""
    n_partitions = rows.sparkSession._jconf.numShufflePartitions()
    key_counts = (
        rows.select(F.xxhash64(*on).alias("key_hash")).rollup("key_hash").count()
    )
    top_key_counts = dict(key_counts.orderBy(F.desc("count")).take(MAX_SALTED_KEYS + 1))
    rows_per_partition = top_key_counts.pop(None, 0) / n_partitions
    return {
        key_hash: math.ceil(SPLITS_PER_PARTITION * n_rows / rows_per_partition)
        for key_hash, n_rows in top_key_counts.items()
        if n_rows > rows_per_partition / 2
    }
