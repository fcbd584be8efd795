"""Route texts to candidate groups for tile comparison, without missing any similar pair.

Comparing whole size bands is quadratic in the corpus size, so this module uses prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006): with shingles ordered from rare to common, two sets with
similarity ``t`` share a shingle within the first ``1 - t`` of each. Every shared shingle is
assigned one of the nodes containing it as its ``leader``, and a text is routed to the leaders of
its prefix. Near-duplicates share leaders, so they are replicated a few times rather than once per
shingle, and a mostly unique text is not routed at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from takerate.llm.batches import (
    choose_num_buckets,
    pack_binary,
    sort_by_bucket,
    split_text_batches,
    unpack_binary,
)
from takerate.llm.words import shingle_sets
from takerate.session import materialize

CHUNK_BYTES = 4 << 20
SHINGLES_PER_BUCKET = 2_000_000
# Frequent shingles would skew a bucket, so they are counted up front from the chunks where they repeat.
MIN_REPEATS_IN_CHUNK = 3
MIN_COMMON_COUNT = 256
MAX_COMMON_SHINGLES = 1 << 22
# 31 bits identify a shingle within a bucket. A rare collision only routes a text unnecessarily.
CODE_MASK = np.uint64(0x7FFFFFFF)

CommonShingles = tuple[np.ndarray, np.ndarray, np.ndarray]


def profile_texts(texts: DataFrame, width: int) -> DataFrame:
    """Replace each text with its shingle set ``size`` and record the shingles repeated per chunk."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, CHUNK_BYTES):
            shingles, nodes, sizes = _build_postings(batch, width)
            repeated = _repeated(shingles, nodes)
            first_row_offsets = pa.array([0] + [len(repeated)] * len(batch), pa.int32())
            with_size = batch.drop_columns("text").append_column(
                "size", pa.array(sizes)
            )
            yield with_size.append_column(
                "repeated", pa.ListArray.from_arrays(first_row_offsets, repeated)
            )

    profile_fields = (
        "size long, repeated array<struct<shingle: long, n: long, leader: long>>"
    )
    return materialize(
        texts.mapInArrow(
            profile_batches, f"{texts.drop('text').schema.toDDL()}, {profile_fields}"
        )
    )


def build_routes(
    texts: DataFrame, profiles: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``(leader, node, size)`` rows such that any pair meeting the threshold shares a leader."""
    spark = texts.sparkSession
    n_shingles = profiles.agg(F.sum("size")).first()[0] or 0
    n_buckets = choose_num_buckets(spark, n_shingles, SHINGLES_PER_BUCKET)
    common_bc = spark.sparkContext.broadcast(
        _find_common_shingles(profiles, n_shingles)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, CHUNK_BYTES):
            shingles, nodes, _ = _build_postings(batch, width)
            if len(shingles):
                yield _partition_postings(shingles, nodes, common_bc.value, n_buckets)

    shared_shingles = (
        texts.select("node", "text")
        .mapInArrow(
            emit_postings, "cell long, nodes binary, lengths binary, codes binary"
        )
        .groupBy("cell")
        .applyInArrow(
            lambda postings: _find_shared_shingles(postings, common_bc.value),
            "node long, tier int, leader long",
        )
    )
    # Shingles are ordered by tier and leader. A shingle is in the prefix if the suffix starting
    # at it is at least as long as the minimum overlap required by the threshold.
    suffix_window = Window.partitionBy("node").orderBy(F.desc("tier"), F.desc("leader"))
    return (
        shared_shingles.groupBy("node", "tier", "leader")
        .count()
        .withColumn("rest", F.sum("count").over(suffix_window))
        .join(profiles.select("node", "size"), "node")
        .where(
            F.col("rest") * threshold.denominator >= F.col("size") * threshold.numerator
        )
        .select("leader", "node", "size")
        .distinct()
    )


def _build_postings(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's shingles, the node ID of each shingle, and each text's set size."""
    sets = shingle_sets(batch["text"], width)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    return np.concatenate(sets), np.repeat(batch["node"].to_numpy(), sizes), sizes


def _repeated(shingles: np.ndarray, nodes: np.ndarray) -> pa.StructArray:
    indices, unique_shingles = pd.factorize(shingles)
    counts = np.bincount(indices)
    is_repeated = counts >= MIN_REPEATS_IN_CHUNK
    columns = [
        unique_shingles.view(np.int64),
        counts,
        _min_per_group(nodes, indices, len(unique_shingles)),
    ]
    return pa.StructArray.from_arrays(
        [column[is_repeated] for column in columns], ["shingle", "n", "leader"]
    )


def _find_common_shingles(profiles: DataFrame, n_shingles: int) -> CommonShingles:
    """Collect the frequent shingles with their counts and leaders.

    The count threshold limits the result to at most ``MAX_COMMON_SHINGLES`` entries.
    """
    table = (
        profiles.select(F.inline("repeated"))
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"), F.min("leader").alias("leader"))
        .where(F.col("n") >= max(MIN_COMMON_COUNT, n_shingles / MAX_COMMON_SHINGLES))
        .toArrow()
    )
    shingles, counts, leaders = (column.to_numpy() for column in table.columns)
    return shingles.view(np.uint64), counts, leaders


def _partition_postings(
    shingles: np.ndarray, nodes: np.ndarray, common: CommonShingles, n_buckets: int
) -> pa.RecordBatch:
    """Pack postings into one row per bucket (``cell``), with run-length encoded node IDs.

    Common shingles are already counted, so their postings need not be co-located. They are
    partitioned by node instead and marked with a negative code.
    """
    common_idx = pd.Index(common[0]).get_indexer(shingles)
    codes = np.where(
        common_idx >= 0, ~common_idx, (shingles & CODE_MASK).view(np.int64)
    ).astype(np.int32)
    buckets = (
        np.where(common_idx >= 0, nodes, (shingles >> np.uint64(32)).view(np.int64))
        % n_buckets
    )
    sort_idx, nonempty_buckets, offsets = sort_by_bucket(buckets, n_buckets)
    nodes = nodes[sort_idx]
    is_run_start = np.append(True, nodes[1:] != nodes[:-1])
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    run_offsets = np.searchsorted(run_starts, offsets)
    return pa.record_batch(
        {
            "cell": nonempty_buckets,
            "nodes": pack_binary(nodes[run_starts], run_offsets),
            "lengths": pack_binary(
                np.diff(run_starts, append=len(codes)).astype(np.int32), run_offsets
            ),
            "codes": pack_binary(codes[sort_idx], offsets),
        }
    )


def _find_shared_shingles(postings: pa.Table, common: CommonShingles) -> pa.Table:
    """Return one row per posting of a shared shingle. ``tier`` is the floored log2 of its count."""
    nodes = np.repeat(
        unpack_binary(postings["nodes"], np.int64)[0],
        unpack_binary(postings["lengths"], np.int32)[0],
    )
    indices, codes = pd.factorize(unpack_binary(postings["codes"], np.int32)[0])
    counts = np.bincount(indices)
    leaders = _min_per_group(nodes, indices, len(codes))
    _, common_counts, common_leaders = common
    is_common = codes < 0
    counts[is_common] = common_counts[~codes[is_common]]
    leaders[is_common] = common_leaders[~codes[is_common]]

    is_shared = counts[indices] > 1
    indices = indices[is_shared]
    tiers = np.log2(counts[indices]).astype(np.int32)
    return pa.table(
        {"node": nodes[is_shared], "tier": tiers, "leader": leaders[indices]}
    )


def _min_per_group(values: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    minimums = np.full(n_groups, np.iinfo(np.int64).max)
    np.minimum.at(minimums, groups, values)
    return minimums
