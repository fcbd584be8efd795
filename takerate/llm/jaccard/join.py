"""Jaccard similarity self-join, partitioned into tiles by shingle set size.

Each text is represented by its distinct ``width``-word shingles (see ``takerate.llm.words``), or by
its whole word sequence if it is shorter. Two texts *match* when their Jaccard similarity is at
least ``threshold``. Shingles are compared by 64-bit hash; everything else is exact.

Exact duplicates are first collapsed into one ``node``. Each candidate group from ``routing`` is
partitioned into overlapping size bands, large bands are split into blocks, and each tile contains
one or two blocks.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerate.llm.batches import lengths_to_offsets, pack_binary, make_text_udf
from takerate.llm.columns import digest, unique_column_name, sanitize_text
from takerate.llm.jaccard import routing
from takerate.llm.jaccard.tiles import Tile
from takerate.llm.words import shingle_sets
from takerate.operators.components import connected_components
from takerate.operators.joins import skew_join
from takerate.session import materialize, materialized

BAND_KEYS = ["leader", "band"]
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 1_000_000
ANCHORS_PER_BAND = 8
NO_GROUP = 2**63 - 1


class JaccardJoin:
    """Similarity self-join of a DataFrame with ``doc_id`` and ``text``. Other columns are ignored.

    A text that is null or has no words has an empty shingle set and matches nothing. Matching is
    by text, so a row with a null or duplicate ``doc_id`` is assigned to the cluster of its text.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        width: int = 5,
        threshold: float = 0.8,
        block_rows: int = BLOCK_ROWS,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._docs, self._block_rows = docs, block_rows
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        with materialized(_deduplicate_texts(docs)) as texts:
            profiles = routing.profile_texts(texts, width)
            self._nodes = profiles.select("node", "digest", "copy_of", "size")
            self._seats = self._in_bands(
                routing.build_routes(texts, profiles, width, self._threshold)
            )
            self._sets = _build_sorted_shingle_sets(
                texts.join(self._seats, "node", "left_semi"), width
            )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``copy_of`` for each input row.

        ``component_id`` is the smallest id in the connected component, and ``copy_of`` is the
        smallest id with identical text. Each is null only if all of its candidate ids are null.
        """
        return self._placed().select("doc_id", "n_shingles", "component_id", "copy_of")

    def survivors(self) -> DataFrame:
        """Deduplicate the input, keeping one row per cluster: a row with the smallest id."""
        join_key = unique_column_name(self._docs, "key")
        retained_keys = (
            self._placed()
            .filter("stays")
            .select(F.struct("doc_id", "digest").alias(join_key))
        )
        keyed_docs = self._docs.withColumn(
            join_key, F.struct("doc_id", digest(sanitize_text()).alias("digest"))
        )
        return (
            keyed_docs.dropDuplicates([join_key])
            .join(retained_keys.distinct(), join_key, "left_semi")
            .drop(join_key)
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` for all matches of distinct texts.

        Each text is identified by its ``copy_of`` id. The number of pairs is roughly quadratic in
        the size of a near-duplicate cluster; ``groups`` avoids that cost.
        """
        threshold = self._threshold
        schema = pa.schema(
            {"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()}
        )

        def find_pairs(table):
            nodes = table["node"].to_pylist()
            matches = [
                {
                    "a": min(nodes[i], nodes[j]),
                    "b": max(nodes[i], nodes[j]),
                    "similarity": similarity,
                }
                for i, j, similarity in Tile(table, threshold).links()
            ]
            return pa.Table.from_pylist(matches, schema)

        assignments = self._in_block_pairs(
            self._seats.withColumn("team", F.lit(NO_GROUP))
        )
        tiles = skew_join(assignments, self._sets, ["node"]).groupBy(*BAND_KEYS, "tile")
        edges = tiles.applyInArrow(
            find_pairs, "a long, b long, similarity double"
        ).distinct()
        for endpoint in ("a", "b"):
            ids = self._nodes.select(
                F.col("node").alias(endpoint), F.col("copy_of").alias(f"{endpoint}_id")
            )
            edges = skew_join(edges, ids, [endpoint])
        return edges.select(
            F.array_sort(F.array("a_id", "b_id")).alias("ids"), "similarity"
        ).selectExpr("ids[0] AS left_id", "ids[1] AS right_id", "similarity")

    def _placed(self) -> DataFrame:
        labels = connected_components(self._spanning_links())
        labelled = self._nodes.join(labels, "node", "left")
        nodes = materialize(
            labelled.withColumn("component", F.coalesce("component", "node"))
        )
        nulls_last_key = F.struct(F.col("copy_of").isNull(), "copy_of", "digest")
        canonical_nodes = nodes.groupBy("component").agg(
            F.min(nulls_last_key).alias("head")
        )
        doc_digests = self._docs.select(
            "doc_id", digest(sanitize_text()).alias("digest")
        )
        doc_id = F.col("doc_id")
        canonical = F.col("head")
        is_empty = F.col("size") == 0
        is_canonical = doc_id.eqNullSafe(canonical["copy_of"]) & (
            F.col("digest") == canonical["digest"]
        )
        return skew_join(
            doc_digests, skew_join(nodes, canonical_nodes, ["component"]), ["digest"]
        ).select(
            "doc_id",
            "digest",
            F.col("size").alias("n_shingles"),
            F.when(is_empty, doc_id)
            .otherwise(canonical["copy_of"])
            .alias("component_id"),
            F.when(is_empty, doc_id).otherwise(F.col("copy_of")).alias("copy_of"),
            (is_empty | is_canonical).alias("stays"),
        )

    def _spanning_links(self) -> DataFrame:
        """Return edges with the same connected components as the full set of matching pairs.

        This takes linear time for near-duplicates. Each block is first compared with itself and
        with its band's *anchors*, the few nodes with the smallest ids. Nodes connected to the same
        anchor form a group (the ``team`` column) and need no further comparison with each other.
        All remaining pairs in the band are then compared in two-block tiles.
        """
        anchor_cutoff = (ANCHORS_PER_BAND / F.col("n_seats") - 0.5) * 2.0**64
        own_block = F.pmod("node", "n_blocks")
        anchor_blocks = F.when(
            F.col("node") < anchor_cutoff, F.sequence(F.lit(0), F.col("n_blocks") - 1)
        )
        replicated = self._seats.withColumn(
            "tile", F.explode(anchor_blocks.otherwise(F.array(own_block)))
        )
        intra_block_roots = materialize(
            self._with_roots(
                replicated.withColumns({"label": F.col("node"), "side": F.lit(0)})
            )
        )
        edges = intra_block_roots.select("label", "root")

        multi_block_nodes = intra_block_roots.filter(
            (F.col("n_blocks") > 1) & (F.col("tile") == own_block)
        )
        if not multi_block_nodes.isEmpty():
            group_id = F.when(F.col("root") < anchor_cutoff, F.col("root")).otherwise(
                NO_GROUP
            )
            grouped_nodes = multi_block_nodes.withColumns(
                {"team": group_id, "label": F.col("root")}
            ).drop("root")
            cross_block_roots = self._with_roots(self._in_block_pairs(grouped_nodes))
            edges = edges.union(cross_block_roots.select("label", "root"))
        return edges.toDF("a", "b")

    def _with_roots(self, assignments: DataFrame) -> DataFrame:
        threshold = self._threshold

        def find_roots(table):
            roots = Tile(table, threshold).roots(table["label"].to_numpy())
            return table.drop_columns("shingles").append_column("root", pa.array(roots))

        schema = assignments.withColumn("root", F.col("label")).schema.toNullable()
        tiles = skew_join(assignments, self._sets, ["node"]).groupBy(*BAND_KEYS, "tile")
        return tiles.applyInArrow(find_roots, schema)

    def _in_bands(self, routes: DataFrame) -> DataFrame:
        """Assign each node to its own size band and the one below.

        Matching nodes are at most one band apart. Bands are slightly wider than the threshold
        requires, so floating-point error cannot cause a missed match.
        """
        own_band = F.floor(F.log("size") / math.log(1.001 / self._threshold))
        assignments = materialize(routes).withColumn(
            "band", F.explode(F.array(own_band, own_band - 1))
        )
        band_stats = assignments.groupBy(*BAND_KEYS).agg(
            F.count("*").alias("n_seats"),
            self._count_blocks().alias("n_blocks"),
            F.bool_or(F.col("band") == own_band).alias("has_own"),
        )
        candidate_bands = band_stats.filter("has_own AND n_seats > 1").drop("has_own")
        return materialize(skew_join(assignments, candidate_bands, BAND_KEYS))

    def _in_block_pairs(self, assignments: DataFrame) -> DataFrame:
        """Split groups into blocks and pair each block with every block outside its group.

        ``NO_GROUP`` blocks are also paired with themselves and with each other.
        """
        block_counts = assignments.groupBy(*BAND_KEYS, "team").agg(
            self._count_blocks().alias("n")
        )
        groups_by_band = block_counts.groupBy(*BAND_KEYS).agg(
            F.collect_list(F.struct("team", "n")).alias("roster")
        )
        group_id = F.col("team")

        def build_block_ids(entry: Column) -> Column:
            return F.transform(
                F.sequence(F.lit(0), entry["n"] - 1),
                lambda i: F.concat_ws("/", entry["team"], i),
            )

        own_block = F.concat_ws(
            "/", group_id, F.pmod("node", F.map_from_entries("roster")[group_id])
        )
        candidate_groups = F.filter(
            "roster", lambda entry: (entry["team"] != group_id) | (group_id == NO_GROUP)
        )
        paired_block = F.col("opposite")
        return (
            skew_join(assignments, groups_by_band, BAND_KEYS)
            .withColumn(
                "opposite",
                F.explode(F.flatten(F.transform(candidate_groups, build_block_ids))),
            )
            .withColumn(
                "tile",
                F.concat_ws(
                    " ",
                    F.least(own_block, paired_block),
                    F.greatest(own_block, paired_block),
                ),
            )
            .withColumn("side", (own_block > paired_block).cast("int"))
            .drop("roster", "opposite")
        )

    def _count_blocks(self) -> Column:
        return F.ceil(
            F.greatest(F.count("*") / self._block_rows, F.sum("size") / BLOCK_SHINGLES)
        )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    # xxhash64 is a bijection on a single long, so node ids are unique and uniformly distributed.
    node_id = F.xxhash64(F.monotonically_increasing_id())
    distinct_texts = texts.groupBy("text").agg(F.min("doc_id").alias("copy_of"))
    return distinct_texts.withColumns(
        {"node": node_id, "digest": digest(F.col("text"))}
    )


def _build_sorted_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, width)
        return pack_binary(
            np.concatenate(sets),
            lengths_to_offsets([len(shingles) for shingles in sets]),
        )

    shingles = make_text_udf(shingle_batch, "binary")("text")
    return materialize(texts.select("node", shingles.alias("shingles")))
