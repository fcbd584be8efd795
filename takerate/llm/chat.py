"""Convert chat logs into training text, deduplicating snapshots of the same conversation.

A chat service logs the full history with every request, so most logged conversations are a prefix
of a longer one. Training on all of them would repeat the early turns many times. Each turn extends
a rolling hash of the preceding turns, and an anti-join removes every conversation whose final hash
equals some turn's prefix hash. The implementation uses only the DataFrame API.
"""

from __future__ import annotations

import operator
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takerate.llm.columns import digest, let, array_scan, sanitize_text
from takerate.operators.joins import skew_join
from takerate.operators.ordered import with_row_number
from takerate.session import materialize

TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"
# The 128-bit rolling hash is stored in two 64-bit columns.
HASH_COLUMNS = ["hash_a", "hash_b"]
PART_KEYS = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, the role, a newline, the text, ``closing`` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defused(self, text: Column) -> Column:
        """Escape template markers by inserting a space, so the text cannot inject a fake turn."""
        for marker in (self.opening, self.closing):
            insertion_pattern = (
                f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})"
            )
            text = F.regexp_replace(text, insertion_pattern, " ")
        return text


def format_conversations(
    turns: DataFrame,
    *,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations ``(conv_id, turn, role, text)`` that are not a prefix of another.

    Conversations are compared by their sequence of roles and texts; among duplicates the smallest
    id is kept. Turns are ordered by ``turn``, nulls last, with ties broken by role and text hash.
    Duplicate rows count once. Roles are trimmed and lower-cased, and default to ``unknown``. Null
    text is treated as empty. Rows with a null ``conv_id`` are dropped.

    The result has ``conv_id``, ``part``, ``n_turns``, ``n_copies`` (the number of identical
    conversations), ``text`` and ``loss_spans``: the ``(start, end)`` code point offsets of each
    trained turn, including its closing marker. Conversations longer than ``part_turns`` turns are
    split into parts, numbered from 0, so that no conversation has to fit in a single task.
    """
    role = F.coalesce(
        F.nullif(F.lower(F.trim(sanitize_text("role"))), F.lit("")), F.lit(UNKNOWN_ROLE)
    )
    clean_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), sanitize_text().alias("text")
    )
    clean_turns = clean_turns.withColumn("digest", digest(F.col("text")))
    sort_keys = [F.asc_nulls_last("turn"), "role", "digest"]
    numbered = with_row_number(
        clean_turns.drop("text").distinct(), ["conv_id"], sort_keys, "place"
    )
    turn_index = materialize(
        numbered.withColumn("part", F.expr(f"(place - 1) div {part_turns}"))
    )
    return _render_parts(
        _group_turns_by_part(clean_turns, turn_index).join(
            _drop_prefix_conversations(turn_index), PART_KEYS
        ),
        template,
    )


def _group_turns_by_part(clean_turns: DataFrame, turn_index: DataFrame) -> DataFrame:
    """Collect each part's ordered ``turns``. Only turns beyond the first part need a part lookup.

    When that lookup table is small, Spark broadcasts it and the texts are shuffled only once.
    """
    join_key = F.struct("conv_id", "turn", "role", "digest").alias("key")
    part_lookup = materialize(
        turn_index.filter(F.col("part") > 0).select(join_key, "part")
    )
    with_part = skew_join(
        clean_turns.select("*", join_key), part_lookup, ["key"], "left"
    ).fillna(0, "part")
    turn = F.struct(F.isnull("turn"), "turn", "role", "digest", "text")
    return with_part.groupBy(*PART_KEYS).agg(
        F.sort_array(F.collect_set(turn)).alias("turns")
    )


def _drop_prefix_conversations(turn_index: DataFrame) -> DataFrame:
    """Return the parts, with ``n_copies``, of conversations that are not a prefix of a longer one.

    A prefix hash is the XOR of its turns' hashes, each of which includes the turn's position. It
    can therefore be accumulated within each part and combined with the hash of the preceding parts.
    """
    turn_hashes = turn_index.select(
        "conv_id",
        "part",
        "place",
        *(
            F.xxhash64(F.lit(hash_col), "place", "role", "digest").alias(hash_col)
            for hash_col in HASH_COLUMNS
        ),
    )
    xor_aggs = [F.bit_xor(hash_col).alias(hash_col) for hash_col in HASH_COLUMNS]
    part_hashes = turn_hashes.groupBy(*PART_KEYS).agg(*xor_aggs)

    def xor_preceding(hash_col: str, partition_by: list[str], order_by: str) -> Column:
        running_xor = F.bit_xor(hash_col).over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        )
        return running_xor.bitwiseXOR(F.col(hash_col))

    part_prefixes = part_hashes.select(
        *PART_KEYS,
        *(
            xor_preceding(hash_col, ["conv_id"], "part").alias(f"carried_{hash_col}")
            for hash_col in HASH_COLUMNS
        ),
    )
    prefix_hashes = turn_hashes.join(part_prefixes, PART_KEYS).select(
        *(
            xor_preceding(hash_col, PART_KEYS, "place")
            .bitwiseXOR(F.col(f"carried_{hash_col}"))
            .alias(hash_col)
            for hash_col in HASH_COLUMNS
        )
    )
    conversation_hashes = part_hashes.groupBy("conv_id").agg(
        *xor_aggs, F.max("part").alias("last_part")
    )
    deduplicated = conversation_hashes.groupBy(*HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"),
        F.max("last_part").alias("last_part"),
        F.count("*").alias("n_copies"),
    )
    maximal = deduplicated.join(prefix_hashes.distinct(), HASH_COLUMNS, "left_anti")
    part = F.explode(F.sequence(F.lit(0), "last_part")).alias("part")
    return maximal.select("conv_id", part, "n_copies")


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.opening), template.defused(turn["role"]), F.lit("\n")
        )
        rendered = F.concat(
            header, template.defused(turn["text"]), F.lit(f"{template.closing}\n")
        )
        loss_start = F.when(turn["role"] == template.trained_role, F.length(header))
        return F.struct(rendered.alias("text"), loss_start.alias("loss_from"))

    def compute_loss_spans(offsets: Column) -> Column:
        def build_span(turn: Column, i: Column) -> Column:
            start = offsets[i] + turn["loss_from"]
            end = offsets[i + 1] - 1
            return F.struct(start.alias("start"), end.alias("end"))

        return F.filter(
            F.transform("turns", build_span), lambda span: span["start"].isNotNull()
        )

    lengths = F.transform("turns", lambda turn: F.length(turn["text"]))
    return parts.withColumn("turns", F.transform("turns", render_turn)).select(
        *PART_KEYS,
        F.size("turns").cast("long").alias("n_turns"),
        "n_copies",
        F.array_join("turns.text", "").alias("text"),
        let(array_scan(lengths, operator.add), compute_loss_spans).alias("loss_spans"),
    )
