"""Pack documents into full training windows, each with the same mixture of sources.

Each source is a token queue, and windows are filled by deficit round-robin (Shreedhar and
Varghese, 1996). Each queue in turn is credited its share of the window's remaining capacity, emits
the integer part as tokens, and carries the remainder to the next window as its deficit. Deficits
can be computed from the window index alone, so partitions schedule their windows in parallel and
each still resumes exactly where the previous one ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.llm.columns import let
from takerate.llm.tokenizing import ID_TYPE, narrowest_id_type, tokenize, widen_ids
from takerate.operators.ordered import with_exclusive_cumsum
from takerate.session import materialize

WINDOWS_PER_BLOCK = 2048
# Sources with fewer tokens per window than this share one queue, which also bounds the queue count.
MIN_QUANTUM = 8


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    window: int = 2048,
    shares: Mapping[str, float] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Split ``(doc_id, source, text)`` rows into pieces that fill sequences of ``window`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. Every token belongs to exactly
    one piece, and only the last sequence can be short. ``shares`` sets the fraction of each window
    allocated to a source until it is exhausted; other sources split the rest in proportion to their
    size. Within a queue, documents are shuffled by ``seed``, independently of input partitioning.

    Null text is treated as empty and a null source as ``''``. Rows with a null or duplicate id are
    packed like any other. The output columns are ``doc_id``, ``start`` (within the document),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (within the sequence), ``source`` and
    ``ids`` (little-endian, 32-bit).
    """
    shares = {name: Fraction(str(share)) for name, share in (shares or {}).items()}
    if (
        window < 1
        or sum(shares.values()) > 1
        or any(share <= 0 for share in shares.values())
    ):
        raise ValueError(
            "window and shares must be positive, and shares add up to 1 at most"
        )
    source = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")
    texts = docs.select("doc_id", source, "text")
    # Token ids dominate storage and shuffle size, so use the narrowest dtype until the final split.
    id_type = narrowest_id_type(tokenizer_path, end_id)
    encoded = tokenize(texts, tokenizer_path, end_id=end_id, id_type=id_type)
    tokenized_docs = materialize(
        encoded.withColumns(
            {
                "row_key": F.monotonically_increasing_id(),
                "doc_tokens": (F.length("ids") / id_type.itemsize).cast("long"),
                "lot": F.xxhash64(F.lit(seed), "doc_id", "source", "ids"),
            }
        )
    )
    queue_id, sizes, weights = _assign_queues(tokenized_docs, shares, window)
    queued_docs = tokenized_docs.select(
        "row_key", "doc_tokens", "lot", queue_id.alias("queue")
    )
    doc_offsets = with_exclusive_cumsum(
        queued_docs, ["queue", "lot", "row_key"], "doc_tokens", "doc_head"
    )
    allocations = _build_allocations(
        docs.sparkSession, plan_phases(sizes, weights), window
    )
    return _split_documents(
        tokenized_docs, _join_allocations(doc_offsets, allocations, window), id_type
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, window: int = 2048
) -> DataFrame:
    """Aggregate pieces into rows of ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``ids``.

    ``ids`` is padded to ``window`` tokens unless its length is already a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    n_tokens = F.col("n_tokens")
    n_bytes = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(window)
        * ID_TYPE.itemsize
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids, n_bytes.cast("int"), F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def plan_phases(sizes: Sequence[int], weights: Sequence[Fraction]) -> list[list[int]]:
    """Return each queue's token quota per phase. A phase ends when a queue is exhausted."""
    remaining, phases = list(sizes), []
    while any(remaining):
        active_weights = [
            weight if n_tokens else 0 for weight, n_tokens in zip(weights, remaining)
        ]
        active_weights = active_weights if any(active_weights) else remaining
        scale = min(
            Fraction(n_tokens) / weight
            for n_tokens, weight in zip(remaining, active_weights)
            if weight
        )
        phases.append([math.floor(scale * weight) for weight in active_weights])
        remaining = [n_tokens - quota for n_tokens, quota in zip(remaining, phases[-1])]
    return phases


def schedule_allocations(
    phases: Sequence[Sequence[int]], start: int, end: int, window: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(head, position, length)`` allocations for output positions ``start`` to ``end``.

    ``head`` is a token offset into the concatenation of all queues.
    """
    phase_heads = list(accumulate(map(sum, zip(*phases)), initial=0))
    phase_start = 0
    for quotas in phases:
        position = max(start, phase_start)
        stop = min(end, phase_start + sum(quotas))
        # A queue's share of the capacity left on its turn is quotas[queue] / suffix_sums[queue].
        suffix_sums = list(accumulate(reversed(quotas)))[::-1]
        active_queues = [queue for queue, quota in enumerate(quotas) if quota]
        heads, deficits = list(phase_heads), [0] * len(quotas)

        def allocate_round(capacity: int) -> Iterator[tuple[int, int]]:
            for queue in active_queues:
                credit = deficits[queue] + capacity * quotas[queue]
                length, deficits[queue] = divmod(credit, suffix_sums[queue])
                if length:
                    yield heads[queue], length
                    heads[queue] += length
                    capacity -= length

        # Fast-forward: one round over all earlier capacity gives the same heads and deficits as
        # many smaller rounds.
        list(allocate_round(position - phase_start))
        while position < stop:
            for head, length in allocate_round(
                min(window - position % window, stop - position)
            ):
                yield head, position, length
                position += length
        phase_start += sum(quotas)
        phase_heads = [head + quota for head, quota in zip(phase_heads, quotas)]


def _assign_queues(
    tokenized_docs: DataFrame, shares: Mapping[str, Fraction], window: int
) -> tuple[Column, list[int], list[Fraction]]:
    """Return the queue index column and each queue's size and weight. The last queue is shared."""
    total_tokens = tokenized_docs.agg(F.sum("doc_tokens")).first()[0] or 0
    source_sizes = tokenized_docs.groupBy("source").agg(F.sum("doc_tokens").alias("n"))
    has_dedicated_queue = F.col("source").isin(list(shares)) | (
        F.col("n") >= total_tokens * MIN_QUANTUM / window
    )
    dedicated_sizes = dict(
        sorted(
            source_sizes.filter(has_dedicated_queue).collect(),
            key=lambda row: (-row.n, row.source),
        )
    )
    sizes = [*dedicated_sizes.values(), total_tokens - sum(dedicated_sizes.values())]

    n_unlisted_tokens = total_tokens - sum(
        n for name, n in dedicated_sizes.items() if name in shares
    )
    weight_per_token = Fraction(1 - sum(shares.values()), max(n_unlisted_tokens, 1))
    weights = [
        shares.get(name, weight_per_token * n)
        for name, n in zip([*dedicated_sizes, None], sizes)
    ]
    position = F.array_position(
        F.lit(list(dedicated_sizes)).cast("array<string>"), F.col("source")
    )
    return F.pmod(position - 1, F.lit(len(sizes))), sizes, weights


def _build_allocations(
    spark: SparkSession, phases: list[list[int]], window: int
) -> DataFrame:
    block_tokens = WINDOWS_PER_BLOCK * window

    def schedule_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            block_id for batch in batches for block_id in batch["id"].to_pylist()
        ):
            allocations = schedule_allocations(
                phases, block * block_tokens, (block + 1) * block_tokens, window
            )
            columns = np.fromiter(allocations, np.dtype((np.int64, 3))).T
            yield pa.record_batch(list(columns), ["head", "place", "length"])

    blocks = spark.range(-(-sum(map(sum, phases)) // block_tokens))
    return blocks.mapInArrow(schedule_blocks, "head long, place long, length long")


def _join_allocations(
    doc_offsets: DataFrame, allocations: DataFrame, window: int
) -> DataFrame:
    """Range-join documents to allocations, with window-sized bins (``stretch``) as the join key."""

    def explode_bins(ranges: DataFrame, start_col: str, length_col: str) -> DataFrame:
        bins_expr = f"sequence({start_col} div {window}, ({start_col} + {length_col} - 1) div {window})"
        return ranges.withColumn("stretch", F.explode(F.expr(bins_expr)))

    overlap_start = F.greatest("head", "doc_head")
    overlap_end = F.least(
        F.col("head") + F.col("length"), F.col("doc_head") + F.col("doc_tokens")
    )
    output_position = F.col("place") + overlap_start - F.col("head")
    starts_in_bin = F.call_function("div", overlap_start, F.lit(window)) == F.col(
        "stretch"
    )
    piece = F.struct(
        (overlap_start - F.col("doc_head")).alias("start"),
        (overlap_end - overlap_start).alias("length"),
        F.call_function("div", output_position, F.lit(window)).alias("sequence_id"),
        (output_position % window).alias("offset"),
    )
    binned_docs = explode_bins(doc_offsets, "doc_head", "doc_tokens")
    # Force a sort-merge join: Spark estimates the allocations' size from the small block range
    # and would otherwise broadcast them.
    joined = binned_docs.join(
        explode_bins(allocations, "head", "length").hint("merge"), "stretch"
    )
    return joined.filter((overlap_start < overlap_end) & starts_in_bin).select(
        "row_key", piece.alias("piece")
    )


def _split_documents(
    tokenized_docs: DataFrame, overlaps: DataFrame, id_type: np.dtype
) -> DataFrame:
    def with_ids(piece: Column, ids: Column) -> Column:
        start_byte, n_bytes = (
            (piece[name] * ID_TYPE.itemsize).cast("int") for name in ("start", "length")
        )
        return piece.withField("ids", F.substring(ids, start_byte + 1, n_bytes))

    split_plans = overlaps.groupBy("row_key").agg(F.collect_list("piece").alias("plan"))
    pieces = let(
        F.col("ids"),
        lambda ids: F.transform("plan", lambda piece: with_ids(piece, ids)),
    )
    docs_with_plans = tokenized_docs.join(split_plans.hint("merge"), "row_key")
    exploded = docs_with_plans.withColumn(
        "ids", widen_ids(F.col("ids"), id_type)
    ).select("doc_id", "source", "doc_tokens", F.inline(pieces))
    return exploded.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )
