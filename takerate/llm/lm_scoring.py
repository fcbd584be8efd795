"""Score texts with a deleted-interpolation n-gram model (Jelinek and Mercer, 1980).

A token's probability interpolates the uniform distribution and the maximum-likelihood estimate of
every order. The weights depend on the token's *bucket*, defined by its longest observed context
and that context's count. They are fitted by expectation-maximisation on training texts that are
excluded ("deleted") from the counts.

The model is never collected to the driver or pruned. Texts are stored in chunks; each chunk
shuffles its pre-aggregated n-gram counts to hash partitions (*cells*) and receives the corpus
counts in response. A frequent n-gram is therefore shuffled once per chunk, and a task holds only
one chunk or one cell in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerate.llm.batches import (
    choose_num_buckets,
    offsets_to_row_indices,
    pack_binary,
    pack_counts,
    sort_by_bucket,
    split_text_batches,
    unpack_binary,
    unpack_counts,
)
from takerate.llm.columns import sanitize_text
from takerate.llm.mixture_weights import (
    MAX_ORDER,
    assign_buckets,
    encode_event_keys,
    fit_weights,
)
from takerate.llm.words import ngram_hashes, split_words
from takerate.session import materialize

CHUNK_BYTES = 4 << 20
NGRAMS_PER_BUCKET = 1_000_000
# End-of-text sentinel. Words never contain spaces, so no word can match it.
END = np.uint64(xxhash.xxh3_64_intdigest("end of text"))
# A text's role in training. Texts of every role are scored.
HELD_OUT, RETAINED, DELETED = range(3)


@dataclass(frozen=True)
class CorpusStats:
    """Text, token and vocabulary totals for the corpus behind a set of n-gram counts."""

    n_texts: int
    n_tokens: int
    n_types: int


def score_texts(
    docs: DataFrame,
    *,
    held_out: Column | None = None,
    order: int = 3,
    delete_one_in: int = 16,
) -> DataFrame:
    """Train on the ``(doc_id, text)`` rows that are not ``held_out``, and score all rows.

    Texts are tokenised by ``takerate.llm.words`` and followed by an end token; a null or empty
    text has only the end token. One in ``delete_one_in`` training texts, along with its
    duplicates, is excluded from the counts while fitting the weights and included again for
    scoring. Duplicate rows are each counted and scored. With no training data, every token is
    out of vocabulary and scores are 0.

    The result has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under an add-one unigram model), ``score``
    (log10 probability under the interpolated model) and ``perplexity``.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    chunks = _build_chunks(
        docs, F.lit(False) if held_out is None else held_out, delete_one_in
    )
    role_totals = (
        chunks.groupBy("role")
        .agg(F.sum(F.size("doc_ids")), F.sum("n_tokens"))
        .collect()
    )
    sizes = np.zeros((3, 2), np.int64)
    for role, *size in role_totals:
        sizes[role] = size
    n_cells = choose_num_buckets(
        docs.sparkSession, int(sizes[:, 1].sum()), NGRAMS_PER_BUCKET
    )

    counts_by_order = [
        _compute_corpus_counts(chunks, n, n_cells) for n in range(1, order + 1)
    ]
    counts = reduce(DataFrame.union, counts_by_order)
    n_types = counts_by_order[0].agg(F.sum("n_types")).first()[0] or 0
    retained_stats = CorpusStats(*sizes[RETAINED].tolist(), n_types)
    train_stats = CorpusStats(*(sizes[RETAINED] + sizes[DELETED]).tolist(), n_types)
    weights = _learn_weights(chunks, counts, order, n_cells, retained_stats)

    def score_chunk(chunk, responses):
        return _scores(
            chunk,
            _get_token_counts(chunk, responses, order, n_cells),
            train_stats,
            weights,
        )

    responses = counts.select("chunk", "order", "cell", "counts")
    id_type = docs.select("doc_id").dtypes[0][1]
    schema = (
        f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long,"
        " base_score double, score double"
    )
    scores = (
        chunks.groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(score_chunk, schema)
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _build_chunks(docs: DataFrame, held_out: Column, delete_one_in: int) -> DataFrame:
    """Split texts into single-role chunks, each dictionary-encoded with its own word hashes."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for role in (HELD_OUT, RETAINED, DELETED):
                role_batch = batch.filter(pc.equal(batch["role"], role))
                yield from map(_chunk, split_text_batches([role_batch], CHUNK_BYTES))

    is_deleted = F.pmod(F.xxhash64(sanitize_text()), F.lit(delete_one_in)) == 0
    role = F.when(held_out, HELD_OUT).when(is_deleted, DELETED).otherwise(RETAINED)
    texts = docs.select("doc_id", role.alias("role"), sanitize_text().alias("text"))
    schema = (
        f"role int, doc_ids array<{texts.dtypes[0][1]}>, n_tokens long, vocabulary binary,"
        " tokens binary, offsets binary"
    )
    chunks = texts.mapInArrow(encode_batches, schema)
    return materialize(chunks.withColumn("chunk", F.monotonically_increasing_id()))


def _chunk(texts: pa.RecordBatch) -> pa.RecordBatch:
    vocabulary, word_ids, offsets = split_words(texts["text"])
    arrays = {
        "vocabulary": np.append(vocabulary, END),
        "tokens": np.insert(word_ids, offsets[1:], len(vocabulary)),
        "offsets": offsets + np.arange(len(offsets)),
    }
    return pa.record_batch(
        {
            "role": texts["role"][:1],
            "doc_ids": pa.ListArray.from_arrays([0, len(texts)], texts["doc_id"]),
            "n_tokens": [len(arrays["tokens"])],
            **{
                name: pack_binary(values, [0, len(values)])
                for name, values in arrays.items()
            },
        }
    )


def _distinct_ngrams(chunk: pa.Table | pa.RecordBatch, order: int, n_cells: int):
    """Return each token's n-gram index, the distinct n-grams, and their partitioning by cell."""
    word_hashes = unpack_binary(chunk["vocabulary"], np.uint64)[0][
        unpack_binary(chunk["tokens"], np.int32)[0]
    ]
    offsets = unpack_binary(chunk["offsets"], np.int64)[0]
    indices, ngrams = pd.factorize(ngram_hashes(word_hashes, offsets, order))
    return (
        indices,
        ngrams,
        sort_by_bucket((ngrams >> np.uint64(24)) % np.uint64(n_cells), n_cells),
    )


def _compute_corpus_counts(chunks: DataFrame, order: int, n_cells: int) -> DataFrame:
    """Return the training ``counts`` of each chunk's n-grams, with one row per chunk and cell.

    ``DELETED`` chunks also get the ``retained`` counts. The ``n_types`` column sums to the number
    of distinct training n-grams.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            indices, ngrams, (sort_idx, cells, offsets) = _distinct_ngrams(
                chunk, order, n_cells
            )
            yield pa.record_batch(
                {
                    "cell": cells,
                    "chunk": pa.repeat(chunk["chunk"][0], len(cells)),
                    "role": pa.repeat(chunk["role"][0], len(cells)),
                    "ngrams": pack_binary(ngrams[sort_idx], offsets),
                    "counts": pack_counts(np.bincount(indices)[sort_idx], offsets),
                }
            )

    requests = chunks.drop("doc_ids").mapInArrow(
        build_requests, "cell long, chunk long, role int, ngrams binary, counts binary"
    )
    responses = requests.groupBy("cell").applyInArrow(
        _serve_count_requests,
        "cell long, chunk long, counts binary, retained binary, n_types long",
    )
    return materialize(responses.withColumn("order", F.lit(order)))


def _serve_count_requests(requests: pa.Table) -> pa.Table:
    ngrams, offsets = unpack_binary(requests["ngrams"], np.uint64)
    indices, _ = pd.factorize(ngrams)
    roles = requests["role"].to_numpy()[offsets_to_row_indices(offsets)]
    partial_counts = unpack_counts(requests["counts"])
    train_counts, retained_counts = (
        np.bincount(indices, partial_counts * role_mask).astype(np.int64)
        for role_mask in (roles != HELD_OUT, roles == RETAINED)
    )
    is_deleted = pc.equal(requests["role"], DELETED)
    return pa.table(
        {
            "cell": requests["cell"],
            "chunk": requests["chunk"],
            "counts": pack_counts(train_counts[indices], offsets),
            "retained": pc.if_else(
                is_deleted, pack_counts(retained_counts[indices], offsets), None
            ),
            "n_types": np.where(
                np.arange(len(requests)) == 0, np.count_nonzero(train_counts), 0
            ),
        }
    )


def _get_token_counts(
    chunk: pa.Table, responses: pa.Table, order: int, n_cells: int
) -> list[np.ndarray]:
    """For each order, return the corpus count of the n-gram ending at each token of the chunk."""
    counts = []
    for n in range(1, order + 1):
        indices, ngrams, (sort_idx, _, _) = _distinct_ngrams(chunk, n, n_cells)
        order_responses = responses.filter(pc.field("order") == n).sort_by("cell")
        ngram_counts = np.empty(len(ngrams), np.int64)
        ngram_counts[sort_idx] = unpack_counts(order_responses["counts"])
        counts.append(ngram_counts[indices])
    return counts


def _compute_ml_estimates(
    chunk: pa.Table, counts: list[np.ndarray], stats: CorpusStats
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's weight bucket and its maximum-likelihood estimate for each order."""
    text_starts = unpack_binary(chunk["offsets"], np.int64)[0][:-1]
    context_counts = [np.full(len(counts[0]), stats.n_tokens)]
    for lower_order_counts in counts[:-1]:
        # Every word is followed by a token, so a context's count equals that of the preceding (n-1)-gram.
        context_counts.append(np.roll(lower_order_counts, 1))
        context_counts[-1][text_starts] = stats.n_texts
    return assign_buckets(context_counts), [
        count / np.maximum(total, 1) for count, total in zip(counts, context_counts)
    ]


def _learn_weights(
    chunks: DataFrame,
    counts: DataFrame,
    order: int,
    n_cells: int,
    retained: CorpusStats,
) -> np.ndarray:
    def count_events(chunk, responses):
        estimates = _compute_ml_estimates(
            chunk, _get_token_counts(chunk, responses, order, n_cells), retained
        )
        return pa.table(
            list(np.unique(encode_event_keys(*estimates), return_counts=True)),
            ["key", "n"],
        )

    deleted_chunks = chunks.where(F.col("role") == DELETED)
    responses = counts.where(F.col("retained").isNotNull()).select(
        "chunk", "order", "cell", F.col("retained").alias("counts")
    )
    cogrouped = deleted_chunks.groupBy("chunk").cogroup(responses.groupBy("chunk"))
    histogram = (
        cogrouped.applyInArrow(count_events, "key long, n long").groupBy("key").sum("n")
    )
    keys, n_events = (
        column.to_numpy() for column in histogram.toArrow().sort_by("key").columns
    )
    return fit_weights(keys, n_events, order, 1 / (retained.n_types + 1))


def _scores(
    chunk: pa.Table,
    counts: list[np.ndarray],
    train_stats: CorpusStats,
    weights: np.ndarray,
) -> pa.Table:
    buckets, estimates = _compute_ml_estimates(chunk, counts, train_stats)
    interpolated_probs = weights[buckets, 0] / (train_stats.n_types + 1)
    for n, estimate in enumerate(estimates, 1):
        interpolated_probs += weights[buckets, n] * estimate
    add_one_probs = (counts[0] + 1) / (train_stats.n_tokens + train_stats.n_types + 1)
    offsets = unpack_binary(chunk["offsets"], np.int64)[0]
    text_starts = offsets[:-1]
    return pa.table(
        {
            "doc_id": pc.list_flatten(chunk["doc_ids"]),
            "held_out": np.full(len(text_starts), chunk["role"][0].as_py() == HELD_OUT),
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(counts[0] > 0, text_starts, dtype=np.int64),
            "train_tokens": np.full(len(text_starts), train_stats.n_tokens),
            "base_score": np.add.reduceat(np.log10(add_one_probs), text_starts),
            "score": np.add.reduceat(
                np.log10(np.minimum(interpolated_probs, 1)), text_starts
            ),
        }
    )
