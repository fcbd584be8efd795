"""Detect benchmark questions and answers in documents with a single Aho-Corasick scan.

Benchmark items and documents are normalised the same way: A-Z is lower-cased, and any run of
non-alphanumeric ASCII characters is a word separator. The automaton contains every *window* (word
n-gram) of the items, so matching ignores case, punctuation and line breaks.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerate.llm.batches import make_text_udf
from takerate.llm.columns import digest, let, unique_column_name, sanitize_text
from takerate.operators.joins import skew_join
from takerate.session import materialize

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SPACE = ord(" ")
NORMALIZATION_TABLE = bytes(
    n if WORD_PATTERN.match(chr(n)) else SPACE for n in range(256)
).lower()

# The automaton uses about 40 bytes of memory per byte of window text.
MAX_WINDOW_BYTES = 4 << 20

# ``start`` and ``end`` are code point offsets into the original text. ``end_word`` and ``end`` are
# exclusive.
PASSAGE_FIELDS = ("first_word", "end_word", "start", "end")
PASSAGE_ARROW_TYPE = pa.struct([(name, pa.int64()) for name in PASSAGE_FIELDS])
CONTAMINATION_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "passages": pa.list_(PASSAGE_ARROW_TYPE),
    }
)
CONTAMINATION_SCHEMA = (
    "struct<n_words: long, n_hit: long, item_ids: array<string>,"
    " passages: array<struct<first_word: long, end_word: long, start: long, end: long>>>"
)


def with_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    window: int = 10,
    output: str = "contamination",
    max_window_bytes: int = MAX_WINDOW_BYTES,
) -> DataFrame:
    """Add or replace a struct column describing how ``text`` overlaps ``items (item_id, text)``.

    The struct contains ``n_words``, ``n_hit`` (words covered by any matched window), the matched
    ``item_ids`` as sorted strings, and the ``passages`` formed by the matched words. An item
    shorter than ``window`` is a single window. Pass a question and its answer as two rows with the
    same id. Null texts have no words, duplicate items count once, and an item with a null id is
    matched but omitted from ``item_ids``.

    Windows are sharded into automata of about ``max_window_bytes`` of text each. Every additional
    shard costs one more scan.
    """
    windows = _build_item_windows(items, window)
    n_bytes = windows.agg(F.sum(F.octet_length("window"))).first()[0] or 0
    n_shards = max(1, math.ceil(n_bytes / max_window_bytes))
    shard = F.pmod(F.xxhash64("window", "item_id"), F.lit(n_shards))
    null_results = F.lit(None).cast(f"array<{CONTAMINATION_SCHEMA}>")
    if n_shards == 1:
        return docs.withColumn(output, _scan_for_contamination(windows, null_results))

    join_key = unique_column_name(docs, "text_digest")
    prior_col = unique_column_name(docs, "earlier_findings")
    matches = None
    for shard_id in range(1, n_shards):
        shard_result = _scan_for_contamination(
            windows.filter(shard == shard_id), null_results
        ).alias("finding")
        shard_matches = docs.select(
            digest(sanitize_text()).alias(join_key), F.explode(F.array(shard_result))
        )
        shard_matches = materialize(
            shard_matches.toDF(join_key, "finding")
            .filter("finding.n_hit > 0")
            .distinct()
        )
        matches = shard_matches if matches is None else matches.union(shard_matches)
    matches_by_text = matches.groupBy(join_key).agg(
        F.collect_list("finding").alias(prior_col)
    )
    joined = skew_join(
        docs.withColumn(join_key, digest(sanitize_text())),
        matches_by_text,
        [join_key],
        "left",
    )
    merged_result = _scan_for_contamination(
        windows.filter(shard == 0), F.col(prior_col)
    )
    return joined.withColumn(output, merged_result).drop(join_key, prior_col)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, *, window: int = 10
) -> DataFrame:
    """Return, unchanged, the rows whose text contains no window of any benchmark item."""
    result_col = unique_column_name(docs, "contamination")
    annotated = with_contamination(docs, items, window=window, output=result_col)
    return annotated.filter(F.col(result_col)["n_hit"] == 0).drop(result_col)


def _build_item_windows(items: DataFrame, width: int) -> DataFrame:
    if width < 1:
        raise ValueError("a window must have at least one word")

    def build_windows(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - width + 1))
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, width), " ")
        )

    words = F.regexp_extract_all(sanitize_text(), F.lit(WORD_PATTERN.pattern), 0)
    windows = items.select(
        F.explode(let(words, build_windows)).alias("window"),
        F.col("item_id").cast("string"),
    )
    return windows.filter(F.col("window") != "")


def _scan_for_contamination(windows: DataFrame, prior_results: Column) -> Column:
    """Return the contamination struct for ``text``, merged with the results of other shards."""
    ids_by_pattern = defaultdict(set)
    for window, item_id in windows.distinct().collect():
        ids_by_pattern[_normalize_text(window.encode())].update(
            [] if item_id is None else [item_id]
        )
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in ids_by_pattern.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, tuple(item_ids)))
    automaton.make_automaton()
    automaton_bc = windows.sparkSession.sparkContext.broadcast(
        automaton if ids_by_pattern else None
    )

    def scan_batch(texts: pa.Array, prior_batch: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.binary()).to_pylist(), prior_batch.to_pylist())
        return pa.array(
            [
                _find_contamination(automaton_bc.value, text, prior or [])
                for text, prior in rows
            ],
            CONTAMINATION_ARROW_TYPE,
        )

    return make_text_udf(scan_batch, CONTAMINATION_SCHEMA)(
        sanitize_text(), prior_results
    )


def _normalize_text(text: bytes) -> str:
    """Return the normalised words, one character per byte, separated and padded by one space."""
    codes = np.frombuffer(b"  " + text.translate(NORMALIZATION_TABLE) + b" ", np.uint8)
    in_word = codes != SPACE
    return " " + codes[1:][in_word[1:] | in_word[:-1]].tobytes().decode("latin-1")


def _find_contamination(
    automaton: ahocorasick.Automaton | None, text: bytes, prior_results: list[dict]
) -> dict:
    normalized = _normalize_text(text)
    item_ids = {item_id for result in prior_results for item_id in result["item_ids"]}
    matches = [
        (passage["first_word"], passage["end_word"])
        for result in prior_results
        for passage in result["passages"]
    ]
    offset = end_word = 0
    for match_end, (n_words, matched_ids) in (
        automaton.iter(normalized) if automaton else ()
    ):
        end_word += normalized.count(" ", offset, match_end)
        offset = match_end
        matches.append((end_word - n_words, end_word))
        item_ids.update(matched_ids)

    merged: list[list[int]] = []
    for start, end in sorted(matches):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    word_spans = (
        [word.span() for word in WORD_PATTERN.finditer(text.decode())] if merged else []
    )
    return {
        "n_words": normalized.count(" ") - 1,
        "n_hit": sum(end - start for start, end in merged),
        "item_ids": sorted(item_ids),
        "passages": [
            (start, end, word_spans[start][0], word_spans[end - 1][1])
            for start, end in merged
        ],
    }
