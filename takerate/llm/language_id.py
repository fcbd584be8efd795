"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters are interleaved, with one bit per
language in every slot, so one lookup returns a bitmask of all languages containing an n-gram. A
text is assigned the language with the highest hit rate after correcting for false positives.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from takerate.llm.batches import (
    lengths_to_offsets,
    offsets_to_row_indices,
    split_text_batches,
    make_text_udf,
)
from takerate.llm.columns import unique_column_name, sanitize_text
from takerate.llm.words import HASH_MULTIPLIER
from takerate.session import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
N_SLOTS = 1 << 20
# Bit offsets at which an n-gram's slot indices are extracted from its hash.
SLOT_SHIFTS = (44, 24)
# Each language's filter takes 128 KB, so this limit caps the broadcast size.
MAX_LANGUAGES = 1024
BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Bit ``b`` of ``masks[p, slot]`` belongs to ``languages[8 * p + b]``."""

    languages: tuple[str, ...]
    masks: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        fill_ratios = [
            np.mean(self.masks[i // 8] >> i % 8 & 1) for i in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** len(SLOT_SHIFTS)


def fit_language_filters(
    docs: DataFrame, *, min_share: float = 4e-6, min_ratio: float = 0.2
) -> LanguageFilters:
    """Fit one Bloom filter per language from rows with a non-null ``lang``, including duplicates.

    An n-gram is added to a language's filter if its relative frequency in that language is at
    least ``min_share``, and at least ``min_ratio`` times its relative frequency in any other.
    ``min_share`` bounds the filter's load; ``min_ratio`` excludes n-grams from foreign quotations
    and mislabelled rows.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, ngram long, n long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )
    totals = dict(counts.groupBy("lang").sum("n").take(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(totals, key=lambda lang: (-totals[lang], lang))
    masks = np.zeros((-(-len(languages) // 8), N_SLOTS), np.uint8)
    if not languages:
        return LanguageFilters((), masks)

    lang_index = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    share = (
        F.col("n") / F.lit([float(totals[lang]) for lang in languages])[F.col("number")]
    )
    threshold = F.greatest(
        F.lit(min_share), min_ratio * F.max(share).over(Window.partitionBy("ngram"))
    )
    slots = [F.shiftrightunsigned("ngram", shift) % N_SLOTS for shift in SLOT_SHIFTS]
    bitset_words = (
        counts.withColumn("number", lang_index)
        .withColumn("belongs", share >= threshold)
        .filter("belongs")
        .select("number", F.explode(F.array(*slots)).alias("slot"))
        .groupBy("number", F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")))
    )
    lang_indices, word_indices, bits = (
        column.to_numpy() for column in bitset_words.toArrow().columns
    )
    filters = np.zeros((len(languages), N_SLOTS // 64), "<i8")
    filters[lang_indices, word_indices] = bits
    for i, bloom_filter in enumerate(filters):
        masks[i // 8] |= (
            np.unpackbits(bloom_filter.view(np.uint8), bitorder="little") << i % 8
        )
    return LanguageFilters(tuple(languages), masks)


def with_language(
    docs: DataFrame, filters: LanguageFilters, *, output: str = "language"
) -> DataFrame:
    """Add or replace the ``output`` column with a ``(lang, score)`` struct for each full ``text``.

    The score, from 0 to 1, is the fraction of the text's n-grams found in the language's filter,
    corrected for false positives. Ties go to the language with more training text. Texts that are
    null or contain no letters get ``und`` with score 0, as do all texts if ``filters`` is empty.
    """
    labels = np.array([*filters.languages, UNDETERMINED], object)
    fp_rates = filters.false_positive_rates()
    masks_bc = docs.sparkSession.sparkContext.broadcast(filters.masks)

    def identify_language(texts: pa.Array) -> pa.Array:
        hit_rates, has_letter = _compute_hit_rates(texts, masks_bc.value)
        corrected_rates = (hit_rates[:, : len(fp_rates)] - fp_rates) / (1 - fp_rates)
        scores = np.column_stack(
            [corrected_rates, np.where(has_letter, -np.inf, np.inf)]
        )
        best_idx = scores.argmax(axis=1)
        best_score = np.where(
            best_idx < len(fp_rates), scores.max(axis=1).clip(0, 1), 0.0
        )
        return pa.StructArray.from_arrays(
            [pa.array(labels[best_idx]), best_score], ["lang", "score"]
        )

    language_udf = make_text_udf(identify_language, "lang string, score double")
    return docs.withColumn(output, language_udf(sanitize_text()))


def filter_identified_languages(
    docs: DataFrame, filters: LanguageFilters, *, min_score: float = 0.1
) -> DataFrame:
    """Drop rows that contain no letters or whose language score is zero or below ``min_score``.

    Remaining rows are unchanged. If ``filters`` is empty, only rows without letters are dropped.
    """
    if not filters.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    temp_col = unique_column_name(docs, "language")
    score = F.col(temp_col)["score"]
    scored_docs = with_language(docs, filters, output=temp_col)
    return scored_docs.filter((score > 0) & (score >= min_score)).drop(temp_col)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            for chunk in split_text_batches(
                [batch.filter(pc.equal(batch["lang"], lang))]
            ):
                hashes, in_word, _, _ = _extract_char_features(chunk["text"])
                ngrams = np.concatenate(
                    [
                        ngram_hashes[is_valid]
                        for ngram_hashes, is_valid in _iter_ngrams(hashes, in_word)
                    ]
                )
                values, counts = pc.value_counts(ngrams.view(np.int64)).flatten()
                yield pa.record_batch(
                    [pa.repeat(lang, len(values)), values, counts],
                    ["lang", "ngram", "n"],
                )


def _compute_hit_rates(
    texts: pa.Array, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hit rate per text and filter, and whether each text contains a letter."""
    hashes, in_word, is_letter, offsets = _extract_char_features(texts)
    bin_offsets = offsets_to_row_indices(offsets) * 256
    # A histogram of mask bytes gives the popcount of all eight bit positions in one matrix product.
    histograms = np.zeros((len(masks), len(texts) * 256), np.int32)
    for ngrams, is_valid in _iter_ngrams(hashes, in_word):
        ngrams, bins = (
            ngrams[is_valid].view(np.int64),
            bin_offsets[: len(is_valid)][is_valid],
        )
        slots = [ngrams >> shift & N_SLOTS - 1 for shift in SLOT_SHIFTS]
        for plane, histogram in zip(masks, histograms):
            hit_masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
            histogram += np.bincount(bins + hit_masks, minlength=len(histogram))
    hit_rates = np.zeros((len(texts), 8 * len(masks)))
    for i, histogram in enumerate(histograms.reshape(len(masks), len(texts), 256)):
        n_ngrams = np.maximum(histogram.sum(axis=1, keepdims=True), 1)
        hit_rates[:, 8 * i : 8 * i + 8] = histogram @ BYTE_TO_BITS / n_ngrams
    return hit_rates, np.logical_or.reduceat(is_letter, offsets[:-1])


def _extract_char_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return per-character hashes, in-word flags and letter flags, followed by the text offsets.

    Words consist of letters and combining marks. Every other character is treated as a space.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    char_counts = np.bincount(codepoints)
    hashes, in_word, is_letter = (
        np.zeros(len(char_counts), dtype) for dtype in (np.uint64, bool, bool)
    )
    for codepoint in np.flatnonzero(char_counts).tolist():
        category = unicodedata.category(chr(codepoint))[0]
        in_word[codepoint], is_letter[codepoint] = category in "LM", category == "L"
        hashes[codepoint] = xxhash.xxh3_64_intdigest(
            chr(codepoint).lower() if in_word[codepoint] else " "
        )
    offsets = lengths_to_offsets([len(text) for text in padded])
    return (
        hashes.take(codepoints),
        in_word.take(codepoints),
        is_letter.take(codepoints),
        offsets,
    )


def _iter_ngrams(
    hashes: np.ndarray, in_word: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the n-gram hash at every position and a validity mask.

    An n-gram is valid if it lies within a single word, including the word's boundary spaces.
    """
    yield hashes, in_word
    ngrams = hashes[:-1] * HASH_MULTIPLIER + hashes[1:]
    is_valid = in_word[:-1] | in_word[1:]
    yield ngrams, is_valid
    for last_offset in range(2, MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] * HASH_MULTIPLIER + hashes[last_offset:]
        is_valid = is_valid[:-1] & in_word[last_offset - 1 : -1]
        yield ngrams, is_valid
