"""Tokenize text and hash words and word n-grams to 64-bit integers.

Text is split on ASCII whitespace, and only ASCII letters (A-Z) are lowercased.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from takerate.llm.batches import lengths_to_offsets, offsets_to_row_indices

# 2**64 divided by the golden ratio: the odd multiplier of Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize texts and return the vocabulary hashes, word indices and per-text offsets."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    unique_tokens = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    vocabulary = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_tokens), np.uint64, len(unique_tokens)
    )
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return vocabulary, encoded.indices.to_numpy()[is_word], offsets


def ngram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram ending at each word, truncating n-grams at the start of each text."""
    positions = np.arange(len(word_hashes)) - offsets[offsets_to_row_indices(offsets)]
    hashes = word_hashes
    for _ in range(ngram_size - 1):
        hashes = (
            np.where(positions > 0, np.roll(hashes, 1), 0) * HASH_MULTIPLIER
            + word_hashes
        )
    return hashes


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A non-empty text with fewer than ``shingle_size`` words yields a single shingle.
    """
    vocabulary, indices, offsets = split_words(texts)
    hashes = ngram_hashes(vocabulary[indices], offsets, shingle_size)
    shingles_per_text = []
    for start, end in pairwise(offsets.tolist()):
        shingles = np.sort(hashes[max(start, min(start + shingle_size, end) - 1) : end])
        is_first_occurrence = np.ones(len(shingles), bool)
        is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
        shingles_per_text.append(shingles[is_first_occurrence])
    return shingles_per_text
