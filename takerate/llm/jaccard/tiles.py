"""Compare shingle sets within a tile: prune with a bitmap bound, then verify by exact intersection.

The bound is the bitmap filter of Sandes, Teodoro and Melo (2020). Each shingle flips one hashed
bit of its set's signature. Shared shingles cancel when two signatures are XORed, so each differing
bit implies a shingle that is in only one of the sets.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from takerate.llm.batches import offsets_to_row_indices, unpack_binary

BITS_PER_SHINGLE = 4


class Tile:
    """A block of rows to compare, each with sorted ``shingles`` and a join ``side``.

    If both sides are present, only cross-side pairs are compared. Otherwise, all pairs are.
    """

    def __init__(self, rows: pa.Table, threshold: Fraction):
        self.threshold = threshold
        self.shingles, self.offsets = unpack_binary(rows["shingles"], np.uint64)
        self.sizes = np.diff(self.offsets)
        sides = rows["side"].to_numpy()
        self.sides = sides if sides.min() < sides.max() else np.arange(len(rows))

        n_bits = 64 * (BITS_PER_SHINGLE * int(self.sizes.max()) // 64 + 1)
        bit_positions = (self.shingles >> np.uint64(24)).view(np.int64) % n_bits
        flip_counts = np.zeros((len(rows), n_bits), np.uint8)
        np.add.at(
            flip_counts.ravel(),
            offsets_to_row_indices(self.offsets) * n_bits + bit_positions,
            np.uint8(1),
        )
        self.signatures = np.packbits(flip_counts & 1, axis=1).view(np.uint64)

    def links(self) -> list[tuple[int, int, float]]:
        """Return every pair of rows that meets the threshold, with its Jaccard similarity."""
        pairs = []
        for row in range(1, len(self.sizes)):
            for candidate in self._promising(row, self.sides[:row] != self.sides[row]):
                overlap = self._overlap(row, candidate)
                total_size = self.sizes[row] + self.sizes[candidate]
                if self._is_enough(overlap, total_size):
                    pairs.append((row, candidate, overlap / (total_size - overlap)))
        return pairs

    def roots(self, labels: np.ndarray) -> np.ndarray:
        """Return the minimum label in each row's connected component.

        Pairs already known to be connected are not compared.
        """
        labels = labels.copy()
        for row in range(1, len(labels)):
            is_eligible = (self.sides[:row] != self.sides[row]) & (
                labels[:row] != labels[row]
            )
            pending = self._promising(row, is_eligible)
            while len(pending):
                candidate, pending = pending[0], pending[1:]
                if self._is_enough(
                    self._overlap(row, candidate),
                    self.sizes[row] + self.sizes[candidate],
                ):
                    min_label, max_label = sorted((labels[row], labels[candidate]))
                    labels[labels == max_label] = min_label
                    pending = pending[labels[pending] != min_label]
        return labels

    def overlap_bounds(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the number of shingles ``row`` shares with each candidate."""
        differing_bits = np.bitwise_count(
            self.signatures[candidates] ^ self.signatures[row]
        )
        bitmap_bounds = (
            self.sizes[row]
            + self.sizes[candidates]
            - differing_bits.sum(1, dtype=np.int64)
        ) // 2
        return np.minimum(
            bitmap_bounds, np.minimum(self.sizes[row], self.sizes[candidates])
        )

    def _promising(self, row: int, is_eligible: np.ndarray) -> np.ndarray:
        """Return the eligible rows that pass the bitmap filter, most likely matches first."""
        candidates = np.flatnonzero(is_eligible)
        bounds = self.overlap_bounds(row, candidates)
        total_sizes = self.sizes[row] + self.sizes[candidates]
        passes_filter = self._is_enough(bounds, total_sizes)
        return candidates[passes_filter][
            np.argsort((total_sizes - 2 * bounds)[passes_filter])
        ]

    def _overlap(self, row: int, candidate: int) -> int:
        left, right = (
            self.shingles[self.offsets[i] : self.offsets[i + 1]]
            for i in (row, candidate)
        )
        return np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )

    def _is_enough(self, overlap, total_size):
        union_size = total_size - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )
