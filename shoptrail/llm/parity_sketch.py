"""Parity sketches of shingle sets.

Each shingle flips the bit indexed by its hash. Shared shingles cancel out, so the Hamming distance between two sketches
is at most the size of the sets' symmetric difference. Sketches in the same size band use the same block boundaries.
By the pigeonhole principle, two sets with at most k differences agree on at least one of any k + 1 blocks.

The full sketch has 2 ** 64 bits, so each block is represented by the XOR of its set-bit positions. To compute Hamming
distances, the sketch is XOR-folded to a few bits per shingle, which can only reduce the distance.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.batches import sizes_to_offsets, concat_ranges, run_offsets
from shoptrail.llm.words import mix64, split_on_whitespace, window_hashes

# Give even the smallest sets enough blocks that their shingles rarely collide.
MIN_BLOCKS = 32
FOLDED_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes for each text in a batch."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build sets of ``width``-word shingles from ASCII-lowercased texts.

        A text with fewer than ``width`` words yields one shingle, or none if it has no words.
        """
        words = split_on_whitespace(pc.ascii_lower(texts))
        starts = words.offsets[:-1] + np.arange(len(texts)) * (width - 1)
        padded = np.zeros(len(words.codes) + len(texts) * (width - 1), np.uint64)
        padded[concat_ranges(starts, words.lengths)] = words.vocabulary_hashes[
            words.codes
        ]
        counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
        hashes = window_hashes(padded, width)[concat_ranges(starts, counts)]
        offsets = sizes_to_offsets(counts)
        for start, stop in zip(offsets, offsets[1:]):
            hashes[start:stop].sort()
        duplicate_idx = np.setdiff1d(
            np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, offsets
        )
        return cls(
            np.delete(hashes, duplicate_idx),
            np.diff(offsets - np.searchsorted(duplicate_idx, offsets)),
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        """Start offset of each set in ``hashes``, followed by the end offset of the last set."""
        return sizes_to_offsets(self.sizes)

    def ids(self) -> np.ndarray:
        """Return a fingerprint of each set with the lowest bit cleared. The empty set maps to 0."""
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes)])
        return mix64(np.diff(prefix_sums[self.offsets])).view(np.int64) & -2

    def take(self, indices: np.ndarray) -> "ShingleSets":
        """Return the sets at the given indices."""
        return ShingleSets(
            self.hashes[concat_ranges(self.offsets[indices], self.sizes[indices])],
            self.sizes[indices],
        )

    def folded_sketches(self) -> np.ndarray:
        """Return each set's XOR-folded parity sketch as a row of 64-bit words."""
        width = int(self.sizes.max()) * FOLDED_BITS_PER_SHINGLE // 64 + 1
        bit_positions = (self.hashes % np.uint64(64 * width)).view(np.int64)
        sketches = np.zeros(len(self.sizes) * width, np.int64)
        row_starts = np.repeat(np.arange(len(self.sizes)) * width, self.sizes)
        np.bitwise_xor.at(
            sketches, row_starts + bit_positions // 64, 1 << bit_positions % 64
        )
        return sketches.view(np.uint64).reshape(-1, width)


@dataclass(frozen=True)
class PigeonholeScheme:
    """Size bands and blocking keys for a given Jaccard threshold.

    A set's primary band is the bit length of its size (``band_offset=0``). If it could match a set in the next band, it
    is also replicated there (``band_offset=1``). Candidate pairs are generated in the larger set's primary band.
    """

    threshold: Fraction

    def max_differences(self, size_sums: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference that meets the threshold for two sets of the given total size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size_sums * (denominator - numerator) // (denominator + numerator)

    def blocks_needed(self, sizes: np.ndarray, band_offset: int) -> np.ndarray:
        """Return how many blocks each set must emit to find all near-duplicates in a band, or 0 if none can exist."""
        numerator, denominator = self.threshold.as_integer_ratio()
        band_end = 1 << _size_bands(sizes, band_offset)
        max_candidate_size = np.minimum(sizes * denominator // numerator, band_end - 1)
        max_diffs = self.max_differences(sizes + max_candidate_size)
        return np.where(
            (max_diffs > 0) & (max_candidate_size >= band_end // 2), max_diffs + 1, 0
        )

    def block_keys(
        self, sets: ShingleSets, band_offset: int, key_space: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the set index and a key below ``key_space`` for each emitted block. Equal blocks share a key.

        Empty blocks are common, so a set emits them, lowest index first, only if it has too few non-empty blocks.
        """
        required = self.blocks_needed(sets.sizes, band_offset)
        bands = _size_bands(sets.sizes, band_offset)
        max_diff_ratio = float(2 * (1 - self.threshold) / (1 + self.threshold))
        block_counts = (
            (1 << bands) * max_diff_ratio * (1 + 1.5 * max_diff_ratio)
        ).astype(np.int64) + MIN_BLOCKS

        sizes = sets.sizes * (required > 0)
        hashes = sets.hashes[np.repeat(required > 0, sets.sizes)]
        rows = np.repeat(np.arange(len(sizes)), sizes)
        blocks = (hashes >> np.uint64(33)).view(np.int64) * np.repeat(
            block_counts, sizes
        ) >> 31
        run_starts = run_offsets(rows, blocks)[:-1]
        parts = [
            (
                rows[run_starts],
                blocks[run_starts],
                np.bitwise_xor.reduceat(hashes, run_starts),
            )
        ]
        missing_counts = required - np.bincount(rows[run_starts], minlength=len(sizes))
        for row in np.flatnonzero(missing_counts > 0):
            nonempty_blocks = blocks[slice(*np.searchsorted(rows, [row, row + 1]))]
            empty_blocks = np.setdiff1d(np.arange(block_counts[row]), nonempty_blocks)[
                : missing_counts[row]
            ]
            parts.append(
                (
                    np.full(len(empty_blocks), row),
                    empty_blocks,
                    np.zeros(len(empty_blocks), np.uint64),
                )
            )

        rows, blocks, block_hashes = map(np.concatenate, zip(*parts))
        digests = (
            mix64(block_hashes + bands.view(np.uint64)[rows]) >> np.uint64(1)
        ).view(np.int64)
        # The key modulo the block count is the block index, so keys never collide within a set.
        return (
            rows,
            digests % (key_space // block_counts)[rows] * block_counts[rows] + blocks,
        )


def _size_bands(sizes: np.ndarray, band_offset: int) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) + band_offset
