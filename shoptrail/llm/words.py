"""Vectorized word tokenization for batches of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoptrail.llm.batches import (
    byte_sizes,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``, as indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, stable across batches."""
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word code and frequency of each distinct pair, sorted by text and then code."""
        pairs = np.sort(self.owners << 32 | self.codes)
        pair_offsets = run_offsets(pairs)
        distinct_pairs = pairs[pair_offsets[:-1]]
        return distinct_pairs >> 32, distinct_pairs & 0xFFFFFFFF, np.diff(pair_offsets)

    def replaced(self, replacements: pa.ListArray) -> "Words":
        """Return a copy with each word replaced by its vocabulary entry's word list in ``replacements``."""
        replacement_words = _words_from_lists(replacements)
        sizes = replacement_words.lengths[self.codes]
        codes = replacement_words.codes[
            concat_ranges(replacement_words.offsets[self.codes], sizes)
        ]
        return Words(
            replacement_words.vocabulary, codes, sizes_to_offsets(sizes)[self.offsets]
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    return _words_from_lists(pc.ascii_split_whitespace(texts))


def extract_alphanumeric_words(texts: pa.Array) -> Words:
    """Extract lowercased sequences of Unicode letters and digits."""
    chunks = split_on_whitespace(texts)
    return chunks.replaced(
        pc.split_pattern_regex(pc.utf8_lower(chunks.vocabulary), r"[^\pL\pN\pM]+")
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each full sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for shift in range(width):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def _words_from_lists(word_lists: pa.ListArray) -> Words:
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
    empty_indices = np.flatnonzero((byte_sizes(encoded.dictionary) == 0)[codes])
    return Words(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )
