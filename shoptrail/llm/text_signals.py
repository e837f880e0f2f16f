"""Surface-level text quality signals for any whitespace-delimited language. Each signal ranges from 0 to 1."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.batches import byte_sizes, run_offsets
from shoptrail.llm.words import Words, split_on_whitespace, window_hashes

# Each pattern defines a signal: the fraction of a text's words that match it.
_WORD_KINDS = {
    "shouted_words": r"^[^\p{Ll}]*\p{Lu}{2}[^\p{Ll}]*$",
    "capitalised_words": r"^\p{Lu}",
    "letterless_words": r"^\PL+$",
    "words_with_digits": r"\pN",
    "words_with_symbols": r"[\pS#%&*@_\\{}]",
    "exclaimed_words": r"[!?]$",
    "sentence_ends": r"[.!?]$",
}
SIGNALS = (
    *_WORD_KINDS,
    "short_words",
    "word_length",
    "length",
    "repeated_words",
    "top_word",
    "repeated_pairs",
    "top_pair",
    "repeated_phrases",
    "top_phrase",
    "line_breaks",
)


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``SIGNALS`` per full text. Texts with no words get all zeros."""
    words = split_on_whitespace(texts)
    word_counts = np.maximum(words.lengths, 1)
    has_words = words.lengths > 0

    def mean_per_text(vocab_values: pa.Array) -> np.ndarray:
        sums = np.zeros(len(texts))
        word_values = vocab_values.to_numpy(zero_copy_only=False)[words.codes]
        sums[has_words] = np.add.reduceat(
            word_values, words.offsets[:-1][has_words], dtype=np.int64
        )
        return sums / word_counts

    word_lengths = pc.utf8_length(words.vocabulary)
    columns = [
        mean_per_text(pc.match_substring_regex(words.vocabulary, pattern))
        for pattern in _WORD_KINDS.values()
    ]
    columns += [
        mean_per_text(
            pc.and_(pc.less_equal(word_lengths, 3), pc.utf8_is_alpha(words.vocabulary))
        ),
        mean_per_text(word_lengths) / 20,
    ]
    columns.append(np.log1p(words.lengths) / np.log(100_000))
    for width in (1, 2, 5):
        columns += [
            repeats / word_counts for repeats in _count_repeated_ngrams(words, width)
        ]
    columns.append(
        has_words
        * pc.count_substring(texts, "\n").to_numpy()
        / np.maximum(byte_sizes(texts), 1)
    )
    return np.minimum(np.column_stack(columns), 1).astype(np.float32)


def _count_repeated_ngrams(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total and maximum repeat counts for ``width``-word n-grams, excluding first occurrences."""
    hashes = window_hashes(words.vocabulary_hashes[words.codes], width)
    text_indices = words.owners[: len(hashes)]
    index_bits = np.uint64(len(words.lengths).bit_length())
    keys = (
        text_indices.view(np.uint64) << (np.uint64(64) - index_bits)
        | hashes >> index_bits
    )
    keys = np.sort(keys[text_indices == words.owners[width - 1 :]])
    duplicate_keys = keys[1:][keys[1:] == keys[:-1]]
    offsets = run_offsets(duplicate_keys)
    run_text_indices = (
        duplicate_keys[offsets[:-1]] >> (np.uint64(64) - index_bits)
    ).view(np.int64)
    max_repeats = np.zeros(len(words.lengths), np.int64)
    np.maximum.at(max_repeats, run_text_indices, np.diff(offsets))
    return (
        np.bincount(run_text_indices, np.diff(offsets), len(max_repeats)),
        max_repeats,
    )
