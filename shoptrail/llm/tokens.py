"""Compute token counts and token ids that exactly match the underlying tokenizer library.

Texts are split at safe boundaries, which no vocabulary token can span, so the library receives short segments
regardless of text length. Segments are encoded in batches balanced by byte size. Most segments are frequently
repeated words, so each worker keeps a bounded cache and encodes only cache misses.
"""

import os
from dataclasses import dataclass, field, replace
from enum import Enum, auto
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    slice_by_size,
    byte_sizes,
    list_array,
    sizes_to_offsets,
    apply_text_udf,
)
from shoptrail.llm.corpus import read_corpus_table

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ENCODE_BYTES = 32 << 10
REMEMBERED_BYTES = 12 << 20

# Whitespace, punctuation and script samples used to check that splitting does not change token ids.
_PROBE_TEXTS = (
    "It's one,two. Three  four \n five\n\nsix\t seven 3.14, 1,000 x.y ( z ) ' s",
    " café au\u00a0 lait.\r\nΟΔΟΣ слово 你好 世界\u2003 a\u3000 b é \u0301x 🙂 ! ",
)


class Boundary(Enum):
    """Where a tokenizer's input can be safely split."""

    BEFORE_SEPARATOR = (
        auto()
    )  # Before a space, newline, comma or period that ends a word.
    AT_SPACE = (
        auto()
    )  # At a single space, which is dropped because the tokenizer prepends one to every input.
    NOWHERE = auto()


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a tokenizer file, serialized with Spark tasks so executors do not need a local copy."""

    suffix: str
    content: bytes = field(repr=False)
    boundary: Boundary = Boundary.NOWHERE

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text without materializing its full token id sequence."""
        ids, codes, offsets = self._encode_segments(texts)
        return pa.array(
            np.diff(sizes_to_offsets(ids.value_lengths().to_numpy()[codes])[offsets])
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        ids, codes, offsets = self._encode_segments(texts)
        return _concat_segment_ids(ids.take(codes), offsets)

    def _encode_segments(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        segments, offsets = split_at_safe_boundaries(texts, self.boundary)
        dict_encoded = segments.dictionary_encode()
        return (
            _get_encoder(self).recall(dict_encoded.dictionary),
            dict_encoded.indices.to_numpy(),
            offsets,
        )


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a Hugging Face ``.json`` or SentencePiece ``.model`` tokenizer, by default from $TOKENIZER_DIR."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if file.suffix not in (".json", ".model"):
        raise ValueError(f"{file} is neither a .json nor a .model tokenizer")
    return _with_safe_boundary(Tokenizer(file.suffix, file.read_bytes()))


def token_count(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Return the token count of the full text, excluding BOS and EOS tokens. Null text counts as 0."""
    return apply_text_udf(tokenizer.count, "long", text)


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, limit: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row, without a shuffle.

    Null text is treated as empty. Rows with null or duplicate ids are counted normally. Other columns are ignored.
    """
    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", tokenizer).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed a context length of ``limit`` tokens."""
    return count_tokens(
        read_corpus_table(spark, data_dir), load_tokenizer(tokenizer_file), limit
    )


def split_at_safe_boundaries(
    texts: pa.Array, boundary: Boundary
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at every safe boundary. Return the segments and each text's offsets into the segment array."""
    text_offsets = sizes_to_offsets(byte_sizes(texts))
    if boundary is Boundary.NOWHERE or text_offsets[-1] == 0:
        return texts, np.arange(len(texts) + 1)
    buffer = pa.concat_arrays([texts]).buffers()[2]
    data = np.frombuffer(buffer, np.uint8, text_offsets[-1])
    is_start = np.zeros(len(data) + 1, bool)
    is_start[text_offsets] = True

    spaces = _find_separators_after_non_whitespace(data, b" ")
    if boundary is Boundary.AT_SPACE:
        spaces = spaces[~is_start[spaces] & ~is_start[spaces + 1]]
        spaces = spaces[data[spaces + 1] > ord(" ")]
        is_start[spaces + 1] = True
    else:
        punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        prev_lower = data[punctuation - 1] | 0x20
        is_start[punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]] = (
            True
        )
        is_start[_find_separators_after_non_whitespace(data, b"\n")] = True
    is_start[spaces] = True

    split_points = np.flatnonzero(is_start).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(split_points) - 1, pa.py_buffer(split_points), buffer
    )
    offsets = np.searchsorted(split_points, text_offsets)
    if boundary is Boundary.AT_SPACE:
        return segments.filter(
            ~np.isin(split_points[:-1], spaces)
        ), offsets - np.searchsorted(spaces, text_offsets)
    return segments, offsets


def _find_separators_after_non_whitespace(
    data: np.ndarray, separator: bytes
) -> np.ndarray:
    """Return the byte positions where ``separator`` follows a character guaranteed not to be whitespace."""
    positions = np.flatnonzero(data == ord(separator))
    prev1, prev2, prev3 = (data.take(positions - lag, mode="clip") for lag in (1, 2, 3))
    # In UTF-8, every non-ASCII whitespace character has a lead byte of C2, E1, E2 or E3.
    is_safe_non_ascii = (
        (prev1 >= 0x80) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    return positions[((prev1 > 0x20) & (prev1 < 0x7F)) | is_safe_non_ascii]


def _concat_segment_ids(segment_ids: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    return list_array(
        sizes_to_offsets(segment_ids.value_lengths().to_numpy())[offsets],
        segment_ids.flatten(),
    )


@lru_cache(maxsize=4)
def _with_safe_boundary(tokenizer: Tokenizer) -> Tokenizer:
    """Select the first boundary type that preserves the ids of the probe texts and of any token it would split."""
    encoder = _Encoder(tokenizer)
    vocabulary = pa.array(encoder.entries())
    for boundary in (Boundary.BEFORE_SEPARATOR, Boundary.AT_SPACE):
        spanning_tokens = vocabulary.filter(
            np.diff(split_at_safe_boundaries(vocabulary, boundary)[1]) > 1
        )
        probes = pa.array(
            [
                *_PROBE_TEXTS,
                *(f"a {text} b{text}." for text in encoder.added),
                *spanning_tokens.to_pylist(),
            ]
        )
        segments, offsets = split_at_safe_boundaries(probes, boundary)
        if _concat_segment_ids(encoder.encode(segments), offsets).equals(
            encoder.encode(probes)
        ):
            return replace(tokenizer, boundary=boundary)
    return tokenizer


class _Encoder:
    """A tokenizer library wrapper with a per-process cache of encoded segments."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        if tokenizer.suffix == ".model":
            model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
            self._batch = lambda texts: model.encode(texts, num_threads=1)
            self.entries = lambda: model.decode(
                [[token] for token in range(model.vocab_size())], num_threads=1
            )
            self.added = []
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            model = tokenizers.Tokenizer.from_buffer(tokenizer.content)
            model.no_truncation()
            model.no_padding()
            self._batch = lambda texts: [
                enc.ids
                for enc in model.encode_batch_fast(texts, add_special_tokens=False)
            ]
            self.entries = lambda: model.decode_batch(
                [[token] for token in range(model.get_vocab_size())]
            )
            self.added = [
                token.content for token in model.get_added_tokens_decoder().values()
            ]
        self._segments = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, segments: pa.Array) -> pa.ListArray:
        """Encode segments in batches of ``ENCODE_BYTES``."""
        batches = (
            segments[rows].to_pylist()
            for rows in slice_by_size(byte_sizes(segments), ENCODE_BYTES)
        )
        return pa.concat_arrays(
            [
                self._ids[:0],
                *(pa.array(self._batch(batch), self._ids.type) for batch in batches),
            ]
        )

    def recall(self, segments: pa.Array) -> pa.ListArray:
        """Encode distinct segments, reusing cached token ids where available."""
        if self._segments.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            # Evict the newer half of the cache, since the earliest segments tend to be the most frequent.
            self._segments, self._ids = (
                self._segments[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        input_indices = pc.index_in(self._segments, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._ids) + np.arange(len(cache_misses))
        self._ids = pa.concat_arrays([self._ids, self.encode(cache_misses)])
        self._segments = pa.concat_arrays([self._segments, cache_misses])
        return self._ids.take(cache_indices)


_get_encoder = lru_cache(maxsize=2)(_Encoder)
