"""Greedy string tiling, based on Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching"."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

FIRST_SEARCH_LENGTH = 16
_BASE, _MODULUS = 1_000_003, (1 << 61) - 1


class Tile(NamedTuple):
    """A contiguous token match between two sequences."""

    item_start: int
    text_start: int
    length: int


def greedy_tiles(
    item: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common token run until no match of at least ``min_match`` tokens remains.

    Tiles never overlap. Ties are broken by earliest position in the item, then in the text.
    None never matches. Longer matches are searched first to avoid enumerating the short repeats inside them.
    """
    item, text, tiles = list(item), list(text), []
    search_length = max(FIRST_SEARCH_LENGTH, min_match)
    while True:
        heap = sorted(
            (-length, item_pos, text_pos)
            for item_pos, text_pos, length in _find_maximal_matches(
                item, text, search_length
            )
        )
        while heap:
            neg_length, item_pos, text_pos = heapq.heappop(heap)
            length = -neg_length
            unmarked = [
                None not in pair
                for pair in zip(
                    item[item_pos : item_pos + length],
                    text[text_pos : text_pos + length],
                )
            ]
            if all(unmarked):
                item[item_pos : item_pos + length] = text[
                    text_pos : text_pos + length
                ] = [None] * length
                tiles.append(Tile(item_pos, text_pos, length))
                continue
            for is_unmarked, run in groupby(range(length), unmarked.__getitem__):
                offsets = list(run)
                if is_unmarked and len(offsets) >= search_length:
                    heapq.heappush(
                        heap,
                        (-len(offsets), item_pos + offsets[0], text_pos + offsets[0]),
                    )
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    item: list[int | None], text: list[int | None], search_length: int
) -> Iterator[Tile]:
    """Yield matches of at least ``search_length`` unmarked tokens that cannot be extended in either direction."""
    starts_by_hash = defaultdict(list)
    for item_pos, digest in _rolling_hashes(item, search_length):
        starts_by_hash[digest].append(item_pos)

    def tokens_match(item_pos: int, text_pos: int) -> bool:
        return (
            0 <= item_pos < len(item)
            and 0 <= text_pos < len(text)
            and item[item_pos] == text[text_pos] is not None
        )

    for text_pos, digest in (
        _rolling_hashes(text, search_length) if starts_by_hash else ()
    ):
        for item_pos in starts_by_hash.get(digest, ()):
            if tokens_match(item_pos - 1, text_pos - 1):
                continue
            length = 0
            while tokens_match(item_pos + length, text_pos + length):
                length += 1
            if length >= search_length:
                yield Tile(item_pos, text_pos, length)


def _rolling_hashes(tokens: list[int | None], width: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of each window of ``width`` unmarked tokens."""
    base_power = pow(_BASE, width, _MODULUS)
    digest = run_length = 0
    for i, token in enumerate(tokens):
        if token is None:
            digest = run_length = 0
            continue
        run_length += 1
        digest = (
            digest * _BASE
            + token
            - (tokens[i - width] * base_power if run_length > width else 0)
        ) % _MODULUS
        if run_length >= width:
            yield i - width + 1, digest
