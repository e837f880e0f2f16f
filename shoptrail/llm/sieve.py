"""A fixed-size Bloom filter that prefilters join input to avoid shuffling rows that cannot match.

An exact join always follows. Beyond roughly ten million keys the false positive rate rises, but the
result is unchanged.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.corpus import row_key
from shoptrail.operators.joins import lookup
from shoptrail.workspace import materialize

SLOT_BITS = 20
_BIT_SHIFTS = (0, 6, 12)


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter stored as at most 2 ** ``SLOT_BITS`` rows of ``slot`` and ``bits``, regardless of key count."""

    slots: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Sieve":
        """Build a Bloom filter from a column of 64-bit hashes."""
        hashes = F.col(key)
        return cls(
            materialize(
                df.groupBy(_slot_index(hashes).alias("slot")).agg(
                    F.bit_or(_bit_mask(hashes)).alias("bits")
                )
            )
        )

    def passed(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._join(df, key, "left_semi")

    def stopped(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._join(df, key, "left_anti")

    def to_bitmap(self) -> np.ndarray:
        """Collect the filter into an 8 MB bitmap for ``probe_bitmap``."""
        slots = self.slots.toArrow()
        bitmap = np.zeros(1 << SLOT_BITS, np.int64)
        bitmap[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
        return bitmap.view(np.uint64)

    def _join(self, df: DataFrame, key: str, how: str) -> DataFrame:
        mask = _bit_mask(df[key])
        might_contain = (_slot_index(df[key]) == self.slots["slot"]) & (
            self.slots["bits"].bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(self.slots), might_contain, how)


def exclude_by_row_key(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop the documents whose ``row_key`` is in the materialized table ``excluded_keys``, preserving all columns."""
    keyed = _wrap_with_row_key(documents)
    bloom_filter = Sieve.of(excluded_keys, "row_key")
    false_positives = lookup(
        bloom_filter.passed(keyed, "row_key"), excluded_keys, ["row_key"], "left_anti"
    )
    return (
        bloom_filter.stopped(keyed, "row_key")
        .unionByName(false_positives)
        .select("row.*")
    )


def select_one_per_row_key(documents: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one document per ``row_key`` in the materialized table ``selected_keys``, preserving all columns."""
    candidates = Sieve.of(selected_keys, "row_key").passed(
        _wrap_with_row_key(documents), "row_key"
    )
    return (
        candidates.dropDuplicates(["row_key"])
        .join(selected_keys, "row_key", "left_semi")
        .select("row.*")
    )


def probe_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the unsigned hashes that may be in the filter."""
    bits = bitmap[(hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)]
    indices = np.flatnonzero(bits)
    for shift in _BIT_SHIFTS:
        indices = indices[
            (bits[indices] >> (hashes[indices] >> np.uint64(shift) & np.uint64(63)))
            & np.uint64(1)
            == 1
        ]
    return indices


def _wrap_with_row_key(documents: DataFrame) -> DataFrame:
    return documents.select(row_key().alias("row_key"), F.struct("*").alias("row"))


def _slot_index(hashes: Column) -> Column:
    return F.shiftrightunsigned(hashes, 64 - SLOT_BITS)


def _bit_mask(hashes: Column) -> Column:
    mask = F.lit(0).cast("long")
    for shift in _BIT_SHIFTS:
        bit = F.shiftrightunsigned(hashes, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask
