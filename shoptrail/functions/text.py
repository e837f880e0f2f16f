"""Expressions for blank text, id lists and search keywords."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters and the space (U+0000 to U+0020) are treated as blank.
BLANK_CHARACTERS = "".join(map(chr, range(0x21)))


def is_filled(column: str) -> Column:
    """Return true if the string contains a character above U+0020, and false if it is null or blank."""
    return F.col(column).isNotNull() & F.col(column).rlike(r"[^\x00-\x20]")


def null_if_blank(column: str) -> Column:
    """Replace blank strings with null, leaving other values unchanged."""
    return F.when(is_filled(column), F.col(column))


def split_ids(text: Column | str) -> Column:
    """Split on commas into ordered, untrimmed, non-empty tokens. ``"02"`` and ``"2"`` remain distinct ids."""
    return F.array_remove(F.split(text, ","), "")


def normalize_search_term(text: Column | str) -> Column:
    """Trim and lowercase a keyword, preserving internal whitespace and Unicode normalization form."""
    return F.lower(F.btrim(text, F.lit(BLANK_CHARACTERS)))
