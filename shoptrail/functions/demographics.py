"""Expressions that normalize the free-form fields of ``user_info`` into report segments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"
MIN_AGE = 1
MAX_AGE = 120


def segment_label(column: str) -> Column:
    """Trim spaces and lowercase the text, returning ``unknown`` if the result is null or empty."""
    label = F.lower(F.trim(column))
    return F.when(label != "", label).otherwise(UNKNOWN)


def plausible_age() -> Column:
    """Return the age, or null if it is outside the valid range."""
    return F.when(F.col("age").between(MIN_AGE, MAX_AGE), F.col("age"))


def age_band() -> Column:
    """Return the lower bound of the 10-year age bucket as a string, or ``unknown``."""
    age = plausible_age()
    return F.coalesce((age - age % 10).cast("string"), F.lit(UNKNOWN))
