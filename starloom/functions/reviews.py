"""Column expressions for stored review and business records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, get, greatest, least, lit, when

MIN_RATING = 1.0
NEUTRAL_RATING = 3.0
MAX_RATING = 5.0


def is_rated() -> Column:
    """Check whether ``rating`` is between 1 and 5. Null and NaN do not match."""
    return col("rating").between(MIN_RATING, MAX_RATING)


def valid_rating() -> Column:
    """Return ``rating`` if it is between 1 and 5, otherwise null so that aggregates ignore it."""
    return when(is_rated(), col("rating"))


def clamp_rating(estimate: Column) -> Column:
    return least(greatest(estimate, lit(MIN_RATING)), lit(MAX_RATING))


def null_if_zero(col_name: str) -> Column:
    """Replace zero with null, since the source uses zero for missing ratings and coordinates."""
    return expr(f"nullif({col_name}, 0D)").alias(col_name)


def has_response() -> Column:
    """Check whether the owner's response is non-empty. Whitespace-only text counts."""
    return expr("coalesce(resp.text <> '', false)")


def has_picture() -> Column:
    return expr("coalesce(array_size(pics) > 0, false)")


def has_text() -> Column:
    return expr("coalesce(text <> '', false)")


def main_category() -> Column:
    return get("category", 0)
