"""Integer parsing and arithmetic with the semantics the feeds are defined by."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole field that is an optional sign then ASCII digits only.
LONG_PATTERN = "\\A[+-]?[0-9]+\\z"


def parse_long(col: Column) -> Column:
    """Parse a 64-bit integer: optional + or -, ASCII digits only, no spaces, within range.

    Anything else (spaces, decimals, hex, words, out-of-range numbers) gives null. Leading zeros
    are fine (`01` is 1) and `-0` is 0. A bare cast would also accept surrounding spaces.
    """
    return F.when(col.rlike(LONG_PATTERN), col.try_cast("bigint"))


def truncating_div(num: Column, den) -> Column:
    """Integer division rounding toward zero (-7 over 3 is -2), as SQL `div` does."""
    den_col = den if isinstance(den, Column) else F.lit(den)
    return F.call_function("div", num, den_col)


def long_to_string(col: Column) -> Column:
    """Decimal text of a long, with a leading - when negative."""
    return col.cast("string")
