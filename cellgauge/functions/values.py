"""Numeric parsing and missing-value handling.

Spark's casts also accept `NaN`, `Infinity`, `1.5f` and hexadecimal notation. None of these is a valid
counter value, so each cast is guarded by a regex.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellgauge.functions import as_column

# Placeholder that network elements emit when a counter has no value for a period.
NIL = "NIL"

_DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"


def present(measure: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    measure = as_column(measure)
    return F.when(F.abs(measure.cast("double")) < float("inf"), measure)


def or_zero(measure: Column | str) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.coalesce(present(measure), F.lit(0))


def clamp(measure: Column | str, lower: float, upper: float) -> Column:
    """Clamp the measure to `[lower, upper]`; return null if it is null, NaN or infinite."""
    return F.when(
        present(measure).isNotNull(),
        F.greatest(F.lit(lower), F.least(measure, F.lit(upper))),
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_finite(*columns: str) -> Column:
    """Check that none of the columns is null, NaN or infinite."""
    return all_of(present(column).isNotNull() for column in columns)


def all_non_empty(*columns: str) -> Column:
    """Check that none of the string columns is null or empty."""
    return all_of(F.col(column) != "" for column in columns)


def number(text: Column | str) -> Column:
    """Parse a finite decimal with optional sign, fraction, exponent and surrounding whitespace, or return null."""
    text = as_column(text)
    parsed = F.when(
        text.rlike(rf"\A\s*+{_DECIMAL_PATTERN}(?:[eE][+-]?\d++)?\s*+\z"),
        text.try_cast("double"),
    )
    return F.when(F.abs(parsed) < float("inf"), text.try_cast("double"))


def integer(text: Column | str) -> Column:
    """Parse digits with an optional sign as a 32-bit integer; return null on invalid input or overflow."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("int"))


def truncate_to_int(text: Column | str) -> Column:
    """Truncate a decimal string toward zero; return null for exponents, invalid input or 32-bit overflow.

    The fraction is stripped from the string because casting to double would round 0.99999999999999999 up to 1.
    """
    text = as_column(text)
    integer_part = F.btrim(F.substring_index(text, ".", 1), F.lit(" \t\n\v\f\r"))
    value = F.when(integer_part.isin("", "+", "-"), 0).otherwise(
        integer_part.try_cast("bigint").try_cast("int")
    )
    return F.when(text.rlike(rf"\A\s*+{_DECIMAL_PATTERN}\s*+\z"), value)


def counter_value(text: Column | str) -> Column:
    """Parse a counter into the double that the feeds publish. An exact `NIL` becomes 0."""
    return F.when(as_column(text) == NIL, 0.0).otherwise(number(text))


def whole_counter_value(text: Column | str) -> Column:
    """Parse a counter into the truncated integer that the gzip feed publishes. An exact `NIL` becomes 0."""
    return F.when(as_column(text) == NIL, 0).otherwise(truncate_to_int(text))


def lookup(key: Column | str, mapping: dict) -> Column:
    """Look up `key` in a small static mapping; return null if it is missing."""
    map_col = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(map_col, as_column(key))
