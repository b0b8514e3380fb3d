"""Reading numbers that arrive as text.

Every statistic in a daily summary and every live reading travels as a string.
These helpers turn such text into numbers with column expressions only, so they
run inside whole-stage code generation and never depend on the session's ANSI
setting: every conversion is guarded by a pattern and done with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent. Words such as NaN or Infinity are not numbers.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# The integer part of a plain decimal, as the legacy string-to-int coercion reads it.
TRUNCATED_PATTERN = r"^\s*([+-]?\d+)(\.\d+)?\s*$"

NAN_WORDS = ["nan", "+nan", "-nan"]
POS_INF_WORDS = ["infinity", "+infinity"]
NEG_INF_WORDS = ["-infinity"]


def trimmed(c: Column | str) -> Column:
    """Text without leading and trailing white space (space, tab, line breaks, form feed)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_number(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number; false for null, empty, NaN or words."""
    return F.coalesce(trimmed(c).rlike(NUMBER_PATTERN), F.lit(False))


def numeric_value(c: Column | str) -> Column:
    """The number a text holds as a double, or null when it is not a number."""
    t = trimmed(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def truncated_int(c: Column | str) -> Column:
    """The signed integer before the point of a plain decimal text, else null.

    ``"119.9"`` gives 119 and ``"60.5"`` gives 60, while ``"1e2"`` gives null.
    """
    digits = F.regexp_extract(_col(c), TRUNCATED_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def float32_value(c: Column | str) -> Column:
    """A statistic as a 32-bit float.

    Decimal numbers are rounded once to the nearest float; the words NaN and
    Infinity (any case, optional sign) give those values; anything else is null.
    """
    t = trimmed(c)
    word = F.lower(t)
    return (
        F.when(t.rlike(NUMBER_PATTERN), t.try_cast("float"))
        .when(word.isin(NAN_WORDS), F.lit(float("nan")).cast("float"))
        .when(word.isin(POS_INF_WORDS), F.lit(float("inf")).cast("float"))
        .when(word.isin(NEG_INF_WORDS), F.lit(float("-inf")).cast("float"))
    )


def is_finite(c: Column | str) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
