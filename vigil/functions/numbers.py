"""Reading feature values as numbers.

Numeric features may arrive as text.  A text value counts as a number when, after
trimming white space, it is a decimal with optional sign, fraction and exponent,
an infinity (``inf`` / ``infinity``, any case, optional sign) or ``NaN``.  Anything
else (``n/a``, ``12,5``, ``∞``, the empty string) is unreadable and scores like a
null.  The check is a pattern, so forms that Java alone would accept (``1.5d``,
hex floats) are not numbers here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.text import WHITESPACE_CLASS

DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"^(?i)[+-]?inf(inity)?$"
NAN_PATTERN = r"^(?i)[+-]?nan$"


def trimmed(text: Column) -> Column:
    edge = WHITESPACE_CLASS + "+"
    return F.regexp_replace(text, f"^{edge}|{edge}$", "")


def parse_number(text: Column) -> Column:
    """Text to double by the rule above; unreadable text becomes null."""
    t = trimmed(text)
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(t.rlike(INFINITY_PATTERN) & t.startswith("-"), F.lit(float("-inf")))
        .when(t.rlike(INFINITY_PATTERN), F.lit(float("inf")))
        .when(t.rlike(NAN_PATTERN), F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def is_unreadable_number(text: Column) -> Column:
    """True for non-null text that is not a number (NaN counts as a number)."""
    t = trimmed(text)
    readable = t.rlike(DECIMAL_PATTERN) | t.rlike(INFINITY_PATTERN) | t.rlike(NAN_PATTERN)
    return text.isNotNull() & ~readable


def as_double(c: Column, dtype: T.DataType) -> Column:
    """Any feature column as a double: text goes through :func:`parse_number`."""
    if isinstance(dtype, T.StringType):
        return parse_number(c)
    if isinstance(dtype, T.DoubleType):
        return c
    return c.try_cast("double")


def usable(value: Column) -> Column:
    """A numeric value takes part in drift scoring when it is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)
