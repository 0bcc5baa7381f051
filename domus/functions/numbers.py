"""Number parsing: strict numeric text, integers rounded half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from domus.functions.text import trim_spaces

# Optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole number: optional sign and digits only.
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"


def is_number(c: Column) -> Column:
    """True when the U+0020-trimmed text is a plain number ('NaN', '12d', '80 m2' are not)."""
    return trim_spaces(c).rlike(NUMBER_PATTERN)


def is_whole_number(c: Column) -> Column:
    return trim_spaces(c).rlike(WHOLE_PATTERN)


def to_double(c: Column) -> Column:
    """The number as a double, NULL when the text is not a plain number."""
    t = trim_spaces(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def to_rounded_long(c: Column) -> Column:
    """The number rounded half away from zero, NULL if not a number or beyond 64 bits.

    Casting through decimal(38,0) rounds half up on the magnitude, so '2.5'
    gives 3 and '-2.5' gives -3, and '1e2' gives 100.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,0)").try_cast("long"))


def in_range(x: Column, lo: float, hi: float) -> Column:
    """x when lo <= x <= hi, else NULL."""
    return F.when(x.between(lo, hi), x)


def strip_to_digits_and_points(c: Column) -> Column:
    """Delete every character except digits and '.'."""
    return F.regexp_replace(c, r"[^0-9.]", "")
