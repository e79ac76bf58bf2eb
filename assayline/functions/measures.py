"""Column functions for measurement values, types and the null-aware flags.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A number as the record checks accept it: optional sign, digits with an
# optional decimal point and optional exponent, or NaN / inf / Infinity in
# any case. Surrounding blanks are allowed and stripped first.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SPECIAL_PATTERN = r"^[+-]?(nan|inf|infinity)$"
# Whitespace stripped from both ends: space, tab, line feed, carriage return,
# form feed and vertical tab.
_BLANKS = " \t\n\r\f\u000b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: str | Column) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(_BLANKS))


def parse_number(c: str | Column) -> Column:
    """Parse text into a double, or null when it is null or not a number.

    Stricter than a plain cast, which would also take ``1d`` or hexadecimal
    floats, and wider in one place: a signed ``-NaN`` parses.
    """
    text = strip_blanks(c)
    lower = F.lower(text)
    special = (
        F.when(lower.endswith("nan"), F.lit(float("nan")))
        .when(text.startswith("-"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")).when(lower.rlike(SPECIAL_PATTERN), special)


def parse_error(c: str | Column) -> Column:
    """True when the text is present but is not a number; never null."""
    text = _col(c)
    return F.coalesce(text.isNotNull() & parse_number(text).isNull(), F.lit(False))


def upper_type(c: str | Column = "standard_type") -> Column:
    """Upper-case a measurement type without trimming; null and '' stay."""
    return F.upper(_col(c))


def presence_label(c: str | Column = "standard_value") -> Column:
    """'missing' when the measured value is null, else 'present' (NaN too)."""
    return F.when(_col(c).isNull(), F.lit("missing")).otherwise(F.lit("present"))


def value_negative(v: Column) -> Column:
    """v < 0 under three-valued logic: null for null, false for NaN."""
    return v < F.lit(0.0)


def out_of_range(p: Column, lo: float = 0.0, hi: float = 14.0) -> Column:
    """p outside [lo, hi]; null for null; NaN counts above every number."""
    return (p < F.lit(lo)) | (p > F.lit(hi))


def is_measurement(t: Column, v: Column, u: Column, kind: str = "IC50", unit: str = "nM") -> Column:
    """The Gold filter as a three-valued predicate: type, value present, unit."""
    return (t == F.lit(kind)) & v.isNotNull() & (u == F.lit(unit))
