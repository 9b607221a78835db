"""Parsing dirty cells into numbers, and formatting numbers for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthgrid.functions.text import strip_unicode

# A plain ASCII decimal: optional sign, digits with an optional point (or a
# leading point), optional exponent.  Anything else is not a number, even where
# Spark's cast would accept it (12d, 0x1p3, 1_000, non-ASCII digits).
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"^(?i)[+-]?(inf|infinity)$"


def parse_cell(col: Column | str) -> Column:
    """Parse a raw cell into a double; blank, text and NaN become NULL.

    Missing values are NULL, never NaN or 0, so that sums and means skip them.
    """
    s = strip_unicode(col)
    return (
        F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
        .when(s.rlike(INFINITY_PATTERN),
              F.when(s.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )


def format_count(col: Column | str, null_text: str = "—") -> Column:
    """A count for display: truncated toward zero, thousands grouped with '.'."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.translate(F.format_number((c - c % 1).try_cast("decimal(38,0)"), 0), ",", ".")
    return F.coalesce(_infinite_text(c), text, F.lit(null_text))


def format_decimal(col: Column | str, places: int = 1, null_text: str = "—") -> Column:
    """A mean for display: correctly rounded to ``places`` decimals, '.' as point."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.when(~F.isnan(c), F.regexp_replace(F.format_number(c, places), ",", ""))
    return F.coalesce(_infinite_text(c), text, F.lit(null_text))


def _infinite_text(c: Column) -> Column:
    """'∞' or '-∞' for infinite values (a typed 'inf' cell), NULL otherwise."""
    return F.when(c == F.lit(float("inf")), F.lit("∞")).when(c == F.lit(float("-inf")), F.lit("-∞"))
