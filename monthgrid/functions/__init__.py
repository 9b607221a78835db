"""Column expressions shared by the operators; all run inside the JVM."""

from monthgrid.functions.calendar import MONTH_NAMES, month_name, month_start
from monthgrid.functions.numbers import format_count, format_decimal, parse_cell
from monthgrid.functions.text import WHITESPACE, base_name, composed, strip_unicode

__all__ = [
    "MONTH_NAMES",
    "WHITESPACE",
    "base_name",
    "composed",
    "format_count",
    "format_decimal",
    "month_name",
    "month_start",
    "parse_cell",
    "strip_unicode",
]
