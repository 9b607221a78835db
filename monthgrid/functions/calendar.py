"""Calendar helpers for monthly observations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese month abbreviations, January to December, as the sheets print them.
MONTH_NAMES = ["JAN", "FEV", "MAR", "ABR", "MAI", "JUN", "JUL", "AGO", "SET", "OUT", "NOV", "DEZ"]


def month_name(month: Column) -> Column:
    """Abbreviation of a 1-based month number."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month)


def month_start(year: Column, month: Column) -> Column:
    """First day of the month, as a date."""
    return F.make_date(year, month, F.lit(1))
