"""Text cleaning that matches Python's ``str.strip`` on hand-typed labels."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII controls \t \n \v \f \r,
# the separators U+001C-U+001F, space, U+0085, no-break space U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.  Spark's trim()
# removes only the ASCII space unless it is told which characters.
WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def base_name(col: Column | str) -> Column:
    """The part of a path after its last '/'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, r"([^/]*)$", 1)


def composed(col: Column | str) -> Column:
    """Text with accents joined to their letters (Unicode NFC), as files from other systems may have them apart.

    Runs in Python, so apply it to distinct names rather than to every row.
    """
    normalize = F.pandas_udf(lambda texts: pd.Series([t and unicodedata.normalize("NFC", t) for t in texts]), "string")
    return normalize(F.col(col) if isinstance(col, str) else col)
