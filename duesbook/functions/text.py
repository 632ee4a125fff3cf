"""Text cell handling shared by both ledgers.

Sheet cells arrive as raw text. A spreadsheet reader treats a handful of exact
cell texts as empty cells, and clean-up strips whitespace the way Python's
``str.strip`` does (all Unicode whitespace, not only spaces).  Both rules are
expressed as native Column expressions so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact cell texts that a spreadsheet reader turns into empty cells.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Characters Python's str.strip() removes: ASCII whitespace, the four
# information separators, NEL, NBSP and the Unicode space separators.
_WS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
WS_CLASS = f"[{_WS}]"

# The same characters as a plain string, for ``trim`` (no regular expression).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004"
    "\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(col: Column | str) -> Column:
    """Remove leading and trailing whitespace as Python's ``str.strip`` does."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITESPACE))


def cell(col: Column | str) -> Column:
    """A raw sheet cell: null when its whole text is a missing-value token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(MISSING_TOKENS), c)


def is_missing(col: Column | str) -> Column:
    """True when the raw cell is null or a missing-value token."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(MISSING_TOKENS)


def clean_text(col: Column | str, default: str) -> Column:
    """Fill a missing cell with ``default``, then strip whitespace."""
    return strip(F.coalesce(cell(col), F.lit(default)))
