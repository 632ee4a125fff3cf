"""Month labels.

Ledgers key everything by a month *label* such as ``Jan_2024``.  Sheets spell
labels many ways; :func:`normalise_month` maps ``<letters><one _ or whitespace
char><four digits>`` with a known month word (any case) to the canonical
``<Prefix>_<yyyy>`` and leaves every other text stripped but unchanged, so
unknown labels such as ``Arrears_2024`` or ``opening balance`` survive.

The calendar order used by month lists and account statements compares the
text after a label's single ``_`` as *text*, then the month index of the part
before it (99 when unknown), then the label itself.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from duesbook.functions.text import WS_CLASS, strip

# Canonical month prefixes, January to December, as the ledgers write them.
CANONICAL_PREFIXES = [
    "Jan", "Feb", "March", "April", "May", "June",
    "July", "Aug", "Sep", "Oct", "Nov", "Dec",
]

# Month words (lower case) and the canonical prefix each one means.
MONTH_WORDS = {
    "jan": "Jan", "january": "Jan",
    "feb": "Feb", "february": "Feb",
    "mar": "March", "march": "March",
    "apr": "April", "april": "April",
    "may": "May",
    "jun": "June", "june": "June",
    "jul": "July", "july": "July",
    "aug": "Aug", "august": "Aug",
    "sep": "Sep", "sept": "Sep", "september": "Sep",
    "oct": "Oct", "october": "Oct",
    "nov": "Nov", "november": "Nov",
    "dec": "Dec", "december": "Dec",
}

_LABEL_RE = f"^([A-Za-z]+){WS_CLASS[:-1]}_]([0-9]{{4}})$"
_YEAR_RE = "_([0-9]{4})$"
_CANONICAL_RE = "^(" + "|".join(CANONICAL_PREFIXES) + ")_[0-9]{4}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _word_map() -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(MONTH_WORDS.items())])


def _prefix_index_map() -> Column:
    pairs = chain.from_iterable((p, i) for i, p in enumerate(CANONICAL_PREFIXES))
    return F.create_map(*[F.lit(x) for x in pairs])


def normalise_label(s: Column) -> Column:
    """Normalise an already stripped label (see :func:`normalise_month`).

    One pattern test decides the shape; the month word and the year are then
    cut at fixed offsets from the end (the separator is one character).
    """
    word = F.lower(F.substring(s, F.lit(1), F.length(s) - 5))
    prefix = F.when(s.rlike(_LABEL_RE), F.try_element_at(_word_map(), word))
    return F.when(prefix.isNotNull(), F.concat(prefix, F.lit("_"), F.substring(s, -4, 4))).otherwise(s)


def normalise_month(col: Column | str) -> Column:
    """Canonical month label; unknown texts come back stripped; null stays null."""
    return normalise_label(strip(_c(col)))


def month_year(label: Column | str) -> Column:
    """The label's trailing ``_yyyy`` as a bigint, else null."""
    lab = _c(label)
    return F.when(lab.rlike(_YEAR_RE), F.substring(lab, -4, 4)).try_cast("bigint")


def is_canonical_month(label: Column | str) -> Column:
    """True for ``<Jan..Dec prefix>_<yyyy>`` labels; null label gives false."""
    return F.coalesce(_c(label).rlike(_CANONICAL_RE), F.lit(False))


def _single_underscore(label: Column) -> Column:
    return F.size(F.split(label, "_", -1)) == 2


def month_index(label: Column | str) -> Column:
    """0..11 for a label with one ``_`` after a canonical prefix, else null."""
    lab = _c(label)
    head = F.get(F.split(lab, "_", -1), 0)
    return F.when(_single_underscore(lab), F.try_element_at(_prefix_index_map(), head))


def calendar_key(label: Column | str) -> Column:
    """Struct that orders labels in calendar order, as the month list shows them.

    Fields: year text (``'0'`` when the label has not exactly one ``_``), the
    month index of the part before it (99 when not a canonical prefix), and the
    label itself as a final tie-breaker.
    """
    lab = _c(label)
    parts = F.split(lab, "_", -1)
    one = _single_underscore(lab)
    year_text = F.when(one, F.get(parts, 1)).otherwise(F.lit("0"))
    head = F.when(one, F.get(parts, 0)).otherwise(lab)
    idx = F.coalesce(F.try_element_at(_prefix_index_map(), head), F.lit(99))
    return F.struct(year_text.alias("year_text"), idx.alias("month_idx"), lab.alias("label"))


def month_label(number: Column | str) -> Column:
    """The canonical label of a month counted as year * 12 + month - 1."""
    n = _c(number)
    prefix = F.element_at(F.array(*map(F.lit, CANONICAL_PREFIXES)), (n % 12 + 1).cast("int"))
    return F.concat(prefix, F.lit("_"), F.lpad(F.floor(n / 12).cast("string"), 4, "0"))
