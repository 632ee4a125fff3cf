"""Typed coercion of raw sheet cells.

Every function takes the *raw* cell and applies the missing-token rule first,
so ``'NaN'`` or ``'N/A'`` behave like an empty cell.  Money is
``decimal(18,2)`` so sums do not depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from duesbook.functions.text import cell, strip

MONEY = "decimal(18,2)"

# Spreadsheet day serial 0 is this date; 2958465 is 9999-12-31, the largest
# serial a spreadsheet can show.
SERIAL_EPOCH = "1899-12-30"
MAX_SERIAL = 2958465

_ISO_RE = "^([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?$"
_US_RE = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_SERIAL_RE = "^[0-9]+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_whole(s: Column) -> Column:
    """Whole-valued number text (already stripped) as bigint, else null."""
    d = s.try_cast("decimal(38,18)")  # fewer places would round 101.0000001 to a whole number
    return F.when(d == F.floor(d), d).try_cast("bigint")


def coerce_flat_number(col: Column | str) -> Column:
    """Whole-valued number text (``101``, ``101.0``, ``' 101 '``) as bigint, else null."""
    return parse_whole(strip(cell(_c(col))))


def parse_money(col: Column | str) -> Column:
    """Decimal text as money, or null when missing or not a number."""
    return strip(cell(_c(col))).try_cast(MONEY)


def coerce_money(col: Column | str) -> Column:
    """Decimal text as money; missing or unreadable text gives 0 (``'1,000'`` too)."""
    return F.coalesce(parse_money(col), F.lit(0).cast(MONEY))


def parse_date(s: Column) -> Column:
    """Parse an already stripped date text (see :func:`coerce_date`)."""
    def num(c: Column) -> Column:
        return c.try_cast("int")

    zero = F.lit(0)
    sec0 = zero.cast("decimal(16,6)")
    long_form = F.length(s) == 19
    iso = F.try_make_timestamp_ntz(
        num(F.substring(s, 1, 4)), num(F.substring(s, 6, 2)), num(F.substring(s, 9, 2)),
        F.when(long_form, num(F.substring(s, 12, 2))).otherwise(zero),
        F.when(long_form, num(F.substring(s, 15, 2))).otherwise(zero),
        F.when(long_form, num(F.substring(s, 18, 2))).otherwise(zero).cast("decimal(16,6)"),
    )
    parts = F.split(s, "/", -1)
    us = F.try_make_timestamp_ntz(
        num(F.get(parts, 2)), num(F.get(parts, 0)), num(F.get(parts, 1)), zero, zero, sec0
    )
    serial = s.try_cast("decimal(20,0)")
    serial_ts = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial.cast("int")).cast("timestamp_ntz")
    return (
        F.when(s.rlike(_ISO_RE), iso)
        .when(s.rlike(_US_RE), us)
        .when(s.rlike(_SERIAL_RE) & (serial <= MAX_SERIAL), serial_ts)
    )


def coerce_date(col: Column | str) -> Column:
    """Payment date as ``timestamp_ntz``.

    Accepted: ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``, ``M/d/yyyy`` and bare
    whole numbers read as spreadsheet day serials; anything else is null.
    Each value is parsed on its own, never by guessing from its neighbours.
    """
    return parse_date(strip(cell(_c(col))))
