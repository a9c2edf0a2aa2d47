"""Column expressions.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so
it stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of a history version: the warehouse's "valid until further notice".
OPEN_END = dt.datetime(5999, 12, 1)
# Starting high-water mark of the file-fed sources (blacklist, transactions).
FILE_MARK_START = dt.datetime(1900, 1, 1)

# Amount text is a number once blanks are removed and a decimal comma is read as a point.
_AMOUNT_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?$"
# File names carry their business day as the first YYYYMMDD group.
_FILE_DAY_PATTERN = r"([0-9]{8})"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def date_literal(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.expr(f"DATE '{value:%Y-%m-%d}'")


def change_time(update_dt: Column | str = "update_dt", create_dt: Column | str = "create_dt") -> Column:
    """Last change of a source row: its update time, else its creation time."""
    return F.coalesce(_c(update_dt), _c(create_dt))


def blank_to_null(col: Column | str) -> Column:
    """Empty text is no value (the operational database stores '' as NULL)."""
    c = _c(col)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def _amount_text(col: Column | str) -> Column:
    return F.translate(F.regexp_replace(_c(col), r"[\s ]", ""), ",", ".")


def parse_amount(col: Column | str) -> Column:
    """Amount text to ``decimal(10,2)``.

    Blanks (thousand separators) are removed and a comma is the decimal point, so
    ``'1 046,40'`` is 1046.40 and ``'12.50'`` is 12.50. Anything that is not a
    plain number afterwards (empty, ``'n/a'``, ...) is NULL. The text is never
    rescaled: it is validated first and only then cast.
    """
    text = _amount_text(col)
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast("decimal(10,2)"))


def amount_is_blank(col: Column | str) -> Column:
    """True when the amount field holds nothing at all (NULL or only blanks)."""
    return _c(col).isNull() | (F.regexp_replace(_c(col), r"[\s ]", "") == F.lit(""))


def business_date_of_file(col: Column | str = "file_name") -> Column:
    """Business day written in a drop's file name (``transactions_20250301.csv``).

    NULL when the name carries no valid day.
    """
    digits = F.regexp_extract(_c(col), _FILE_DAY_PATTERN, 1)
    return F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date")


def full_name(last: Column | str, first: Column | str, patronymic: Column | str) -> Column:
    """Last, first and patronymic joined by single blanks.

    A missing part counts as empty text and its separating blank stays, so a holder
    without a patronymic gets a trailing blank. Parts are not trimmed.
    """
    return F.concat_ws(" ", *[F.coalesce(_c(p), F.lit("")) for p in (last, first, patronymic)])


def minus_day(col: Column | str, days: int = 1) -> Column:
    return _c(col) - F.expr(f"INTERVAL {int(days)} DAY")


def within(earlier: Column | str, later: Column | str, interval: str) -> Column:
    """``later - earlier < interval``, strictly; NULL on either side is false."""
    return F.coalesce(_c(later) < _c(earlier) + F.expr(f"INTERVAL {interval}"), F.lit(False))
