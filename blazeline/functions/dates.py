"""Month-first date and date-time parsing as native Spark expressions.

Report archives write dates as ``M/D/YY H:MM:SS`` or ``M/D/YYYY H:MM:SS`` with an
optional AM/PM marker. Spark's ``yy`` pattern maps ``99`` to 2099, so the two-digit
year pivot (69-99 -> 19xx, 00-68 -> 20xx) is done explicitly here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blazeline.functions.text import normalize_space

DATETIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4}) (\d{1,2}):(\d{2}):(\d{2})(?: ([AaPp][Mm]))?$"
DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pivot_year(text: Column) -> Column:
    y = text.try_cast("int")
    return (
        F.when(F.length(text) == 2, F.when(y >= 69, y + 1900).otherwise(y + 2000))
        .otherwise(y)
    )


def parse_month_first_timestamp(c: Column | str) -> Column:
    """Parse month-first date-time text to ``timestamp_ntz``; anything else is null.

    Impossible dates (02/30), month 13, hours over 23 (over 12 with AM/PM),
    minutes or seconds over 59, bare dates and words all give null. One
    validating match, then one split into the seven parts.
    """
    t = normalize_space(_col(c))
    parts = F.split(t, "[/: ]")

    def part(i: int) -> Column:
        return F.get(parts, i)

    month, day = part(0).try_cast("int"), part(1).try_cast("int")
    year = _pivot_year(part(2))
    hour, minute, second = part(3).try_cast("int"), part(4).try_cast("int"), part(5).try_cast("int")
    marker = F.upper(F.coalesce(part(6), F.lit("")))
    hour24 = (
        F.when(marker == "", hour)
        .when(hour <= 12, (hour % 12) + F.when(marker == "PM", 12).otherwise(0))
    )
    valid = t.rlike(DATETIME_PATTERN) & (hour24 <= 23) & (minute <= 59) & (second <= 59)
    return F.when(
        valid,
        F.try_make_timestamp_ntz(year, month, day, hour24, minute, second.cast("decimal(8,6)")),
    )


def parse_month_first_date(c: Column | str) -> Column:
    """Parse month-first date text without a time (``M/D/YYYY`` or ``M/D/YY``) to a date."""
    t = normalize_space(_col(c))
    parts = F.split(t, "/")
    ts = F.try_make_timestamp_ntz(
        _pivot_year(F.get(parts, 2)),
        F.get(parts, 0).try_cast("int"),
        F.get(parts, 1).try_cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0).cast("decimal(8,6)"),
    )
    return F.when(t.rlike(DATE_PATTERN), F.to_date(ts))


def start_of_year(c: Column | str) -> Column:
    """1 January of the date's year."""
    return F.trunc(_col(c), "year")
