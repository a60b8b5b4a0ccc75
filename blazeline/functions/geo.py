"""Point-of-origin coordinate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def degrees_minutes(deg: Column | str, minutes: Column | str, west: bool = False) -> Column:
    """Decimal degrees from degree and minute fields.

    A minute value of 60 or more is treated as unknown, which nulls the coordinate.
    With ``west`` the result is always negative: ``-|deg| - min/60``.
    """
    d, m = _col(deg), _col(minutes)
    m_ok = F.when(m < 60, m)
    if west:
        return -F.abs(d) - m_ok / 60
    return d + m_ok / 60


def force_west(c: Column | str) -> Column:
    """Make a longitude negative whatever its recorded sign."""
    return -F.abs(_col(c))


def dms_text_to_degrees(c: Column | str) -> Column:
    """Unsigned decimal degrees from degree-minute-second text.

    The text is split at each run of non-digit characters into at most four pieces;
    the first three must be non-empty digit strings. Hemisphere letters, signs and
    fractional seconds are dropped: ``120-15-36.9 W`` gives 120.26, ``-120 15 36``
    and ``45.5`` give null.
    """
    pieces = F.split(_col(c), r"[^0-9]+", 4)
    d, m, s = (F.get(pieces, i) for i in range(3))
    ok = (F.size(pieces) >= 3) & (F.length(d) > 0) & (F.length(m) > 0) & (F.length(s) > 0)
    return F.when(
        ok,
        d.try_cast("double") + m.try_cast("double") / 60 + s.try_cast("double") / 60 / 60,
    )


def pair_is_usable(lat: Column | str, lon: Column | str) -> Column:
    """True only when both coordinates are present and non-zero."""
    la, lo = _col(lat), _col(lon)
    return la.isNotNull() & lo.isNotNull() & (la != 0) & (lo != 0)


def clean_coordinate_pair(lat: Column | str, lon: Column | str) -> tuple[Column, Column]:
    """Null both coordinates unless both are present and non-zero; never half a pair."""
    ok = pair_is_usable(lat, lon)
    return F.when(ok, _col(lat)), F.when(ok, _col(lon))
