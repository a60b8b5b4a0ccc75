"""Numeric reading and unit conversion expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blazeline.functions.text import normalize_space

# Square kilometres per acre, as the harmonized table has always used it.
KM2_PER_ACRE = 0.00404686

# Factors from the area units of the 2002-2013 layout to square kilometres.
# Units compare exactly; any other spelling converts to null.
KM2_PER_UNIT = {
    "ACRES": 0.00404686,
    "HECTARES": 0.01,
    "SQ MILES": 2.58999,
    "SQ KM": 1.0,
}

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_number(c: Column | str) -> Column:
    """Read trimmed decimal text as a double; other text (``1,200``, ``NA``, words) is null."""
    t = normalize_space(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def lenient_whole_number(c: Column | str) -> Column:
    """Read trimmed decimal text as a bigint when it is a whole number, else null."""
    t = normalize_space(_col(c))
    d = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(38,10)"))
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def truncate_toward_zero(c: Column | str) -> Column:
    """Drop the fractional part, keeping the sign: 2.7 -> 2, -2.7 -> -2."""
    x = _col(c)
    return x - (x % 1)


def acres_to_km2(c: Column | str) -> Column:
    return _col(c) * F.lit(KM2_PER_ACRE)


def area_to_km2(value: Column | str, unit: Column | str) -> Column:
    """Convert an area to km2 from its stated unit; unknown or null units give null."""
    v, u = _col(value), _col(unit)
    expr = None
    for name, factor in KM2_PER_UNIT.items():
        expr = (F.when(u == name, v * F.lit(factor)) if expr is None
                else expr.when(u == name, v * F.lit(factor)))
    return expr


def is_convertible_unit(unit: Column | str) -> Column:
    return _col(unit).isin(*KM2_PER_UNIT)


def greatest_present(*cols: Column | str) -> Column:
    """Largest of the values, skipping nulls; null only if all are null."""
    return F.greatest(*[_col(c) for c in cols])


def zero_to_null(c: Column | str) -> Column:
    """Treat a zero as unknown."""
    x = _col(c)
    return F.when(x != 0, x)
