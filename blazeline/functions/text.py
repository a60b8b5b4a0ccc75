"""Text cleaning expressions for identifiers and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed, carriage
# return, space, next line, no-break space, ogham space mark, en quad through hair
# space (U+2000-U+200A), line separator, paragraph separator, narrow no-break space,
# medium mathematical space and ideographic space. Spark's trim() removes only the
# ASCII space; btrim() with this set trims them all without a regular expression.
UNICODE_WHITE_SPACE = ("\t\n\u000b\f\r \u0085\u00a0\u1680"
                       + "".join(chr(c) for c in range(0x2000, 0x200B))
                       + "\u2028\u2029\u202f\u205f\u3000")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_space(c: Column | str) -> Column:
    """Trim Unicode white space at both ends; inner spacing is kept."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITE_SPACE))


def normalize_name(c: Column | str) -> Column:
    """Upper-case with full Unicode case mapping, then trim."""
    return normalize_space(F.upper(_col(c)))


def strip_leading_zeros(c: Column | str) -> Column:
    """Drop leading '0' characters; an all-zero number becomes the empty string."""
    return F.regexp_replace(_col(c), r"^0+", "")


def incident_id(ts: Column | str, number: Column | str, name: Column | str) -> Column:
    """Cross-layout incident id ``year_number_NAME``.

    ``ts`` is a parsed date or timestamp. Each part that is null (including a date
    that failed to parse) is written as the text ``NA``, so the id is never null.
    """
    year = F.year(_col(ts)).cast("string")
    parts = [year, normalize_space(number), normalize_name(name)]
    return F.concat_ws("_", *[F.coalesce(p, F.lit("NA")) for p in parts])
