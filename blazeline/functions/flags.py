"""Flag decoding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_flag(c: Column | str, true_value: str, false_value: str) -> Column:
    """Two-valued code to boolean (``Y``/``N``, ``C``/``S``); other text and null give null."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x == true_value, F.lit(True)).when(x == false_value, F.lit(False))


def decode_marker(c: Column | str, marker: str = "X") -> Column:
    """``marker`` is true, any other text false, and null stays null."""
    x = F.col(c) if isinstance(c, str) else c
    return x == F.lit(marker)
