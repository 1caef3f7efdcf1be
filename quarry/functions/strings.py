"""Formatting transforms on text and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_padded(value: Column | str, width: int = 5) -> Column:
    """Decimal digits of an integer left-padded with zeros to at least ``width`` digits.

    Longer values are left whole (``lpad`` would cut them).
    """
    v = _col(value)
    return F.when(v.isNotNull(), F.format_string(f"%0{width}d", v.cast("bigint")))


def fixed_decimals(value: Column | str, places: int = 2, suffix: str = "") -> Column:
    """A number written with exactly ``places`` decimals, followed by ``suffix``; NULL stays
    NULL."""
    v = _col(value)
    return F.when(v.isNotNull(), F.format_string(f"%.{places}f{suffix}", v.cast("double")))


def upper(value: Column | str) -> Column:
    """Unicode upper case (é becomes É)."""
    return F.upper(_col(value))


def reversed_text(value: Column | str) -> Column:
    """Characters in reverse order."""
    return F.reverse(_col(value))
