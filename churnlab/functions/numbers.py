"""Numeric parsing expressions that never throw under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlab.functions.text import _col, strip_ws

# An optional sign, digits, and optionally a point followed by digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_plain_number(c: Column | str) -> Column:
    """Exported text to double: trimmed plain decimals parse, anything else is null.

    Blank text, thousands separators, 'NaN', 'N/A', '1d' and other junk give
    null, so the result is never NaN or infinite.
    """
    text = strip_ws(c)
    return F.when(text.rlike(PLAIN_NUMBER), text.cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """Double column with NaN turned into null (NaN would poison avg and max)."""
    col = _col(c)
    return F.when(~F.isnan(col), col)
