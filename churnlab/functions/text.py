"""Text cleanup expressions for exported customer records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of exported text: space, tab, carriage
# return and the no-break space U+00A0 that spreadsheet exports leave behind.
STRIP_CHARS = " \t\r\u00a0"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim spaces, tabs, carriage returns and U+00A0 from both ends."""
    return F.trim(_col(c), F.lit(STRIP_CHARS))


def customer_key(c: Column | str = "customerID") -> Column:
    """Normalized customer key: trimmed and upper-cased; null when empty."""
    key = F.upper(strip_ws(c))
    return F.when(key != F.lit(""), key)


def canonical(c: Column | str, values: list[str]) -> Column:
    """The vocabulary entry that the trimmed text matches ignoring case, else null."""
    folded = F.lower(strip_ws(c))
    expr = None
    for value in values:
        cond = folded == F.lit(value.lower())
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def vocabulary_positions(columns: dict[str, list[str]]) -> Column:
    """For each column the position (from 0) of the vocabulary entry that :func:`canonical` finds, else null."""
    def known(values: list[str]) -> Column:
        places = {key: i for i, value in enumerate(values) for key in (value, value.lower())}
        return F.create_map(*[F.lit(x) for place in places.items() for x in place])

    # Text that is clean already, as most is, needs no trimming.
    return F.zip_with(F.array(*map(F.col, columns)), F.array(*map(known, columns.values())), lambda text, places: F.coalesce(
        F.try_element_at(places, text), F.try_element_at(places, F.lower(strip_ws(text)))))
