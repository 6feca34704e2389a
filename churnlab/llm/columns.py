"""Column expressions for text shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_ascii(text: Column) -> Column:
    """Text without ASCII white space at either end; only texts that have some pay for the search."""
    some = (F.ascii(text) <= 32) | (F.ascii(F.substring(text, -1, 1)) <= 32)
    return F.when(some, F.btrim(text, F.lit(WHITE_SPACE))).otherwise(text)


def lower_ascii(text: Column) -> Column:
    """Text with A to Z, and no other letters, in lower case."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
