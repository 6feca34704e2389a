"""Column expressions shared by the jobs: text cleanup, number parsing, log parsing."""

from churnlab.functions.text import canonical, customer_key, strip_ws
from churnlab.functions.numbers import nan_to_null, parse_plain_number

__all__ = ["canonical", "customer_key", "strip_ws", "nan_to_null", "parse_plain_number"]
