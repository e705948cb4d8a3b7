"""Parsing of source prices and conversion to integer cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, when

# A decimal number with optional sign and exponent. A plain cast would also accept "12f", "0x1p3" and "NaN".
DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def parse_price(text: Column) -> Column:
    """Parse ``text`` as a finite 32-bit float, returning null if it is invalid."""
    price = text.try_cast("float")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(price) < float("inf")), price)


def cents(price: Column) -> Column:
    """Round a positive price half up to integer cents. Cents sum exactly, so rankings avoid floating-point error."""
    return floor(price.cast("double") * 100 + 0.5)
