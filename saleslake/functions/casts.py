"""Typing of text order, product and customer fields.

The strict forms use ANSI casts, so a malformed value fails the job; the lenient forms
return NULL instead and are used by validation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,2)"


def to_instant(c: Column | str) -> Column:
    """Strictly parse ISO-8601 text with 'Z' or an offset to an instant."""
    return F.to_timestamp(F.col(c) if isinstance(c, str) else c)


def to_quantity(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("int")


def to_price(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast(PRICE_TYPE)


def to_flag(c: Column | str) -> Column:
    """'true'/'false' in any case to boolean; NULL stays NULL."""
    return (F.col(c) if isinstance(c, str) else c).cast("boolean")


def line_value(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times the order's unit price (decimal(21,2)); NULL when either is NULL."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p
