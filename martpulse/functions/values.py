"""Typed reads of the text values that change records carry.

Change records quote every value, so numbers arrive as text and are read with
``try_cast``: a malformed value becomes NULL instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# A money amount as the shop writes it: optional minus, digits, optional point
# with up to two digits.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{0,2})?\z"
# A phone number as stored: exactly eleven ASCII digits.
PHONE_PATTERN = r"^[0-9]{11}\z"
# A whole number: optional sign and ASCII digits.
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"
# A calendar date written yyyy-MM-dd.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(text: Column | str) -> Column:
    """Text as a two-place decimal; NULL when NULL or not a number."""
    return _col(text).try_cast(MONEY)


def whole_number(text: Column | str) -> Column:
    """Text as a BIGINT when it is a whole number, else NULL."""
    c = _col(text)
    return F.when(c.rlike(WHOLE_PATTERN), c.try_cast("bigint"))


def is_money(text: Column | str) -> Column:
    c = _col(text)
    return c.isNotNull() & c.rlike(MONEY_PATTERN)


def iso_date(text: Column | str) -> Column:
    """Text of the form yyyy-MM-dd as a DATE, else NULL."""
    c = _col(text)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def half_up_percent(part: Column, total: Column) -> Column:
    """``part * 100 / total`` rounded half up to one decimal; 0.0 when total is 0.

    Integer arithmetic keeps the rounding exact: floor((2000 p + t) / 2t) / 10.
    """
    p = part.cast("long")
    t = total.cast("long")
    tenths = F.floor((p * 2000 + t) / (t * 2))
    return F.when(t > 0, tenths / F.lit(10.0)).otherwise(F.lit(0.0)).cast("double")
