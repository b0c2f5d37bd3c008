"""Built-in column expressions used across the library.

All of these compile to JVM expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal id: digits only, leading zeros allowed.
DECIMAL_PATTERN = r"^[0-9]+$"


def as_date(value: str | dt.date | Column | None) -> Column:
    """A date literal or column; ``None`` means today's date on the driver's session clock."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.to_date(F.lit(value))


def ymd(date_col: Column) -> Column:
    """``year*10000 + month*100 + day`` as an integer."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def age_on(birth_date: Column, as_of: str | dt.date | Column | None = None) -> Column:
    """Age in completed years on ``as_of``.

    The difference of the ``ymd`` numbers, floored to whole ten-thousands, is
    the count of birthdays passed.  A 29 February birthday is reached on
    1 March in common years, and a birth date after ``as_of`` gives a
    negative age.
    """
    diff = ymd(as_date(as_of)) - ymd(birth_date)
    return F.floor(diff / F.lit(10000)).cast("int")


def is_decimal(text: Column) -> Column:
    """True when ``text`` is a decimal integer that fits in a bigint."""
    return text.rlike(DECIMAL_PATTERN) & text.try_cast("long").isNotNull()


def parse_decimal(text: Column) -> Column:
    """``text`` as a bigint, or null when it is not a decimal integer."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("long"))


def label(first_name: Column, state: Column) -> Column:
    """``first_name:state``; a missing part counts as empty text."""
    return F.concat(F.coalesce(first_name, F.lit("")), F.lit(":"), F.coalesce(state, F.lit("")))


def pair_key_text(user_a: Column, user_b: Column) -> Column:
    """The text key ``a,b`` of a pair, in plain decimal."""
    return F.concat_ws(",", user_a.cast("string"), user_b.cast("string"))
