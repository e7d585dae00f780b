"""Date expressions.

Source files write dates as ``M/d/yyyy`` with one or two digits for month and
day. A value is a date only if, once trimmed, it has exactly that shape and
names a real day; anything else (ISO text, ``N/A``, ``2/30/2021``, empty) is
NULL. The shape check comes first because the formatter alone would accept
three-digit months or five-digit years.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy(c: str | Column) -> Column:
    """Parse ``M/d/yyyy`` text into a date, NULL when invalid."""
    text = F.trim(_col(c))
    return F.when(text.rlike(MDY_SHAPE), F.try_to_date(text, "M/d/yyyy"))


def age_in_years(birth: str | Column, on: str) -> Column:
    """Whole years completed between a birth date and the date ``on`` (ISO text)."""
    b = _col(birth)
    ref = F.lit(on).cast("date")
    before_birthday = (F.month(ref) < F.month(b)) | (
        (F.month(ref) == F.month(b)) & (F.dayofmonth(ref) < F.dayofmonth(b))
    )
    return (F.year(ref) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def period_index(year: str | Column, part: str | Column, per_year: int) -> Column:
    """A gap-aware running index of months (``per_year=12``) or quarters (4).

    Consecutive periods differ by exactly one, across year boundaries too, so a
    join on ``index - 1`` finds the immediately preceding period or nothing.
    """
    return _col(year) * per_year + _col(part) - 1
