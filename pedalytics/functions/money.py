"""Money expressions: list-price revenue, exact sums and income parsing.

Prices are ``decimal(18,4)``; revenue is computed in decimals end to end so
that sums are exact and do not depend on the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REVENUE = "decimal(22,4)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity: str | Column = "OrderQuantity", price: str | Column = "ProductPrice") -> Column:
    """Quantity times list price; NULL when either is NULL."""
    return _col(quantity).cast("decimal(10,0)") * _col(price)


def exact_sum(c: str | Column, empty_zero: bool = True) -> Column:
    """Exact decimal sum as ``decimal(22,4)``; 0 (or NULL) over no values."""
    total = F.sum(_col(c)).cast(REVENUE)
    return F.coalesce(total, F.lit(0).cast(REVENUE)) if empty_zero else total


def round_revenue(total: Column) -> Column:
    """Round half up to cents, then half up to a whole number, as ``decimal(18,0)``.

    The two steps are kept on purpose: 10.496 becomes 10.50 and then 11.
    """
    return F.round(F.round(total, 2), 0).cast("decimal(18,0)")


def parse_income(c: str | Column) -> Column:
    """Annual income text (``$60,000``, ``60000``) to a whole number, else NULL.

    The text is trimmed, one optional leading ``$`` and every comma removed;
    the rest must be digits only.
    """
    text = F.regexp_replace(F.regexp_replace(F.trim(_col(c)), r"^\$", ""), ",", "")
    return F.when(text.rlike(r"^[0-9]+$"), text.cast("decimal(38,0)"))
