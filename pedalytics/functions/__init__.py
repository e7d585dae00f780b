"""Shared column expressions. Every function returns a built-in Spark Column."""

from pedalytics.functions.dates import age_in_years, parse_mdy, period_index
from pedalytics.functions.money import (
    REVENUE,
    exact_sum,
    line_revenue,
    parse_income,
    round_revenue,
)
from pedalytics.functions.text import (
    base_product,
    collapse_spaces,
    normalize_email,
    order_key,
    standardize_name_part,
)

__all__ = [
    "REVENUE",
    "age_in_years",
    "base_product",
    "collapse_spaces",
    "exact_sum",
    "line_revenue",
    "normalize_email",
    "order_key",
    "parse_income",
    "parse_mdy",
    "period_index",
    "round_revenue",
    "standardize_name_part",
]
