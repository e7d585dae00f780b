"""Text expressions: base product names, order keys, e-mails and display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_product(name: str | Column = "ProductName") -> Column:
    """Text before the first space, or the whole name when it has none."""
    return F.substring_index(_col(name), " ", 1)


def order_key(order_number: str | Column = "OrderNumber") -> Column:
    """Normalised order number: trimmed and upper-cased (``'so123 '`` is ``SO123``)."""
    return F.upper(F.trim(_col(order_number)))


def normalize_email(email: str | Column = "EmailAddress") -> Column:
    """Trimmed, lower-cased address; NULL for NULL or empty."""
    text = F.lower(F.trim(_col(email)))
    return F.when(text != "", text)


# A part is "shouting" when all of its letters are upper case and there are
# at least two of them; letters without case (such as Chinese) do not count
# as upper case, so such names are never recased.
_SHOUTING = r"^[^\p{L}]*(\p{Lu}[^\p{L}]*){2,}$"
# Word starts for recasing: the start of the part, or after space, hyphen or apostrophe.
_WORD_SPLIT = r"(?<=[ '\-])"


def collapse_spaces(c: str | Column) -> Column:
    """Turn runs of white space into one space, then trim the ends."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def standardize_name_part(c: str | Column, recase: bool = True) -> Column:
    """Clean one name part; recase it when it is shouting and ``recase`` is set.

    Recasing upper-cases each letter that starts the part or follows a space,
    hyphen or apostrophe, and lower-cases every other letter.
    """
    text = collapse_spaces(c)
    if not recase:
        return text
    pieces = F.split(text, _WORD_SPLIT)
    titled = F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))),
        "",
    )
    return F.when(text.rlike(_SHOUTING), titled).otherwise(text)
