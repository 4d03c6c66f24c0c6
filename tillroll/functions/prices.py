"""The catalogue price rule.

A price is the product export's text with surrounding white space removed,
read as a decimal only when it is one or more digits optionally followed by a
point and one or two digits.  Anything else ('$89.99', '1,299.00', '1e3',
'12.5.0', 'N/A', blank, null) means "no price".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE_TYPE = DecimalType(18, 2)

# Surrounding white space, then digits with an optional point and one or two
# decimals, captured as group 1.
PRICE_PATTERN = r"^\s*([0-9]+(?:\.[0-9]{1,2})?)\s*$"


def _column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_price(text: str | Column, *, strict: bool = False) -> Column:
    """DECIMAL(18,2) price from price text, null when the text is not a price.

    With ``strict=True`` the query fails on the first non-null text that is
    not a price, naming it, instead of yielding null.
    """
    text = _column(text)
    digits = F.regexp_extract(text, PRICE_PATTERN, 1)
    price = F.when(digits != "", digits.try_cast(PRICE_TYPE))
    if strict:
        price = F.when(
            text.isNotNull() & price.isNull(),
            F.raise_error(F.concat(F.lit("unreadable price text: '"), text, F.lit("'"))),
        ).otherwise(price)
    return price


def as_price(col: str | Column, dtype: str) -> Column:
    """A price column as DECIMAL(18,2): text is parsed by the price rule, numbers are cast."""
    col = _column(col)
    return parse_price(col) if dtype == "string" else col.cast(PRICE_TYPE)
