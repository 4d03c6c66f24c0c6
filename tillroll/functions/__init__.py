"""Column expressions built from Spark's own functions (no Python UDFs)."""

from tillroll.functions.arrays import has_all
from tillroll.functions.prices import PRICE_PATTERN, PRICE_TYPE, parse_price

__all__ = ["has_all", "PRICE_PATTERN", "PRICE_TYPE", "parse_price"]
