"""Array tests."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_all(array: str | Column, values: Iterable[str | Column]) -> Column:
    """True when ``array`` contains every one of ``values``; false otherwise, never null."""
    array = F.col(array) if isinstance(array, str) else array
    tests = [F.coalesce(F.array_contains(array, v), F.lit(False)) for v in values]
    if not tests:
        return F.lit(True)
    return reduce(lambda a, b: a & b, tests)
