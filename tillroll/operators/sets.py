"""Per-key sets of distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_sets(df: DataFrame, key: str = "customer_id", item: str = "product_name", *, name: str = "products") -> DataFrame:
    """One row per ``key`` value (null is a group) with the sorted distinct non-null ``item`` values.

    Sorting is by code point; a group whose items are all null gets an empty
    array.  The set is merged map-side, so a key's state never exceeds its
    number of distinct items.
    """
    return df.groupBy(key).agg(F.array_sort(F.collect_set(item)).alias(name))
