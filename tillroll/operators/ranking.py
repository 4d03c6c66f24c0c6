"""Ranking within groups, per-group top-k and ordered previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, group: Sequence[str] | str, order: Sequence[Column] | Column, *, name: str = "rank") -> DataFrame:
    """Add ``name``: 1 plus the number of rows of the group that sort strictly before (ties share, gaps follow)."""
    group = [group] if isinstance(group, str) else list(group)
    order = [order] if isinstance(order, Column) else list(order)
    return df.withColumn(name, F.rank().over(Window.partitionBy(*group).orderBy(*order)))


def top_per_group(df: DataFrame, group: Sequence[str] | str, order: Sequence[Column] | Column, k: int = 1, *, keep_rank: bool = False, name: str = "rank") -> DataFrame:
    """Rows ranked at most ``k`` within their group, keeping every row tied at the cut.

    The rank is compared with a literal straight after the window, so Spark
    plans a group limit on both sides of the shuffle: each task forwards only
    its best rows per group, whatever the group's size.
    """
    ranked = with_rank(df, group, order, name=name).where(F.col(name) <= F.lit(k))
    return ranked if keep_rank else ranked.drop(name)


def preview(df: DataFrame, order: Sequence[Column] | Column, n: int = 20) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` (a global top-n, never a full sort to one task)."""
    order = [order] if isinstance(order, Column) else list(order)
    return df.orderBy(*order).limit(n)
