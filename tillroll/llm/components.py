"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns ``a`` and ``b``) to the smallest node it can reach.

    Each round hooks a node's larger neighbours to its smallest one, then its
    smaller neighbours too, which halves long chains; only minima are gathered
    per node, so a node with very many links needs no memory for them.  The
    edges are written after every round.  Nulls, loops and repeated edges are
    ignored.  Returns ``node`` and ``component``; nodes without links to
    others are absent.
    """
    links = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    state = _state(links)
    while state[0]:
        links = stored(_hook_smaller(_hook_larger(links)), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(links: DataFrame) -> tuple:
    """A count and checksum that only change while edges do."""
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
    return tuple(row)


def _hook_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _hook_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least")).distinct()
