"""Next-in-sequence: each row with values of the following row of its key.

A plain ``lead`` over ``Window.partitionBy(key)`` sorts every key's rows in
one task.  When one customer holds a large share of all purchases (a reseller
account), that task would hold a large share of the data.  ``with_next``
therefore splits the rows of heavy keys into ordered chunks:

1. Count rows per key (combined map-side) and keep the keys with more than
   ``split_rows`` rows.  Of N rows at most N / split_rows keys can be that
   heavy, so this list stays small and is joined by broadcast.
2. Give each row of a heavy key a chunk id made of ``chunk`` expressions
   that never decrease along the ordering (for purchases: the day and a
   block of transaction ids).  Light keys have a single chunk.
3. Run ``lead`` over ``(key, chunk)`` groups.  Only the last row of each
   heavy chunk is left without a successor.
4. Take the first row of every heavy chunk (an aggregation over heavy rows
   only), find the next chunk's first row with a window over that small
   table, and join it to the chunk's last row.  The window output is
   already partitioned by the join key, so only the small side moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Purchase order within a customer: purchase day (unknown days first), then
# transaction id, then arrival time, then product name so that records tied
# on all three still have one order.
PURCHASE_ORDER = ("transaction_date", "transaction_id", "received_at", "product_name")

# Keys with more rows than this are split.
SPLIT_ROWS = 1_000_000
# Transaction ids per chunk of a heavy customer's day.
ID_BLOCK = 1 << 20


def purchase_chunks(id_block: int = ID_BLOCK) -> list[Column]:
    """Chunk ids for purchase histories: day number (unknown days first), then id block."""
    return [
        F.coalesce(F.unix_date("transaction_date"), F.lit(-(2**31))).cast("long"),
        F.floor(F.col("transaction_id") / F.lit(id_block)).cast("long"),
    ]


def _zero_for(dtype: str) -> Column:
    if dtype in ("string", "binary"):
        return F.lit("")
    if dtype == "date":
        return F.lit("1970-01-01").cast("date")
    if dtype == "timestamp":
        return F.lit(0).cast("timestamp")
    if dtype == "boolean":
        return F.lit(False)
    return F.lit(0).cast(dtype)


def heavy_keys(df: DataFrame, key: str, split_rows: int = SPLIT_ROWS) -> DataFrame:
    """The keys with more than ``split_rows`` rows, in one column ``heavy_key``; a null key counts as one."""
    counts = df.groupBy(F.col(key).alias("heavy_key")).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") > F.lit(split_rows)).select("heavy_key")


def with_next(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    *,
    prefix: str = "next_",
    chunk: Sequence[Column] | None = None,
    split_rows: int = SPLIT_ROWS,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``columns``: its value on the next row of the same key.

    Rows are ordered by ``order``, each ascending with nulls first.  Rows with
    a null ``key`` form one group of their own.  The last row of a group gets
    nulls.  ``chunk`` gives expressions that never decrease along ``order``
    and are never null; with it, heavy keys (see :func:`heavy_keys`) are
    processed in parallel chunks (see the module notes).  Without it this is
    a plain window ``lead``.
    """
    order = list(order)
    columns = list(columns)
    sort = [F.col(c).asc_nulls_first() for c in order]
    outputs = [prefix + c for c in columns]

    if chunk is None:
        w = Window.partitionBy(key).orderBy(*sort)
        return df.select("*", *[F.lead(c).over(w).alias(o) for c, o in zip(columns, outputs)])

    dtypes = dict(df.dtypes)
    heavy = heavy_keys(df, key, split_rows).withColumn("_heavy", F.lit(True))
    marked = df.join(F.broadcast(heavy), F.col(key).eqNullSafe(F.col("heavy_key")), "left")
    is_heavy = F.col("_heavy").isNotNull()
    chunk_names = [f"_chunk{i}" for i in range(len(chunk))]
    flagged = marked.select(
        *df.columns,
        is_heavy.alias("_heavy"),
        F.coalesce(F.col(key), _zero_for(dtypes[key])).alias("_k"),
        F.col(key).isNull().alias("_k_null"),
        *[F.when(is_heavy, expr).otherwise(F.lit(0)).cast("long").alias(n) for expr, n in zip(chunk, chunk_names)],
    )
    group = ["_k", "_k_null", *chunk_names]

    w = Window.partitionBy(*group).orderBy(*sort)
    stepped = flagged.select(
        "*",
        F.lead(F.lit(True)).over(w).alias("_has_next"),
        *[F.lead(c).over(w).alias("_n_" + o) for c, o in zip(columns, outputs)],
    )

    head_fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    head_fields += [F.col(c).alias(f"v{j}") for j, c in enumerate(columns)]
    heads = (
        flagged.where(F.col("_heavy"))
        .groupBy(*group)
        .agg(F.min(F.struct(*head_fields)).alias("_head"))
    )
    chunk_order = Window.partitionBy("_k", "_k_null").orderBy(*chunk_names)
    following = heads.select(*group, F.lead("_head").over(chunk_order).alias("_following")).select(
        *group, *[F.col("_following")[f"v{j}"].alias("_f_" + o) for j, o in enumerate(outputs)]
    )

    joined = stepped.join(following, group, "left")
    return joined.select(
        *df.columns,
        *[
            F.when(F.col("_has_next").isNotNull(), F.col("_n_" + o)).otherwise(F.col("_f_" + o)).alias(o)
            for o in outputs
        ],
    )
