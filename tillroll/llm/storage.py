"""Intermediate tables in the folder that every executor shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import fresh_name, fresh_path

#: Groups that hold more than this part of all rows count as common, so there are never more of them.
COMMON_GROUPS = 1000


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a DataFrame once under the shared folder and read it back.

    Later reads start from the files, so a lost executor costs one file read
    and not a recomputation of everything before.
    """
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents, written with a number of their own for every row, and the name of that column.

    Ids can be null or repeated; the number tells any two rows apart, and since
    it is stored, every later read finds it on the same row.
    """
    row_col = fresh_name("row")
    numbered = docs.withColumn(row_col, F.monotonically_increasing_id())
    return stored(numbered, "keyed-rows", compression="zstd"), row_col


def without_rows(rows: DataFrame, dropped: DataFrame, row_col: str) -> DataFrame:
    """The rows of ``keyed_rows`` whose number is not in ``dropped``, without their numbers.

    The numbers are written first, so that Spark knows their size and only
    moves the texts when the list is too long to broadcast.
    """
    return rows.join(stored(dropped.select(row_col), "dropped-rows"), row_col, "left_anti").drop(row_col)


def with_group_facts(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Every row of a stored table with the facts of its group, null where there are none.

    ``facts`` has one stored row for each ``key``, with the group's ``size``.
    Rows of the few common groups stay where they are and get their facts by
    broadcast, so that no task receives all rows of a large group.
    """
    common = F.broadcast(facts.where(F.col("size") > rows.count() / COMMON_GROUPS))
    others = rows.join(common.select(key), key, "left_anti")
    return rows.join(common, key).unionByName(others.join(facts, key, "left"))
