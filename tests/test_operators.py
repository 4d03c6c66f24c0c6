"""Join, ranking and preview operators on rows built here."""

import contextlib
import io

from pyspark.sql import functions as F

from tests.helpers import bag
from tillroll.operators.ranking import preview, top_per_group, with_rank
from tillroll.plans.table_ops import join_inner


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_top_per_group_keeps_ties_and_rank_gaps(spark):
    df = spark.createDataFrame(
        [("n", "a", 5), ("n", "b", 5), ("n", "c", 3), ("n", "d", 2), ("s", "e", 1), (None, "f", 4), (None, "g", 4)],
        "g string, item string, n long",
    )
    ranked = {(r.g, r.item): r.rank for r in with_rank(df, "g", F.col("n").desc()).collect()}
    assert ranked[("n", "a")] == ranked[("n", "b")] == 1 and ranked[("n", "c")] == 3 and ranked[("n", "d")] == 4
    top2 = top_per_group(df, "g", F.col("n").desc(), 2)
    assert bag(top2.collect()) == bag([("n", "a", 5), ("n", "b", 5), ("s", "e", 1), (None, "f", 4), (None, "g", 4)])


def test_preview_is_ordered_and_bounded(spark):
    df = spark.createDataFrame([(i, None if i % 5 == 0 else f"n{i % 3}") for i in range(50)], "id long, name string")
    rows = preview(df, [F.col("name").asc_nulls_first(), F.col("id").desc()], 7).collect()
    assert len(rows) == 7
    assert [r.name for r in rows] == [None] * 7
    assert [r.id for r in rows] == [45, 40, 35, 30, 25, 20, 15]
