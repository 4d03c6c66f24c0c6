import hashlib
import random

import pytest
from tests.llm.helpers import ODD, documents

from tillroll.llm import simhash, storage
from tillroll.llm.components import connected_components
from tillroll.llm.exact_dedup import UPPER, drop_exact_duplicates, exact_duplicates, refined
from tillroll.llm.storage import stored
from tests.llm.helpers import by_id


def _plain(text):
    return (text or "").translate(str.maketrans(UPPER, UPPER.lower()))


def test_exact_duplicates_agree_with_comparing_all_texts(spark):
    texts = [*ODD, "É", "é", "same start " * 10 + "a", "same start " * 10 + "b", "same start " * 10 + "B"]
    found = by_id(exact_duplicates(documents(spark, texts), hash_all=True))
    for n, text in enumerate(texts):
        group = [m for m, other in enumerate(texts) if _plain(other) == _plain(text)]
        row = found[n]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), n == max(group))
        assert row.digest == hashlib.sha256(_plain(text).encode()).hexdigest()


def test_full_hash_only_where_earlier_steps_leave_company(spark):
    found = by_id(exact_duplicates(documents(spark, ["alone in length", "abc", "xyz", "pair", "PAIR"])))
    assert [found[n].digest is None for n in range(5)] == [True, True, True, False, False]


@pytest.mark.parametrize("hash_all", [False, True])
def test_length_and_prefix_decide_which_texts_are_compared(spark, hash_all):
    texts = ["alone in length", "abc", "xyz", "pair", "PAIR", "same start, end a", "same start, end b"]
    steps = refined(documents(spark, texts), id_col="doc_id", text_col="text", prefix_chars=10, hash_all=hash_all)
    assert {n: row.in_company for n, row in by_id(steps, "id").items()} == {n: n > 2 for n in range(7)}
    # One join for each step before the full hash.
    assert steps._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2


def test_dropping_exact_duplicates_keeps_columns(spark):
    docs = documents(spark, ["a", "A", None, ""])
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {1, 3}
    assert drop_exact_duplicates(docs.limit(0)).count() == 0


def test_rows_of_common_and_rare_groups_get_their_facts(spark, monkeypatch):
    monkeypatch.setattr(storage, "COMMON_GROUPS", 4)
    rows = stored(spark.createDataFrame([(n, "common" if n < 9 else f"rare {n // 2}") for n in range(16)], "id long, key string"), "rows")
    facts = stored(rows.groupBy("key").count().withColumnRenamed("count", "size").where("size > 1"), "facts")
    found = storage.with_group_facts(rows, facts, "key")
    assert {row.id: row.size for row in found.collect()} == {n: 9 if n < 9 else None if n == 9 else 2 for n in range(16)}
    assert found.count() == 16


@pytest.mark.parametrize("drop", [drop_exact_duplicates, simhash.drop_near_duplicates])
def test_one_row_of_each_group_stays_whatever_its_id(spark, drop):
    same, other, third = (f"{word} " * 9 for word in ("same", "other", "third"))
    rows = [(1, same), (1, same), (2, other), (2, third), (3, other), (1, other), (None, same), (None, "alone"), (None, "alone")]
    kept = drop(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(row.text for row in kept) == sorted([same, other, third, "alone"])
    assert {row.doc_id for row in kept if row.text == same} == {1}


def test_anchors_cover_every_near_pair():
    rng = random.Random(1)
    near = simhash.anchor_offsets(22, 2)
    home = simhash.anchor_offsets(simhash.CODE_BITS, 1)
    for _ in range(2000):
        a = rng.getrandbits(22)
        b = a ^ (1 << rng.randrange(22) if rng.random() < 0.9 else 0)
        anchor = a ^ home[simhash._syndrome(a)][0]
        assert anchor in {b ^ offset for offset in near[simhash._syndrome(b)]}


def test_near_fingerprints_agree_with_comparing_all(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) - (1 << 63) for _ in range(150)}
    for base in list(prints)[:60]:
        flipped = base
        for bit in rng.sample(range(63), rng.randint(1, 6)):
            flipped ^= 1 << bit
        prints.add(flipped)
    expected = {
        (a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4
    }
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    assert {tuple(row) for row in simhash.near_fingerprints(table, 4).collect()} == expected


def test_copies_of_fingerprints_are_not_broadcast(spark):
    small = spark.range(20).withColumnRenamed("id", "fingerprint")
    plan = simhash.near_fingerprints(small, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_of_odd_texts(spark):
    found = by_id(simhash.near_duplicates(documents(spark, ODD)))
    assert len(found) == len(ODD)
    assert {found[n].component_id for n in (0, 1, 2)} == {0} and found[0].fingerprint == "0" * 16
    assert found[3].component_id == found[4].component_id == 3
    assert found[8].component_id == 7
    assert int(found[7].fingerprint, 16) == simhash.fingerprint(ODD[7])
    assert simhash.near_duplicates(documents(spark, ODD).limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    edges = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {row.node: row.component for row in found} == (
        {n: 0 for n in range(1, 41)} | {n: 100 for n in range(101, 130)} | {201: 200}
    )
