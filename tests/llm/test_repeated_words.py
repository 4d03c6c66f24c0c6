import random

import numpy as np
import pytest
from tests.llm.helpers import LONG, ODD, by_id, documents

from tillroll.llm.periodic_runs import PRIME, find_runs, repeated_words, transform


def _all_runs(words):
    """Every run as (first word, word after the last, period), by comparing words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i - start + period >= max(6, 4 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end, period) for (start, end), period in found.items())


def test_transform_multiplies_polynomials():
    rng = np.random.default_rng(3)
    for size in (4, 64, 256, 8192):
        a, b = (rng.integers(0, PRIME, size // 2) for _ in range(2))
        rows = np.zeros((2, size))
        rows[:, : size // 2] = a, b
        rows -= np.rint(rows / PRIME) * PRIME
        left, right = transform(rows)
        products = (left.astype(object) * right.astype(object)) % PRIME
        back = transform(np.array([products - PRIME * (products > PRIME // 2)], float), inverse=True)[0]
        places = rng.integers(0, size - 1, 20)
        for k in places.tolist():
            lo, hi = max(0, k - size // 2 + 1), min(k, size // 2 - 1)
            expected = sum(int(a[i]) * int(b[k - i]) for i in range(lo, hi + 1)) * size % PRIME
            assert int(back[k]) % PRIME == expected


def test_runs_agree_with_comparing_words_at_every_distance():
    rng = random.Random(7)
    for _ in range(400):
        texts = []
        for _ in range(rng.randint(1, 4)):
            size, different = rng.choice([0, 1, 5, 6, 7, 20, 60, 400]), rng.choice([1, 2, 3, 20])
            words = [rng.randrange(different) for _ in range(size)]
            if size and rng.random() < 0.7:
                at, end = rng.randrange(size), rng.randint(0, size)
                period = rng.randint(1, max(1, (size - at) // 3))
                for i in range(at, end):
                    words[i] = words[at + (i - at) % period]
            texts.append(words)
        starts = np.cumsum([0, *map(len, texts)])
        found = find_runs(np.array(sum(texts, []), np.int64), starts)
        expected = [
            (int(starts[n]) + n + start, int(starts[n]) + n + end, period)
            for n, words in enumerate(texts)
            for start, end, period in _all_runs(words)
        ]
        assert sorted(zip(found.start.tolist(), found.end.tolist(), found.period.tolist())) == sorted(expected)


@pytest.mark.parametrize("period", [1, 977, 20_000])
def test_runs_of_very_long_texts(period):
    words = np.random.default_rng(1).integers(0, 1 << 40, 100_000)
    _, words = np.unique(words, return_inverse=True)
    words[10_000:] = words[10_000 + np.arange(90_000) % period]
    found = find_runs(words, np.array([0, len(words)]))
    assert [tuple(map(int, run)) for run in zip(*found)] == [(10_000, 100_000, period)]


def test_rows_of_odd_texts(spark):
    texts = [*ODD, "no run here", "x " + "a b " * 4 + "y", "c c c c c c", "A a a a a a a", "d d d d d d e e e e e e"]
    found = by_id(repeated_words(documents(spark, texts)))
    assert len(found) == len(texts)
    for n, text in enumerate(texts):
        words = (text or "").split()
        if len(words) < 1000:
            runs = [(start, end - start, period) for start, end, period in _all_runs(words)]
            assert [tuple(run) for run in found[n].runs] == runs
    assert found[6].strongest.asDict() == {"start": 0, "length": LONG.count("word"), "period": 1} and found[6].collapsed == "word"
    after = len(ODD)
    assert found[after].strongest is None and found[after].collapsed == "no run here"
    assert found[after + 1].collapsed == "x a b y" and found[after + 1].strongest.period == 2
    assert found[after + 3].collapsed == "A a"
    assert found[after + 4].strongest.start == 0 and found[after + 4].collapsed == "d e"


def test_repeated_and_null_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, None)], "doc_id long, text string")
    found = repeated_words(rows).collect()
    assert sorted(row.collapsed for row in found) == ["", "a", "a", "b"]
    assert repeated_words(rows.limit(0)).count() == 0
