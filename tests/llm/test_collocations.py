import random
import re
from collections import Counter

import numpy as np
from tests.llm.helpers import ODD

from tillroll.llm import collocations as co

SCHEMA = "text string, lang string, phrase string, count int, n string, word string"


def _table(spark, rows):
    return spark.createDataFrame([(text, lang, "x", 1, "y", "z") for lang, text in rows], SCHEMA)


def _by_counting_everything(rows, min_count, per_language):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            of = counts.setdefault(lang, Counter())
            of.update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    result = []
    for lang, of in counts.items():
        common = {phrase: a for phrase, a in of.items() if len(phrase) > 1 and a >= min_count}
        scored = []
        for phrase, a in common.items():
            longer = (other for other in common if len(other) > len(phrase) and common[other] >= a)
            if any(phrase == other[i : i + len(phrase)] for other in longer for i in range(len(other))):
                continue
            cuts = [(of[phrase[:k]], of[phrase[k:]], k) for k in range(1, len(phrase))]
            score, _, left, right = min((1000 * a * totals[lang] // (l * r), k, l, r) for l, r, k in cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:per_language], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def _rows(count):
    """Texts of few words, so that phrases repeat; made up for the tests."""
    rng = random.Random(8)
    words = ["a", "B", "b", "É", "é", "of", "the", "in", "New", "York", "x y", "the", "of"]
    joins = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "\x0b"]
    text = lambda: "".join(rng.choice(words) + rng.choice(joins) for _ in range(rng.randint(0, 60)))
    return [(rng.choice(["en", "de", "", None, "pt br"]), text()) for _ in range(count)] + [("odd", text) for text in ODD]


def test_ranking_agrees_with_counting_every_phrase(spark):
    rows = _rows(300)
    found = co.collocations(_table(spark, rows), min_count=5, per_language=40)
    assert sorted(map(tuple, found.collect())) == _by_counting_everything(rows, 5, 40)


def test_a_full_filter_gives_the_same_counts(spark, monkeypatch):
    rows = _rows(120)
    monkeypatch.setattr(co, "_frequent_parts", lambda parts: np.full(co.FILTER_BITS // 64, -1))
    found = co.collocations(_table(spark, rows), min_count=3, per_language=1000)
    assert sorted(map(tuple, found.collect())) == _by_counting_everything(rows, 3, 1000)


def test_tries_burst_and_write_whole_subtrees(monkeypatch):
    monkeypatch.setattr(co, "BURST", 2)
    trie = co.PhraseTrie()
    phrases = ["a b", "a b c", "a c", "a c d", "a d e f g", "b", "a b c"]
    trie.add("en", phrases, [1, 2, 3, 4, 5, 6, 7])
    assert next(trie.runs(1)) == ("en", "a", ["b", "b c", "c", "c d", "d e f g"], [1, 9, 3, 4, 5])
    assert list(trie.runs(0)) == [("en", "b", [""], [6])] and list(trie.runs(0)) == []


def test_nothing_frequent(spark):
    assert co.collocations(_table(spark, [("en", "a b c")]), min_count=2).count() == 0
    assert co.collocations(_table(spark, [("en", "a b c")]).limit(0)).count() == 0
