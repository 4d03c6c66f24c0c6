import math
import os
from itertools import product

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tests.llm.helpers import LONG, ODD, by_id, documents
from tokenizers import Tokenizer

from tillroll.llm import bpe, decontaminate, language, scoring

ENGLISH = "the weather this morning was cold and the children stayed at home with their mother and father "
GERMAN = "das wetter war heute morgen kalt und die kinder blieben zu hause bei ihrer mutter und ihrem vater "


def test_forward_recursion_agrees_with_summing_over_all_paths():
    rng = np.random.default_rng(3)
    chain = scoring.Chain(rng.dirichlet(np.ones(2)), rng.dirichlet(np.ones(2), 2), rng.dirichlet(np.ones(4), 2).T)
    tokens, starts = np.array([1, 3, 0, 2, 2, 0]), np.array([0, 3, 5, 6])
    for at, found in enumerate(scoring.forward(chain, tokens, starts)):
        seen = tokens[starts[at] : starts[at + 1]]
        total = 0.0
        for path in product(range(2), repeat=len(seen)):
            chance = chain.start[path[0]] * chain.emit[seen[0], path[0]]
            for before, now, token in zip(path, path[1:], seen[1:]):
                chance *= chain.step[before, now] * chain.emit[token, now]
            total += chance
        assert found == pytest.approx(math.log(total))


def test_training_never_lowers_the_likelihood():
    rng = np.random.default_rng(5)
    tokens, starts = rng.integers(0, 6, 400), np.arange(0, 401, 40)
    chain = scoring.Chain(np.full(3, 1 / 3), np.full((3, 3), 1 / 3), rng.dirichlet(np.ones(6), 3).T)
    scores = []
    for _ in range(6):
        scores.append(scoring.forward(chain, tokens, starts).sum())
        chain = scoring._estimate(*scoring.expected_counts(chain, tokens, starts), np.full(6, 1e-9))
    assert all(after >= before - 0.1 for before, after in zip(scores, scores[1:]))


def test_base_scores_agree_with_counting(spark):
    docs = documents(spark, ODD)
    held_out = documents(spark, [*ODD, "never seen before"])
    found = by_id(scoring.score_texts(held_out, scoring.train(docs, states=2, classes=64)))
    words = [(text or "").encode().lower().split() + [None] for text in ODD]
    counts = {}
    for word in (word for text in words for word in text):
        counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values()) + len(counts) + 1
    for n, text in enumerate([*words, [b"never", b"seen", b"before", None]]):
        row = found[n]
        assert row.n_tokens == len(text) and row.n_known == sum(word in counts for word in text)
        assert row.base_score == pytest.approx(sum(math.log10((counts.get(word, 0) + 1) / total) for word in text))
        assert row.score < 0
    empty = docs.limit(0)
    assert by_id(scoring.score_texts(docs, scoring.train(empty, states=2, classes=64)))[0].train_tokens == 0


def test_rows_that_share_an_id_or_have_none_are_scored_by_themselves(spark, monkeypatch):
    monkeypatch.setattr(scoring, "FREQUENT_SHARE", 1.0)  # every word takes the path of rare ones
    rare = "seldom heard words"
    model = scoring.train(documents(spark, ["word word", rare]), states=2, classes=64)
    rows = [(1, rare), (1, rare), (1, "word"), (None, rare), (2, rare)]
    found = scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert sorted(row.n_known for row in found) == [2, 4, 4, 4, 4]
    assert len({round(row.score, 6) for row in found}) == 2


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoding_and_decoding_agree_with_the_tokenizer(spark, vocabulary_path):
    texts = [*ODD, "Don't ΑΣ İx é ½ 東京 🙂<|endoftext|>x", "thereinaos" * 900, "a" * 5000, "x y z"]
    library = Tokenizer.from_file(vocabulary_path)
    vocabulary = bpe.read_vocabulary(vocabulary_path)
    encoded = bpe.encode_texts(documents(spark, texts), vocabulary)
    found = by_id(encoded)
    decoded = by_id(bpe.decode_tokens(encoded, vocabulary))
    for n, text in enumerate(texts):
        tokens = library.encode(text or "", add_special_tokens=False).ids
        assert found[n].tokens == tokens
        assert decoded[n].decoded == library.decode(tokens, skip_special_tokens=False)
    assert bpe.encode_texts(documents(spark, texts).limit(0), vocabulary).count() == 0


def test_language_of_held_out_and_odd_texts(spark):
    labelled = spark.createDataFrame(
        [(n, text * 3, lang) for n, (text, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 2)] + [(9, None, "fr"), (10, "x", None)],
        "doc_id long, text string, lang string",
    )
    samples = language.learn_samples(labelled)
    assert [lang for lang, _ in samples] == ["de", "en"]
    docs = documents(spark, ["The children stayed at home!", "DIE KINDER BLIEBEN ZU HAUSE", None, "", "123 ...", LONG, "東京"])
    found = by_id(language.identify_language(docs, samples))
    assert [found[n].lang_pred for n in range(5)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= row.score <= 1 for row in found.values()) and found[5].lang_pred != "und"
    assert by_id(language.identify_language(docs, ()))[0].lang_pred == "und"
    assert {row.doc_id for row in language.drop_undetermined(docs, samples).collect()} == {0, 1, 5, 6}


def test_phrases_agree_with_a_greedy_search():
    sample = b"abracadabra simsalabim"
    texts = ["abra sim", "zzz", "cadabrasala", ""]
    counted, _ = language.count_phrases(pa.array(texts), language.build_parser((("x", sample),)))
    for text, found in zip(texts, counted[:, 0]):
        phrases, at = 0, 0
        while at < len(text):
            end = at + 1
            while end < len(text) and text[at : end + 1].encode() in sample:
                end += 1
            phrases, at = phrases + 1, end
        assert found == phrases


def test_alignment_agrees_with_the_plain_recurrence():
    rng = np.random.default_rng(9)
    for _ in range(50):
        item, passage = rng.integers(0, 5, rng.integers(1, 12)), rng.integers(0, 5, rng.integers(1, 20))
        table = np.zeros((len(item) + 1, len(passage) + 1), int)
        for i, j in product(range(len(item)), range(len(passage))):
            step = 2 if item[i] == passage[j] else -1
            table[i + 1, j + 1] = max(0, table[i, j] + step, table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert decontaminate.alignment_score(item, passage) == table.max() / (2 * len(item))


def test_copied_and_edited_benchmark_items_are_found(spark):
    item = "which of the seven northern rivers carries most water into the shallow inland sea every spring season"
    edited = item.replace("northern", "southern").replace("shallow inland", "salty").replace("every", "each")
    docs = documents(spark, [f"Well, {item}. Yes", LONG + edited, "the water of the seven seas", None, "", LONG])
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "too short"), (None, "")], "item_id long, text string")
    found = decontaminate.find_contamination(docs, benchmark)
    assert sorted((row.doc_id, row.item_id) for row in found.collect()) == [(0, 5), (1, 5)]
    assert decontaminate.drop_contaminated(docs, benchmark).count() == 4
    assert decontaminate.find_contamination(docs, benchmark.where(F.lit(False))).count() == 0
    assert decontaminate.find_contamination(docs.limit(0), benchmark).count() == 0


def test_many_edited_copies_are_found_beside_one_exact_copy(spark):
    item = "which of the seven northern rivers carries most water into the shallow inland sea every spring season"
    edited = item.replace("water", "gravel")
    docs = documents(spark, [item, *[f"{n} {edited}" for n in range(20)], "which of the seven keys fits"])
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")
    found = decontaminate.find_contamination(docs, benchmark)
    assert sorted(row.doc_id for row in found.collect()) == list(range(21))


def test_filters_judge_every_row_by_its_own_text(spark):
    item = "which of the seven northern rivers carries most water into the shallow inland sea every spring season"
    rows = [(None, item), (None, ENGLISH), (None, "123"), (1, item), (1, ENGLISH), (1, "123")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")
    clean = decontaminate.drop_contaminated(docs, benchmark)
    assert sorted(row.text for row in clean.collect()) == ["123", "123", ENGLISH, ENGLISH]
    known = language.drop_undetermined(docs, (("en", ENGLISH.encode()),))
    assert sorted(row.text for row in known.collect()) == sorted([item, ENGLISH] * 2)


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, ENGLISH, None), (2, "東京", None), (3, "123 ...", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {1, 2}
