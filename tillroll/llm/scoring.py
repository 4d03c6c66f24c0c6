"""Text probability under a hidden Markov language model.

A text is a sequence of words and one end mark.  Words fall into classes by
their last letters.  Hidden states emit classes, and a class emits its words
in proportion to their counts, so

    P(text) = P_hmm(classes) * product of P(word | class).

Baum-Welch trains the states: tasks compute expected counts over their texts,
Spark adds them up.  The scaled forward recursion gives the exact probability
of a whole text.  Word counts stay in a distributed table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow_text import Words, split_words, whole_batches
from tillroll.llm.storage import stored

#: The end mark is a class of its own.
END_CLASS = 0
END_WORD = 0

#: Words that make up at least this share of all tokens are looked up in the
#: tasks; there can be no more than ``1 / FREQUENT_SHARE`` of them.
FREQUENT_SHARE = 2.0**-19

#: Training cuts long texts into sequences of this many tokens.
TRAINING_STEPS = 128

#: Texts worked on at a time in a task, in bytes.
_BATCH_BYTES = 8 << 20


class Chain(NamedTuple):
    """A hidden Markov model over word classes: start, step and emission probabilities."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray


class Model(NamedTuple):
    """A trained language model; ``words`` is a distributed table of word, class and count."""

    words: DataFrame
    tokens: int
    distinct: int
    class_mass: np.ndarray
    chain: Chain


def _classes(words: pa.Array, classes: int) -> np.ndarray:
    """The class of each word: a number for its last three characters."""
    endings = [word[-3:] for word in words.to_pylist()]
    named = {ending: xxhash.xxh64_intdigest(ending) % (classes - 1) + 1 for ending in set(endings)}
    return np.fromiter(map(named.__getitem__, endings), np.int32, len(endings))


def _hashed(words: pa.Array, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit number for each word, and its class.

    Two of a million million words share a number with a chance of one in ten
    million; their counts would then be added up.
    """
    numbers = np.fromiter((xxhash.xxh64_intdigest(word) or 1 for word in words.to_pylist()), np.uint64, len(words))
    return numbers.view(np.int64), _classes(words, classes)


def _with_ends(words: Words, of_word: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """A value for every token, ends included, and where each text starts."""
    texts = len(words.starts) - 1
    return np.insert(of_word[words.codes], words.starts[1:], end), words.starts + np.arange(texts + 1)


def count_words(texts: DataFrame, classes: int) -> DataFrame:
    """Count every word of column ``text``, lower-cased in A-Z, and the ends."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_batches(batches, _BATCH_BYTES):
            words = split_words(batch.column(0), lower=True)
            numbers, named = _hashed(words.distinct, classes)
            seen = np.bincount(words.codes, minlength=len(numbers))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.append(numbers, END_WORD)),
                    pa.array(np.append(named, END_CLASS).astype(np.int32)),
                    pa.array(np.append(seen, batch.num_rows)),
                ],
                names=["word", "class", "seen"],
            )

    counted = texts.select("text").mapInArrow(count, "word long, class int, seen long")
    return counted.where("seen > 0").groupBy("word", "class").agg(F.sum("seen").alias("seen"))


def forward(chain: Chain, tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Natural log probability of each sequence of classes, all sequences in step.

    State probabilities are scaled to sum to one after every token; the logs
    of the scales add up to the log probability, however long the sequence.
    """
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    firsts = starts[:-1][order]
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    total = np.zeros(len(sizes))
    state = np.tile(chain.start, (len(sizes), 1))
    for at, live in enumerate(active):
        now = state[:live] if at == 0 else state[:live] @ chain.step
        now = now * chain.emit[tokens[firsts[:live] + at]]
        scale = now.sum(axis=1)
        total[:live] += np.log(scale)
        state = now / scale[:, None]
    out = np.empty(len(sizes))
    out[order] = total
    return out


def expected_counts(chain: Chain, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, steps and emissions of the hidden states over some sequences."""
    states = len(chain.start)
    sizes = np.diff(starts)
    pieces = -(-sizes // TRAINING_STEPS)
    text = np.repeat(np.arange(len(sizes)), pieces)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = starts[:-1][text] + nth * TRAINING_STEPS
    size = np.minimum(starts[1:][text] - first, TRAINING_STEPS)
    order = np.argsort(-size, kind="stable")
    first, size, whole = first[order], size[order], (nth == 0)[order]
    active = np.searchsorted(-size, -np.arange(size.max(initial=0)), side="left")
    step, emit = chain.step.astype(np.float32), chain.emit.astype(np.float32)
    ahead, scales = [], []
    for at, live in enumerate(active):
        now = np.tile(chain.start.astype(np.float32), (live, 1)) if at == 0 else ahead[-1][:live] @ step
        now *= emit[tokens[first[:live] + at]]
        scale = now.sum(axis=1, keepdims=True)
        ahead.append(now / scale)
        scales.append(scale)
    emitted = np.zeros((chain.emit.shape[0], states))
    steps = np.zeros((states, states))
    begun = np.zeros(states)
    behind = np.ones((0, states), np.float32)
    for at in range(len(active) - 1, -1, -1):
        live = active[at]
        behind = np.concatenate((behind, np.ones((live - len(behind), states), np.float32)))
        share = ahead[at] * behind
        share /= share.sum(axis=1, keepdims=True)
        ahead_of = tokens[first[:live] + at]
        for state in range(states):
            emitted[:, state] += np.bincount(ahead_of, share[:, state], len(emitted))
        if at:
            weighed = behind * emit[ahead_of] / scales[at]
            steps += (ahead[at - 1][:live].T @ weighed) * step
            behind = weighed @ step.T
        else:
            begun = share[whole].sum(axis=0)
    return begun, steps, emitted


def _estimate(begun: np.ndarray, steps: np.ndarray, emitted: np.ndarray, prior: np.ndarray) -> Chain:
    """Probabilities from expected counts, a little of the overall mix added so that nothing is impossible."""
    emitted = emitted + prior[:, None]
    start, step = begun + 1e-3, steps + 1e-3
    return Chain(start / start.sum(), step / step.sum(axis=1, keepdims=True), emitted / emitted.sum(axis=0))


def _summed_counts(texts: DataFrame, chain: Chain) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected counts over all texts; each task sends one row per class, as many at any size."""
    classes, states = chain.emit.shape

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((classes + states + 1, states))
        for batch in whole_batches(batches, _BATCH_BYTES):
            words = split_words(batch.column(0), lower=True)
            named = _classes(words.distinct, classes)
            begun, steps, emitted = expected_counts(chain, *_with_ends(words, named, END_CLASS))
            total += np.vstack((emitted, steps, begun))
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows.astype(np.int32)), *(pa.array(total[rows, k]) for k in range(states))],
            names=["row", *(f"s{k}" for k in range(states))],
        )

    columns = [f"s{k}" for k in range(states)]
    parts = texts.select("text").mapInArrow(count, "row int, " + ", ".join(f"{name} double" for name in columns))
    summed = np.zeros((classes + states + 1, states))
    for row in parts.groupBy("row").agg(*(F.sum(name).alias(name) for name in columns)).collect():
        summed[row[0]] = row[1:]
    return summed[-1], summed[classes:-1], summed[:classes]


def train(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    states: int = 8,
    classes: int = 1 << 13,
    rounds: int = 2,
    seed_texts: int = 400,
    seed_rounds: int = 25,
) -> Model:
    """Learn a model from every text; null texts count as empty.

    ``rounds`` passes of Baum-Welch go over all texts.  They begin from a
    model fitted to ``seed_texts`` of them (those with the smallest hashes of
    their ids), which only sets where training begins.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    words = stored(count_words(texts, classes), "word-counts")
    mass = np.ones(classes)
    tokens = distinct = 0
    for row in words.groupBy("class").agg(F.sum("seen"), F.count("*")).collect():
        mass[row[0]] += row[1] + row[2]
        tokens, distinct = tokens + row[1], distinct + row[2]
    prior = mass / mass.sum()

    chosen = texts.select("id").orderBy(F.xxhash64("id"), "id").limit(seed_texts).distinct()
    seeds = texts.join(chosen, "id", "left_semi").orderBy(F.xxhash64("id"), "id", "text").select(
        F.substring("text", 1, 4000).alias("text")
    )
    found = split_words(pa.array([row.text for row in seeds.collect()], pa.string()), lower=True)
    sequence, starts = _with_ends(found, _classes(found.distinct, classes), END_CLASS)
    noise = np.random.default_rng(7).gamma(1.0, size=(classes, states))
    emit = prior[:, None] * noise
    chain = Chain(np.full(states, 1 / states), (np.eye(states) * 8 + 1) / (states + 8), emit / emit.sum(axis=0))
    for _ in range(seed_rounds if len(sequence) else 0):
        chain = _estimate(*expected_counts(chain, sequence, starts), prior * 50)
    for _ in range(rounds if tokens else 0):
        chain = _estimate(*_summed_counts(texts, chain), prior * 50)
    return Model(words, tokens, distinct, mass, chain)


def score_texts(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row: ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Scores are base-10 logs of the text's probability: ``base_score`` from
    word counts alone, each plus one, ``score`` from the whole model.  All
    words never seen in training count as one further word.  Null and blank
    texts consist of an end alone.  Ids can be null or repeated.
    """
    classes = len(model.class_mass)
    chain, log_mass = model.chain, np.log10(model.class_mass)
    least = max(1, int(np.ceil(model.tokens * FREQUENT_SHARE)))
    frequent = model.words.where(F.col("seen") >= least).select("word", "seen").toArrow()
    order = np.argsort(frequent["word"].to_numpy())
    known = frequent["word"].to_numpy()[order]
    weight = np.log10(frequent["seen"].to_numpy()[order] + 1.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_batches(batches, _BATCH_BYTES):
            words = split_words(batch.column(1), lower=True)
            numbers, named = _hashed(words.distinct, classes)
            tokens, starts = _with_ends(words, named, END_CLASS)
            value, _ = _with_ends(words, numbers, END_WORD)
            text_of = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            model_part = forward(chain, tokens, starts) / np.log(10) - np.bincount(
                text_of, log_mass[tokens], batch.num_rows
            )
            distinct = np.append(numbers, END_WORD)
            place = np.minimum(np.searchsorted(known, distinct), max(0, len(known) - 1))
            found = known[place] == distinct if len(known) else np.zeros(len(distinct), bool)
            gain = np.where(found, weight[place] if len(known) else 0.0, 0.0)
            found, _ = _with_ends(words, found[:-1], found[-1])
            gain, _ = _with_ends(words, gain[:-1], gain[-1])
            rare = value[~found]
            rare_starts = np.concatenate(([0], np.cumsum(~found)))[starts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.diff(starts)),
                    pa.array(np.bincount(text_of, found, batch.num_rows).astype(np.int64)),
                    pa.array(np.bincount(text_of, gain, batch.num_rows)),
                    pa.array(model_part),
                    pa.ListArray.from_arrays(pa.array(rare_starts.astype(np.int32)), pa.array(rare)),
                ],
                names=["id", "n_tokens", "n_frequent", "frequent_part", "model_part", "rare"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {id_type}, n_tokens long, n_frequent long, frequent_part double, model_part double, rare array<long>"
    numbered = rows.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id())
    scored = stored(numbered, "text-scores")
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(model.words.where(F.col("seen") < least).select("word", "seen"), "word")
        .groupBy("row")
        .agg(F.sum(F.log10(F.col("seen") + 1)).alias("rare_part"), F.count("*").alias("n_rare"))
    )
    word_part = F.col("frequent_part") + F.coalesce("rare_part", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (word_part - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"),
        (word_part + F.col("model_part")).alias("score"),
    )
