"""Benchmark passages in training documents.

Word n-grams of the benchmark items are the seeds: a document that holds one,
however common, is a candidate for that item.  A local alignment
(Smith-Waterman, word by word) of the item with the text around the seed then
tells how much of the item is there, edited or paraphrased words allowed for.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillroll.llm.arrow_text import Words, split_words, whole_batches
from tillroll.llm.storage import keyed_rows, without_rows

MATCH, MISMATCH, GAP = 2, -1, -1


def _word_numbers(words: Words) -> np.ndarray:
    """A 64-bit number for every word of the batch, marks at its ends left out."""
    digest = xxhash.xxh64_intdigest
    marks = ".,;:!?\"'()[]{}*#$%&|<>"
    named = np.fromiter((digest(word.strip(marks)) for word in words.distinct.to_pylist()), np.uint64, len(words.distinct))
    return named[words.codes]


def _seed_numbers(numbers: np.ndarray, size: int) -> np.ndarray:
    """A number for the n-gram that begins at each word; text ends are not looked at."""
    if len(numbers) < size:
        return np.zeros(0, np.int64)
    total = np.zeros(len(numbers) - size + 1, np.uint64)
    for at in range(size):
        total = (total ^ numbers[at : at + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total.view(np.int64)


def alignment_score(item: np.ndarray, passage: np.ndarray) -> float:
    """The best local alignment of two word sequences as a share of a perfect copy of the item, 0 to 1.

    Each row of the score table is filled at once: a gap inside a row costs a
    fixed amount per word, so its best start is a running maximum.
    """
    if not len(item) or not len(passage):
        return 0.0
    ramp = np.arange(len(passage) + 1) * -GAP
    above = np.zeros(len(passage) + 1, np.int64)
    best = 0
    for word in item:
        step = np.where(passage == word, MATCH, MISMATCH)
        row = np.maximum(above + GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + step)
        row = np.maximum.accumulate(row + ramp) - ramp
        best = max(best, int(row.max()))
        above = row
    return best / (MATCH * len(item))


def _find_seeds(texts: pa.Array, wanted: np.ndarray, size: int) -> tuple:
    """Where the wanted seeds (sorted, distinct) occur: their places in ``wanted``, the texts
    and word positions; also the batch's words and their numbers."""
    words = split_words(texts, lower=True)
    numbers = _word_numbers(words)
    seeds = _seed_numbers(numbers, size)
    if not len(wanted) or not len(seeds):
        none = np.zeros(0, np.int64)
        return none, none, none, words, numbers
    # A small table of the seeds' last bits rules out nearly every n-gram of the text.
    likely = np.zeros(1 << 20, bool)
    likely[wanted & 0xFFFFF] = True
    at = np.flatnonzero(likely[seeds & 0xFFFFF])
    place = np.minimum(np.searchsorted(wanted, seeds[at]), len(wanted) - 1)
    text = np.searchsorted(words.starts, at, side="right") - 1
    good = (wanted[place] == seeds[at]) & (at + size <= words.starts[text + 1])
    return place[good], text[good], at[good], words, numbers


class Items(NamedTuple):
    """A block of benchmark items: their words, and which seeds lead to which item."""

    words: list[np.ndarray]
    seeds: np.ndarray
    item_of: np.ndarray


def _read_items(texts: list[str], seed_words: int) -> Items:
    words = split_words(pa.array(texts, pa.string()), lower=True)
    numbers = _word_numbers(words)
    each = [numbers[start:end] for start, end in zip(words.starts, words.starts[1:])]
    seeds = [np.unique(_seed_numbers(item, seed_words)) for item in each]
    flat = np.concatenate([*seeds, np.zeros(0, np.int64)])
    item_of = np.repeat(np.arange(len(each)), [len(found) for found in seeds])
    order = np.argsort(flat, kind="stable")
    return Items(each, flat[order], item_of[order])


def _align_batch(texts: pa.Array, items: Items, seed_words: int, least_score: float) -> list[tuple[int, int, float]]:
    """Text, item and score of every aligned passage in a batch."""
    wanted, first = np.unique(items.seeds, return_index=True)
    place, text, at, words, numbers = _find_seeds(texts, wanted, seed_words)
    size = np.diff(np.append(first, len(items.seeds)))[place]
    begin = np.repeat(first[place] - np.cumsum(size) + size, size) + np.arange(size.sum())
    hits = np.stack((np.repeat(text, size), items.item_of[begin], np.repeat(at, size)), axis=1)
    best: dict[tuple[int, int], float] = {}
    behind = (-1, -1, 0)
    for row, item, place_in_text in hits[np.lexsort(hits.T[::-1])].tolist():
        length = len(items.words[item])
        if (row, item) == behind[:2] and place_in_text <= behind[2] + length:
            continue  # the passage around the last seed holds this one too
        behind = (row, item, place_in_text)
        passage = numbers[
            max(words.starts[row], place_in_text - length) : min(words.starts[row + 1], place_in_text + 2 * length)
        ]
        if np.isin(items.words[item], passage).sum() / length < least_score:
            continue  # no alignment matches more words than occur in the passage
        score = alignment_score(items.words[item], passage)
        if score >= max(least_score, best.get((row, item), 0.0)):
            best[row, item] = score
    return [(row, item, score) for (row, item), score in best.items()]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    seed_words: int = 4,
    least_score: float = 0.5,
    items_per_block: int = 20_000,
) -> DataFrame:
    """Documents that hold a benchmark item: id, item id and ``score`` of the best aligned passage.

    ``score`` is the alignment's share of a perfect copy, from ``least_score``
    to 1.  The benchmark is worked through in blocks, each against all
    documents.  Null and empty texts match nothing, nor do items with fewer
    than ``seed_words`` words.  Repeated rows are reported repeatedly.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    item_type = benchmark.schema[item_id_col].dataType
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = benchmark.where(F.col(item_text_col).isNotNull()).select(
        F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")
    )
    blocks = max(1, -(-rows.count() // items_per_block))
    schema = f"`{id_col}` {id_type}, item_id {item_type.simpleString()}, score double"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        chosen = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = _read_items([row.text for row in chosen], seed_words)
        found = found.union(_aligned(texts, items, [row.item_id for row in chosen], schema, seed_words, least_score))
    return found


def _aligned(
    texts: DataFrame, items: Items, item_ids: list, schema: str, seed_words: int, least_score: float
) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_batches(batches, 4 << 20):
            found = _align_batch(batch.column(1), items, seed_words, least_score)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array([row for row, _, _ in found], pa.int64())),
                    pa.array([item_ids[item] for _, item, _ in found], item_type),
                    pa.array([score for _, _, score in found], pa.float64()),
                ],
                names=names,
            )

    parsed = StructType.fromDDL(schema)
    names, item_type = parsed.names, to_arrow_type(parsed["item_id"].dataType)
    return texts.mapInArrow(align, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item; their ids play no part."""
    rows, row_col = keyed_rows(docs)
    return without_rows(rows, find_contamination(rows, benchmark, **options, id_col=row_col), row_col)
