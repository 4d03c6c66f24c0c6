"""Stretches of text that repeat the same words over and over.

A run is a longest stretch of words with a smallest period ``q``: words ``q``
apart are identical.  Runs of at least four periods are looked for at dyadic
scales.  At each scale the words are cut into blocks, short enough that every
run of the scale's periods holds a whole block and its next repetition.  A
block's repetitions are the shifts at which the sum of squared differences
between its word numbers and the text is zero, and an exact integer
convolution gives these sums for all shifts at once.  Every hit proposes a
distance, and comparing words from there outwards gives the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow_text import split_words, whole_batches

MIN_WORDS = 6
MIN_PERIODS = 4

#: Sums are computed modulo this prime.  Numbers stay below half of it in size,
#: so that a dot product of 512 of them is exact in double precision.
PRIME = 7 * 2**20 + 1
_ROOT = 3

#: Most words of a block that are compared by convolution.
_PATTERN = 1 << 13

_SLICE_BYTES = 1 << 20
_CHUNK = 1 << 17

RUN = "struct<start:bigint,length:bigint,period:bigint>"


class Runs(NamedTuple):
    """Runs as three arrays: first word, word after the last, and period."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def _reduced(values: np.ndarray) -> np.ndarray:
    """The same numbers modulo the prime, in place, between minus and plus half of it."""
    values -= np.rint(values * (1 / PRIME)) * PRIME
    return values


@lru_cache(maxsize=None)
def _powers(size: int, inverse: bool, rows: int, columns: int) -> np.ndarray:
    """The root of unity of order ``size`` (or its inverse) to the power of row times column."""
    root = pow(_ROOT, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    table = [1]
    for _ in range(size - 1):
        table.append(table[-1] * root % PRIME)
    return _reduced(np.array(table, float)[np.outer(np.arange(rows), np.arange(columns)) % size])


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of every row; the inverse one lacks the division by the row's size."""
    count, size = rows.shape
    if size <= 64:
        return _reduced(rows @ _powers(size, inverse, size, size))
    outer = 1 << (size.bit_length() // 2)
    inner = size // outer
    columns = _reduced(_powers(outer, inverse, outer, outer) @ rows.reshape(count, outer, inner))
    columns = _reduced(columns * _powers(size, inverse, outer, inner))
    return _reduced(columns @ _powers(inner, inverse, inner, inner)).transpose(0, 2, 1).reshape(count, size)


def _repeats(words: np.ndarray, squares: np.ndarray, starts: np.ndarray, size: int, low: int, high: int):
    """Where blocks of ``size`` words occur again ``low`` to ``high`` words later, by convolution.

    ``words`` holds numbers modulo the prime and ``squares`` the running sum of
    their squares.  Returns block starts and distances; since sums are taken
    modulo the prime, a few may be false.
    """
    width = 2 * size
    share = _reduced(np.array([pow(width, -1, PRIME)], float))
    found = [np.empty((0, 2), np.int64)]
    rows = max(1, _CHUNK // width)
    for at in range(0, len(starts), rows):
        begin = starts[at : at + rows, None]
        blocks = np.zeros((len(begin), width))
        blocks[:, :size] = words[begin + np.arange(size)]
        pattern = transform(blocks, inverse=True)
        own = squares[begin + size] - squares[begin]
        for first in range(low, high + 1, size + 1):
            shifts = np.arange(first, min(first + size, high) + 1)
            later = transform(words[begin + first + np.arange(width)])
            products = transform(_reduced(pattern * later), inverse=True)[:, : len(shifts)]
            products = _reduced(products * share)
            theirs = squares[begin + shifts + size] - squares[begin + shifts]
            differences = _reduced(_reduced((own + theirs).astype(float)) - 2 * products)
            block, shift = np.nonzero(differences == 0)
            found.append(np.stack((begin[block, 0], shifts[shift]), axis=1))
    hits = np.concatenate(found)
    return hits[:, 0], hits[:, 1]


def _equal_words(words: np.ndarray, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """How many words are equal from each pair of positions on, going forwards or backwards."""
    total = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    width = 4
    while len(active):
        going = []
        rows = max(1, _CHUNK // width)
        for at in range(0, len(active), rows):
            part = active[at : at + rows]
            moves = step * (total[part, None] + np.arange(width))
            one, other = left[part, None] + moves, right[part, None] + moves
            same = (one >= 0) & (other < len(words))
            same &= words.take(one, mode="clip") == words.take(other, mode="clip")
            whole = same.all(axis=1)
            total[part] += np.where(whole, width, same.argmin(axis=1))
            going.append(part[whole])
        active = np.concatenate(going)
        width *= 2
    return total


def _explained(runs: Runs, starts: np.ndarray, ends: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Whether a known run covers a block and its repetition, at a multiple of the run's period.

    Of the runs that begin in time the one that ends last decides: two runs of
    earlier scales cannot both cover so many words.
    """
    if not len(runs.start):
        return np.zeros(len(starts), bool)
    longest = np.maximum.accumulate(runs.end)
    latest = np.maximum.accumulate(np.where(runs.end == longest, np.arange(len(longest)), 0))
    before = np.searchsorted(runs.start, starts, "right") - 1
    run = latest[np.maximum(before, 0)]
    return (before >= 0) & (runs.end[run] >= ends) & (distances % runs.period[run] == 0)


def _same_blocks(words: np.ndarray, starts: np.ndarray, distances: np.ndarray, size: int) -> np.ndarray:
    """Whether blocks really occur again at a distance."""
    same = np.ones(len(starts), bool)
    rows = max(1, _CHUNK // size)
    for at in range(0, len(starts), rows):
        places = starts[at : at + rows, None] + np.arange(size)
        same[at : at + rows] = (words[places] == words[places + distances[at : at + rows, None]]).all(axis=1)
    return same


def find_runs(codes: np.ndarray, starts: np.ndarray) -> Runs:
    """All runs of several texts, sorted by first word and period.

    ``codes`` numbers the words of all texts from zero, equal words alike, and
    text ``i`` owns ``codes[starts[i]:starts[i + 1]]``.
    """
    sizes = np.diff(starts)
    longest = int(sizes.max(initial=0))
    texts = np.repeat(np.arange(len(sizes)), sizes + 1)
    begins = starts[:-1] + np.arange(len(sizes))
    # A number of its own ends every text, so that no stretch of equal words crosses it.
    words = np.empty(len(codes) + len(sizes), np.int64)
    ends = np.zeros(len(words), bool)
    ends[begins + sizes] = True
    words[~ends] = codes
    words[ends] = codes.max(initial=0) + 1 + np.arange(len(sizes))
    padded = np.concatenate((words % PRIME, np.zeros(4 * longest + 16, np.int64))).astype(float)
    _reduced(padded)
    squares = np.concatenate(([0], np.cumsum(_reduced(padded * padded).astype(np.int64))))

    none = np.empty(0, np.int64)
    runs = Runs(none, none, none)
    size = 2
    while True:
        low, high = max(1, -(-(2 * size - 1) // 3)), -(-(4 * size - 1) // 3) - 1
        if longest < max(MIN_WORDS, MIN_PERIODS * low):
            break
        blocks = np.arange(0, len(words) - size + 1, size)
        text = texts[blocks]
        fits = (sizes[text] >= max(MIN_WORDS, MIN_PERIODS * low)) & (blocks + size + low <= begins[text] + sizes[text])
        pattern = min(size, _PATTERN)
        at, distance = _repeats(padded, squares, blocks[fits], pattern, low, high)
        inside = at + distance + size <= begins[texts[at]] + sizes[texts[at]]
        at, distance = at[inside], distance[inside]
        fresh = ~_explained(runs, at, at + distance + size, distance)
        at, distance = at[fresh], distance[fresh]
        same = _same_blocks(words, at, distance, size)
        runs = _joined(runs, _grown(words, at[same], distance[same], size))
        size *= 2
    return runs


def _grown(words: np.ndarray, at: np.ndarray, distance: np.ndarray, size: int) -> Runs:
    """The longest stretches around blocks that repeat, where they are long enough for a run."""
    order = np.lexsort((at, distance))
    at, distance = at[order], distance[order]
    # Blocks side by side that repeat at one distance lie in the same stretch.
    first = np.ones(len(at), bool)
    first[1:] = (distance[1:] != distance[:-1]) | (at[1:] != at[:-1] + size)
    last = np.append(first[1:], True)[: len(at)]
    begin, end, period = at[first], at[last] + size, distance[first]
    begin = begin - _equal_words(words, begin - 1, begin - 1 + period, -1)
    end = end + period + _equal_words(words, end, end + period, 1)
    long = end - begin >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    return Runs(begin[long], end[long], period[long])


def _joined(known: Runs, new: Runs) -> Runs:
    """Both lists of runs; of the periods of one stretch only the smallest stays."""
    start, end, period = (np.concatenate(pair) for pair in zip(known, new))
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[first], end[first], period[first]
    order = np.lexsort((period, start))
    return Runs(start[order], end[order], period[order])


def _strongest(starts: list[int], lengths: list[int], periods: list[int]) -> dict | None:
    """The run with the most repetitions; of equal ones the first, then the one of the smallest period."""
    if not starts:
        return None
    _, start, period, length = min(
        (-Fraction(length, period), start, period, length) for start, length, period in zip(starts, lengths, periods)
    )
    return {"start": start, "length": length, "period": period}


def repeated_words(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, its ``runs``, the ``strongest`` of them and the text ``collapsed``.

    Words end at ASCII white space and are numbered from zero; case counts.
    ``runs`` is an array of ``start, length, period`` by start, then period.
    ``strongest`` has the greatest length for its period, null without runs.
    ``collapsed`` has the words joined by one space, without those that any run
    holds after its first period.  Null, empty and blank texts have no runs and
    collapse to the empty text.  Ids are passed on as they are, null or
    repeated, one row for each input row.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_batches(batches, _SLICE_BYTES):
            words = split_words(batch.column(1))
            sizes = np.diff(words.starts)
            found = find_runs(words.codes.astype(np.int64), words.starts)
            # Positions count one closing number per text before this one.
            text = np.searchsorted(words.starts[1:] + np.arange(1, len(sizes) + 1), found.start, "right")
            start = found.start - text
            keep = np.zeros(len(words.codes) + 1, np.int64)
            np.add.at(keep, start + found.period, 1)
            np.add.at(keep, found.end - text, -1)
            keep = np.cumsum(keep)[:-1] == 0
            offsets = np.searchsorted(text, np.arange(len(sizes) + 1))
            values = (start - words.starts[text], found.end - found.start, found.period)
            runs = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(map(pa.array, values), ["start", "length", "period"])
            )
            lists = [value.tolist() for value in values]
            best = [_strongest(*(value[a:b] for value in lists)) for a, b in zip(offsets, offsets[1:])]
            kept = np.concatenate(([0], np.cumsum(keep)))[words.starts]
            texts = pa.LargeListArray.from_arrays(kept, words.distinct.take(pa.array(words.codes[keep])))
            collapsed = pc.binary_join(texts, pa.scalar(" ", pa.large_string())).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), runs, pa.array(best, runs.type.value_type), collapsed],
                names=["id", "runs", "strongest", "collapsed"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {id_type}, runs array<{RUN}>, strongest {RUN}, collapsed string"
    return rows.mapInArrow(search, schema).withColumnRenamed("id", id_col)
