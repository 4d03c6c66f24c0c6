"""Phrases whose words occur together more often than chance, per language.

Phrases are counted in tries: the words at a phrase's start lead to a hash
container with what follows them, and a container that grows large bursts into
a further level of words.  When a task's trie is full, its largest subtrees are
written out whole, as sorted runs, and all runs are merged in partitions of
equal prefixes.

A phrase cannot be more frequent than its parts.  So single words are counted
first, then pairs of frequent words, then longer phrases of frequent pairs.
Tasks know frequent parts from a filter of fixed size: it lets through every
frequent part and few others, which only costs time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrow_text import whole_batches
from tillroll.llm.storage import stored

MAX_WORDS = 5

#: Phrases in a container that bursts, and in a task's trie before its largest subtrees are written out.
BURST = 1 << 13
CAPACITY = 400_000

#: Partitions that the phrases of one first word are merged in.
PARTS = 4

#: Size of the filter of frequent parts; 8 MB whatever the corpus.
FILTER_BITS = 1 << 26

_SLICE_BYTES = 8 << 20

_BLANK, _BREAK = 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[[0x20, 0x09]] = _BLANK
_KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

NO_LANGUAGE = "und"


class Pieces(NamedTuple):
    """Words of several texts: each different word once, every word's position there, and whether the next word is in the same piece."""

    distinct: pa.Array
    codes: np.ndarray
    continued: np.ndarray


def split_pieces(texts: pa.Array) -> Pieces:
    """Split texts into pieces at punctuation and line ends, and those into words, with A-Z in lower case."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    whole = pa.LargeListArray.from_arrays(pa.array([0, len(texts)], pa.int64()), texts)
    joined = pc.binary_join(whole, pa.scalar("\n", pa.large_string()))
    data = np.frombuffer(joined[0].as_buffer(), np.uint8)
    kinds = _KINDS[data]
    inside = np.concatenate(([False], kinds == 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    letters = _LOWER[data[kinds == 0]]
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    encoded = words.dictionary_encode()
    breaks = np.cumsum(kinds == _BREAK)[starts]
    codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    return Pieces(encoded.dictionary, codes, breaks[1:] == breaks[:-1])


class PhraseTrie:
    """Counts of phrases per language."""

    def __init__(self) -> None:
        self.roots: dict[tuple[str, str], dict] = {}
        self.sizes: dict[tuple[str, str], int] = {}

    def add(self, language: str, phrases: list[str], counts: list[int]) -> None:
        for phrase, count in zip(phrases, counts):
            word, _, rest = phrase.partition(" ")
            root = language, word
            above, key, node = self.roots, root, self.roots.get(root)
            if node is None:
                node = self.roots[root] = _Container()
                self.sizes[root] = 0
            while type(node) is not _Container:
                key, _, rest = rest.partition(" ")
                above, node = node, node.get(key)
                if node is None:
                    node = above[key] = _Container()
            known = node.get(rest)
            node[rest] = count + (known or 0)
            if known is None:
                self.sizes[root] += 1
                if len(node) > BURST and rest:
                    above[key] = _burst(node)

    def runs(self, most: int) -> Iterator[tuple[str, str, list[str], list[int]]]:
        """Take out the largest subtrees until at most this many phrases are left.

        Gives the language, the first word, what follows it in order, and the counts.
        """
        left = sum(self.sizes.values())
        for root in sorted(self.sizes, key=self.sizes.get, reverse=True) if left > most else ():
            if left <= most:
                break
            left -= self.sizes.pop(root)
            rests: list[str] = []
            counts: list[int] = []
            _walk(self.roots.pop(root), "", rests, counts)
            yield *root, rests, counts


class _Container(dict):
    """What follows a prefix, as text, with its count."""


def _burst(container: _Container) -> dict:
    node: dict[str, _Container] = {}
    for phrase, count in container.items():
        word, _, rest = phrase.partition(" ")
        node.setdefault(word, _Container())[rest] = count
    return node


def _walk(node: dict, prefix: str, phrases: list[str], counts: list[int]) -> None:
    for key in sorted(node):
        phrase = f"{prefix} {key}" if prefix and key else prefix or key
        if type(node) is _Container:
            phrases.append(phrase)
            counts.append(node[key])
        else:
            _walk(node[key], phrase, phrases, counts)


def _listed(texts: pa.Array) -> list[str]:
    """The texts as a list, by way of numpy, which is much faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def _word_hashes(language: str, words: pa.Array) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(language)
    return np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in _listed(words)), np.uint64, len(words))


def _filter_places(hashes: np.ndarray) -> np.ndarray:
    """Two bits of the filter for every word or pair, from its hash."""
    return np.stack((hashes % np.uint64(FILTER_BITS), (hashes >> np.uint64(32)) % np.uint64(FILTER_BITS))).astype(np.int64)


def _pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ (right >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + right
    return mixed ^ (mixed >> np.uint64(29))


def _frequent_parts(parts: DataFrame) -> np.ndarray:
    """The filter's 64-bit words, with the bits of all words or pairs in ``parts`` set."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(0).to_numpy(zero_copy_only=False)
            for language in set(languages.tolist()):
                phrases = batch.column(1).filter(pa.array(languages == language))
                words = pc.split_pattern(phrases, " ")
                hashes = _word_hashes(language, pc.list_element(words, 0))
                if len(words) and len(words[0]) == 2:
                    hashes = _pair_hashes(hashes, _word_hashes(language, pc.list_element(words, 1)))
                yield pa.RecordBatch.from_arrays([pa.array(_filter_places(hashes).ravel())], names=["place"])

    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    found = parts.select("lang", "phrase").mapInArrow(places, "place long")
    rows = found.groupBy(F.floor(F.col("place") / 64).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return bits


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    places = _filter_places(hashes)
    return ((bits[places >> 6] >> (places & 63)) & 1).all(axis=0)


def _phrases(words: Pieces, linked: np.ndarray, longest: int) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """For each length from two words on, the different phrases and their counts.

    ``linked`` tells for every word but the last whether phrases may go on from
    it to the next.  A phrase is told apart by the number of its first words'
    phrase and its last word.
    """
    starts = np.flatnonzero(linked)
    known, text = words.codes[starts], words.distinct
    for length in range(2, longest + 1):
        last = words.codes[starts + length - 1]
        keys, known, counts = np.unique(known << 32 | last, return_inverse=True, return_counts=True)
        text = pc.binary_join_element_wise(
            text.take(pa.array(keys >> 32)), words.distinct.take(pa.array(keys & 0xFFFFFFFF)), pa.scalar(" ", pa.large_string())
        )
        yield length, text, counts
        on = starts + length - 1 < len(linked)
        on[on] = linked[(starts + length - 1)[on]]
        starts, known = starts[on], known[on]


def _counted(docs: DataFrame, lengths: range, parts: np.ndarray | None, min_count: int) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of the phrases of some lengths that occur often enough.

    ``parts`` is the filter of frequent words for pairs, and that of frequent
    pairs for longer phrases.
    """

    def slice_phrases(language: str, words: Pieces) -> Iterator[tuple[pa.Array, np.ndarray]]:
        if lengths.start == 1:
            yield words.distinct, np.bincount(words.codes, minlength=len(words.distinct))
            return
        hashes = _word_hashes(language, words.distinct)
        if lengths.start == 2:
            frequent = _passes(parts, hashes)[words.codes]
            linked = words.continued & frequent[1:] & frequent[:-1]
        else:
            linked = words.continued.copy()
            both = np.flatnonzero(linked)
            linked[both] = _passes(parts, _pair_hashes(hashes[words.codes[both]], hashes[words.codes[both + 1]]))
        for length, phrases, counts in _phrases(words, linked, lengths.stop - 1):
            if length in lengths:
                yield phrases, counts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()
        for batch in whole_batches(batches, _SLICE_BYTES):
            languages = batch.column(0).to_numpy(zero_copy_only=False)
            for language in sorted(set(languages.tolist())):
                words = split_pieces(batch.column(1).filter(pa.array(languages == language)))
                for phrases, counts in slice_phrases(language, words) if len(words.codes) else ():
                    for at in range(0, len(phrases), CAPACITY // 2):
                        part = slice(at, at + CAPACITY // 2)
                        trie.add(language, _listed(phrases[part]), counts[part].tolist())
                        yield from _written(trie.runs(CAPACITY))
        yield from _written(trie.runs(0))

    runs = docs.select("lang", "text").mapInArrow(count, "lang string, first string, part int, rests string, counts array<long>")
    merged = (
        runs.repartition("lang", "first", "part")
        .select("lang", "first", "part", F.explode(F.arrays_zip(F.split("rests", "\n").alias("rest"), "counts")).alias("x"))
        .groupBy("lang", "first", "part", F.col("x.rest").alias("rest"))
        .agg(F.sum("x.counts").alias("count"))
        .where(F.col("count") >= min_count)
    )
    return merged.select("lang", F.concat_ws(" ", "first", F.nullif("rest", F.lit(""))).alias("phrase"), "count")


def _written(runs: Iterator[tuple[str, str, list[str], list[int]]]) -> Iterator[pa.RecordBatch]:
    """Runs as rows of one first word each.

    What follows the word is dealt to a few parts by its first letter, so that
    a frequent word's phrases are merged in several partitions.
    """
    rows: list[tuple[str, str, int, str, list[int]]] = []
    size = 0
    for language, first, rests, counts in runs:
        parts = [([], []) for _ in range(PARTS)]
        for rest, count in zip(rests, counts):
            phrases, their_counts = parts[ord(rest[0]) % PARTS if rest else 0]
            phrases.append(rest)
            their_counts.append(count)
        rows += [(language, first, part, "\n".join(some), numbers) for part, (some, numbers) in enumerate(parts) if some]
        size += len(rests)
        if size >= 1 << 16:
            yield _batch(rows)
            rows, size = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.string(), pa.int32(), pa.string(), pa.list_(pa.int64()))
    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "first", "part", "rests", "counts"])


def _part(words: Column, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(
    docs: DataFrame, *, lang_col: str = "lang", text_col: str = "text", min_count: int = 100, per_language: int = 2000
) -> DataFrame:
    """The phrases of two to five words that belong together most, ranked within each language.

    A phrase that occurs ``a`` times can be cut into two parts that occur ``l``
    and ``r`` times among ``n`` words; its ``score`` is 1000 a n / (l r),
    rounded down, at the cut where that is lowest.  Phrases need ``min_count``
    occurrences, and one that never occurs outside a longer such phrase is left
    out.  Equal scores are ranked by ``a``, then by the text's bytes.

    Texts without a language count as language ``und``.  Null and empty texts
    have no words.  Repeated rows count repeatedly.  Without frequent phrases
    the result is empty.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    words = stored(_counted(texts, range(1, 2), None, 1), "word-counts")
    frequent = words.where(F.col("count") >= min_count)
    pairs = stored(_counted(texts, range(2, 3), _frequent_parts(frequent), min_count), "pair-counts")
    longer = stored(_counted(texts, range(3, MAX_WORDS + 1), _frequent_parts(pairs), min_count), "phrase-counts")
    candidates = pairs.union(longer)
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    return _ranked(_outstanding(candidates), frequent.union(candidates), totals, per_language)


def _outstanding(candidates: DataFrame) -> DataFrame:
    """The phrases that also occur outside of every longer one."""
    words = F.split("phrase", " ")
    size = F.size(words)
    parts = F.transform(
        F.sequence(F.lit(2), size - 1),
        lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: _part(words, at, n)),
    )
    inner = candidates.where(size > 2).select("lang", F.explode(F.flatten(parts)).alias("phrase"), "count")
    covered = inner.groupBy("lang", "phrase").agg(F.max("count").alias("within"))
    joined = candidates.join(covered, ["lang", "phrase"], "left")
    return joined.where(F.col("within").isNull() | (F.col("within") < F.col("count"))).select("lang", "phrase", "count")


def _ranked(phrases: DataFrame, counts: DataFrame, totals: DataFrame, per_language: int) -> DataFrame:
    words = F.split("phrase", " ")
    size = F.size("words")
    cuts = phrases.select("lang", "phrase", F.col("count").alias("a"), words.alias("words")).select(
        "lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")
    )
    parted = cuts.select(
        "lang",
        "phrase",
        "a",
        "cut",
        _part(F.col("words"), 1, F.col("cut")).alias("left_part"),
        _part(F.col("words"), F.col("cut") + 1, size).alias("right_part"),
    )
    left = counts.select("lang", F.col("phrase").alias("left_part"), F.col("count").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right_part"), F.col("count").alias("r"))
    known = parted.join(left, ["lang", "left_part"]).join(right, ["lang", "right_part"]).join(totals, "lang")
    # Whole decimals of 38 digits hold the products of corpora of up to 10^17 words.
    score = F.expr("(cast(a as decimal(18)) * cast(n as decimal(18)) * 1000) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    lowest = known.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("best.a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", *(f"best.{name}" for name in ("a", "l", "r", "n", "score")))
