"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of a bounded sample
of labelled text.  A text is cut greedily into the longest phrases that the
sample contains; the language whose sample needs the fewest phrases, weighed
by the bits that point to a place in the sample, explains the text best.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow_text import whole_batches
from tillroll.llm.storage import keyed_rows, without_rows

#: The value for texts without any letter.
UNDETERMINED = "und"

#: Long texts are parsed in pieces of this many bytes, all in step; a piece
#: starts a new phrase, which adds one phrase per piece for every language.
PIECE = 1024

_SPACE = 32


def _clean(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes with every run of other ASCII characters as one space, and the texts' offsets."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    table = np.arange(256, dtype=np.uint8)
    table[:128] = [c if chr(c).isalpha() else _SPACE for c in range(128)]
    clean = table[raw]
    keep = np.ones(len(clean), bool)
    keep[1:] = (clean[1:] != _SPACE) | (clean[:-1] != _SPACE)
    before = np.concatenate(([0], np.cumsum(keep)))
    return clean[keep], before[offsets - offsets[0]]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring of ``text`` from state 0."""
    follow: list[dict[int, int]] = [{}]
    length, link = [0], [-1]
    last = 0
    for byte in text:
        state = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in follow[at]:
            follow[at][byte] = state
            at = link[at]
        if at >= 0:
            target = follow[at][byte]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(follow)
                follow.append(dict(follow[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and follow[at].get(byte) == target:
                    follow[at][byte] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    return follow


def parse_table(text: bytes, classes: np.ndarray, width: int) -> np.ndarray:
    """The greedy parse as one lookup per byte.

    Entry ``state * width + class`` holds the next state's row start, doubled,
    plus one if the byte begins a new phrase.  The last class stands for the
    end of a piece and changes nothing.
    """
    follow = suffix_automaton(text)
    first = np.zeros(width, np.int64)
    for byte, target in follow[0].items():
        first[classes[byte]] = target
    table = np.tile(first * width * 2 + 1, (len(follow), 1))
    for state, targets in enumerate(follow):
        for byte, target in targets.items():
            table[state, classes[byte]] = target * width * 2 + (state == 0)
    table[:, width - 1] = np.arange(len(follow)) * width * 2
    return table.astype(np.int32).ravel()


class Parser(NamedTuple):
    """Parse tables of several samples over one numbering of the bytes they use."""

    classes: np.ndarray
    width: int
    tables: list[np.ndarray]


def build_parser(samples: tuple[tuple[str, bytes], ...]) -> Parser:
    """The parser of the samples, in their order."""
    seen = sorted(set(b"".join(text for _, text in samples)))
    width = len(seen) + 2
    classes = np.full(256, width - 2, np.int32)
    classes[seen] = np.arange(len(seen))
    return Parser(classes, width, [parse_table(text, classes, width) for _, text in samples])


def count_phrases(texts: pa.Array, parser: Parser) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that each text needs under each sample, and the length parsed."""
    classes, width, tables = parser
    data, offsets = _clean(texts)
    sizes = np.diff(offsets)
    pieces = -(-sizes // PIECE)
    text_of = np.repeat(np.arange(len(sizes)), pieces)
    nth = np.arange(len(text_of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = offsets[:-1][text_of] + nth * PIECE
    ends = np.minimum(starts + PIECE, offsets[1:][text_of])
    coded = np.append(classes[data], width - 1).astype(np.int32)
    states = [np.zeros(len(starts), np.int32) for _ in tables]
    counts = [np.zeros(len(starts), np.int32) for _ in tables]
    order = np.argsort(starts - ends, kind="stable")
    starts, ends, text_of = starts[order], ends[order], text_of[order]
    active = len(starts)
    longest = int((ends - starts).max(initial=0))
    reach = np.searchsorted(starts - ends, -np.arange(longest), side="left")
    for step in range(longest):
        active = reach[step]
        column = coded[starts[:active] + step]
        for table, state, count in zip(tables, states, counts):
            now = state[:active]
            now >>= 1
            now += column
            np.take(table, now, out=now, mode="clip")
            count[:active] += now & 1
    total = [np.bincount(text_of, count, len(sizes)) for count in counts]
    return np.stack(total, axis=1) if total else np.zeros((len(sizes), 0)), sizes


def learn_samples(
    labelled: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 64,
    chars_per_text: int = 1024,
) -> tuple[tuple[str, bytes], ...]:
    """A bounded sample of text for each language, chosen by a hash of the id.

    At most ``texts_per_language`` texts serve a language, each with up to
    ``chars_per_text`` characters.  Rows without text or language are left out.
    """
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    order = "row_number() over (partition by lang order by xxhash64(id), id)"
    chosen = (
        usable.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
        .withColumn("nth", F.expr(order))
        .where(F.col("nth") <= texts_per_language)
        .select("id")
        .distinct()
    )
    texts = usable.select(
        F.col(id_col).alias("id"),
        F.col(lang_col).alias("lang"),
        F.substring(text_col, 1, chars_per_text).alias("text"),
    ).join(chosen, "id", "left_semi")
    by_language: dict[str, list[str]] = {}
    for row in texts.orderBy("lang", F.xxhash64("id"), "id", "text").collect():
        by_language.setdefault(row.lang, []).append(row.text)
    found = ((lang, _clean(pa.array([" ".join(parts)]))[0].tobytes()) for lang, parts in by_language.items())
    return tuple((lang, text) for lang, text in found if text.strip())


def identify_language(
    docs: DataFrame,
    samples: tuple[tuple[str, bytes], ...],
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: the id, ``lang_pred`` and ``score``.

    ``score`` runs from 0 to 1: 1 minus the ratio of the best language's cost
    to the next one's, stretched so that clear texts come near 1.  Texts that are null, empty or
    without a letter, and all texts when there is no sample, get ``und`` and 0.
    Equal costs go to the language first in alphabetical order.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = np.array([lang for lang, _ in samples] + [UNDETERMINED], dtype=object)
    bits = np.array([np.log2(len(text) + 1) for _, text in samples])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = build_parser(samples)  # for this task only: it is large, and workers live on
        for batch in whole_batches(batches, 4 << 20):
            texts = batch.column(1)
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best = np.full(len(texts), len(samples))
            score = np.zeros(len(texts))
            if samples:
                phrases, _ = count_phrases(texts, parser)
                cost = phrases * bits
                best = np.where(letters, cost.argmin(axis=1), len(samples))
                low = np.sort(cost, axis=1)
                margin = 1 - low[:, 0] / np.maximum(low[:, 1], 1e-9) if len(samples) > 1 else 1.0
                score = np.where(letters, np.clip(np.sqrt(margin), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                names=["id", "lang_pred", "score"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(predict, f"id {id_type}, lang_pred string, score double")
    return found.withColumnRenamed("id", id_col)


def drop_undetermined(docs: DataFrame, samples: tuple[tuple[str, bytes], ...], *, text_col: str = "text") -> DataFrame:
    """The documents that are in one of the known languages; their ids play no part.

    Without samples no language is known, and every text with a letter stays.
    """
    if not samples:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    rows, row_col = keyed_rows(docs)
    found = identify_language(rows, samples, id_col=row_col, text_col=text_col)
    return without_rows(rows, found.where(F.col("lang_pred") == UNDETERMINED), row_col)
