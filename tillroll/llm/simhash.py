"""Near duplicates by SimHash fingerprint, found through anchor points.

A fingerprint has 64 bits in three parts.  Of two fingerprints that differ in
few bits, one part differs in a third of them at most.  In each part the
anchors are the words of a covering code: every value is within one bit of an
anchor.  A fingerprint is at home at its nearest anchor and is copied to every
anchor within that radius plus the part's share of the allowed difference, so
any two near fingerprints meet at a home anchor of one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow_text import whole_batches
from tillroll.llm.components import connected_components
from tillroll.llm.storage import keyed_rows, stored, with_group_facts, without_rows

SEED = 42

#: First bit and width of each part.
PARTS = ((0, 22), (22, 21), (43, 21))

#: The first 15 bits of a part carry a Hamming code, which covers every value
#: within one bit; the other bits are kept as they are.
CODE_BITS = 15
CHECKS = tuple(sum(1 << (place - 1) for place in range(1, CODE_BITS + 1) if place >> k & 1) for k in range(4))


def fingerprint(text: str | None, words_per_shingle: int = 4) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    Words are lower-cased in A-Z and end at ASCII white space.  A text with
    fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(words_per_shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[start:end], SEED) for start, end in zip(starts.tolist(), ends[last:].tolist())], np.uint64
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 4
) -> DataFrame:
    """``id`` and ``fingerprint`` (its 64 bits as a BIGINT) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_batches(batches, 4 << 20):
            found = np.fromiter(
                (fingerprint(text.as_py(), words_per_shingle) for text in batch.column(1)), np.uint64, batch.num_rows
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(compute, f"id {id_type}, fingerprint long")


def _syndrome(value: int) -> int:
    """Which of the code's bits to flip for the nearest anchor; 0 if the value is one."""
    return sum(((value & check).bit_count() & 1) << k for k, check in enumerate(CHECKS))


def anchor_offsets(width: int, radius: int) -> list[list[int]]:
    """For each syndrome, the bit flips that lead to an anchor at most ``radius`` bits away."""
    found: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for flips in range(radius + 1):
        for places in combinations(range(width), flips):
            offset = sum(1 << place for place in places)
            found[_syndrome(offset)].append(offset)
    return found


def _anchors(value: Column, width: int, radius: int, part: int) -> Column:
    """The anchors near a part's value, as an array of numbers that also name the part."""
    syndrome = F.lit(0)
    for k, check in enumerate(CHECKS):
        syndrome = syndrome + F.bit_count(value.bitwiseAND(F.lit(check))) % 2 * (1 << k)
    offsets = F.element_at(F.lit(anchor_offsets(width, radius)), syndrome + 1)
    return F.transform(offsets, lambda offset: value.bitwiseXOR(offset.cast("long")) + (part << 32))


def near_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints with at most ``max_bits`` differing bits.

    ``distinct`` holds each fingerprint once, in column ``fingerprint``.  A
    pair can appear more than once.
    """
    share = max_bits // len(PARTS)
    homes, copies = [], []
    for part, (first, width) in enumerate(PARTS):
        value = F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1))
        homes.append(_anchors(value, CODE_BITS, 1, part)[0])
        copies.append(_anchors(value, width, 1 + share, part))
    home = distinct.select(F.col("fingerprint").alias("a"), F.explode(F.array(*homes)).alias("anchor"))
    copied = distinct.select(F.col("fingerprint").alias("b"), F.explode(F.flatten(F.array(*copies))).alias("anchor"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    # Spark judges both sides by the table before its rows are multiplied and would broadcast dozens of copies of each.
    return home.join(copied.hint("merge"), "anchor").where(near).select("a", "b")


def near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_per_shingle: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """One row per document: the id, its ``fingerprint`` in hex and its ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id that links lead to.  Texts
    that are null or have no words have fingerprint zero and are linked like
    any other.  Repeated rows come back repeatedly.  A null id is never a
    component's id unless no member has another.
    """
    marked = stored(
        fingerprints(docs, id_col=id_col, text_col=text_col, words_per_shingle=words_per_shingle), "fingerprints"
    )
    classes = stored(
        marked.groupBy("fingerprint").agg(F.min("id").alias("least_id"), F.count("*").alias("size")), "fingerprint-classes"
    )
    linked = connected_components(near_fingerprints(classes.select("fingerprint"), max_bits))
    grouped = classes.join(linked, classes.fingerprint == linked.node, "left").select(
        "fingerprint", "least_id", "size", F.coalesce("component", "fingerprint").alias("component")
    )
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    labels = stored(grouped.join(least, "component").select("fingerprint", "size", "component_id"), "fingerprint-components")
    return with_group_facts(marked, labels, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """The documents with one of each group of near duplicates: one with the smallest id.

    Ids can be null or repeated; a row with a null id stays only if no near duplicate has another.
    """
    rows, row_col = keyed_rows(docs)
    rank = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(row_col).alias("row"))
    ranked = rows.select(rank.alias("rank"), F.col(text_col).alias("text"))
    found = near_duplicates(ranked, id_col="rank", text_col="text", **options)
    dropped = found.where(F.col("rank.row") != F.col("component_id.row"))
    return without_rows(rows, dropped.select(F.col("rank.row").alias(row_col)), row_col)
