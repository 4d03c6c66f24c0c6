"""Working on batches of text as Arrow and numpy arrays inside tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """The words of a batch of texts, in order.

    ``distinct`` holds each different word once, ``codes`` the position there
    of every word of the batch, and text ``i`` owns ``codes[starts[i]:starts[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def split_words(texts: pa.Array, *, lower: bool = False) -> Words:
    """Split texts at runs of ASCII white space; null and blank texts have no words."""
    if lower:
        # Before the cast: Arrow lower-cases a slice wrongly after one.
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words = lists.flatten()
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts -= starts[0]
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    if not filled.all():
        kept_before = np.concatenate(([0], np.cumsum(filled)))
        codes, starts = codes[filled], kept_before[starts]
    return Words(encoded.dictionary, codes, starts)


def return_memory() -> None:
    """Give free memory back to the system; workers live on between tasks and operators."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def whole_batches(batches: Iterator[pa.RecordBatch], text_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``text_bytes`` at most; a longer row is a slice of its own."""
    return_memory()
    for batch in batches:
        rows = max(1, batch.num_rows)
        step = max(1, int(rows * text_bytes / max(text_bytes, batch.nbytes)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)
    return_memory()
