"""Byte-pair encoding as a streaming transducer, and incremental decoding.

Encoding merges symbols pair by pair in the order of the merge list.  Text
further right can change how earlier text is merged, but only so far: the
merge list bounds that distance.  The encoder merges a window of a word,
emits the tokens that lie beyond the bound from the window's end, and goes on
from there, so that a word of any length needs constant memory.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow_text import split_words, whole_batches

_NO_MERGE = 1 << 60

#: Encoded words that an encoder remembers before it forgets them all.
_REMEMBERED = 1 << 19

#: Texts worked on at a time in a task, in bytes.
_SLICE_BYTES = 4 << 20


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return [chr(byte) if byte in shown else chr(256 + hidden.index(byte)) for byte in range(256)]


def sufficient_lookahead(merges: Iterable[tuple[str, str]], suffix: str) -> int:
    """Symbols to the right of a token after which no further text can change it.

    Text to the right can keep the last agreed token ``u`` from standing alone
    only by a merge ``u v``.  That moves the disagreement left by ``u``, and
    only a later merge whose right part begins with ``u`` can move it on.  The
    result is the longest such chain through the merge list.
    """
    reach: dict[str, int] = {}
    longest = 0
    for left, right in merges:
        right = right.removesuffix(suffix) if suffix else right
        moved = len(left) + max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), moved)
        longest = max(longest, moved)
    return longest + 1


class Encoder:
    """The transducer of one vocabulary file.

    Supports files whose text rules are: composed (NFC) and lower-cased
    characters, words split by one pattern and shown as bytes.
    """

    def __init__(self, vocabulary: str):
        settings = json.loads(vocabulary)
        model = settings["model"]
        vocab = model["vocab"]
        merges = [tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.lookahead = sufficient_lookahead(merges, self.suffix)
        self.pieces = {number: piece for piece, number in (vocab | self.special).items()}
        self.merges = {
            vocab[left] << 32 | vocab[right]: rank << 32 | vocab[left + right]
            for rank, (left, right) in reversed(list(enumerate(merges)))
        }
        self.inner = [vocab[shown] for shown in byte_alphabet()]
        self.final = [vocab[shown + self.suffix] for shown in byte_alphabet()]
        self.sizes = {number: len(piece.removesuffix(self.suffix)) for piece, number in vocab.items()}
        splits = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # Only characters with the White_Space property count as white space in the file's patterns.
        self.words = regex.compile(splits.replace(r"[^\s", r"[^\p{White_Space}"))
        self.known: dict[str, tuple[int, ...]] = {}
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge symbols in rank order, leftmost first among equals."""
        find = self.merges.get
        ranks = [find(left << 32 | right, _NO_MERGE) for left, right in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) != _NO_MERGE:
            at = ranks.index(best)
            symbols[at : at + 2] = [best & 0xFFFFFFFF]
            del ranks[at]
            if at:
                ranks[at - 1] = find(symbols[at - 1] << 32 | symbols[at], _NO_MERGE)
            if at < len(ranks):
                ranks[at] = find(symbols[at] << 32 | symbols[at + 1], _NO_MERGE)
        return symbols

    def encode_word(self, word: bytes) -> Iterable[int]:
        """The tokens of one word, each as soon as no later byte can change it."""
        if len(word) > 4 * self.lookahead:
            return self._encode_long(word)
        inner = self.inner
        symbols = [inner[byte] for byte in word]
        symbols[-1] = self.final[word[-1]]
        return self.merge(symbols)

    def _encode_long(self, word: bytes) -> Iterator[int]:
        window = 4 * self.lookahead
        start = 0
        while len(word) - start > window:
            tokens = self.merge([self.inner[byte] for byte in word[start : start + window]])
            stable = start + window - self.lookahead
            for token in tokens:
                if start + self.sizes[token] > stable:
                    break
                start += self.sizes[token]
                yield token
        yield from self.encode_word(word[start:])

    def encode_chunk(self, chunk: str) -> list[int]:
        """The tokens of text without white space, special tokens recognised."""
        tokens: list[int] = []
        at = 0
        for found in self.specials.finditer(chunk):
            self._encode_plain(chunk[at : found.start()], tokens)
            tokens.append(self.special[found.group()])
            at = found.end()
        self._encode_plain(chunk[at:] if at else chunk, tokens)
        return tokens

    def _encode_plain(self, text: str, tokens: list[int]) -> None:
        if not text.isascii():
            # Lower-casing goes character by character, so that a final capital sigma is no special case.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        for word in self.words.findall(text.lower()):
            found = self.known.get(word)
            if found is None:
                if len(self.known) >= _REMEMBERED:
                    self.known.clear()
                found = tuple(self.encode_word(word.encode()))
                if len(word) < 64:
                    self.known[word] = found
            tokens.extend(found)


class Decoder:
    """Turns tokens back into text piece by piece, holding back bytes of unfinished characters."""

    def __init__(self, vocabulary: str):
        settings = json.loads(vocabulary)
        added = {token["content"]: token["id"] for token in settings["added_tokens"]}
        bytewise = (settings["decoder"] or {}).get("type") == "ByteLevel"
        raw = {ord(shown): byte for byte, shown in enumerate(byte_alphabet())}
        self.separator = b"" if bytewise else b" "
        self.pieces = {
            number: bytes(raw[ord(c)] for c in piece) if bytewise and piece not in added else piece.encode()
            for piece, number in (settings["model"]["vocab"] | added).items()
        }

    def stream(self, tokens: Iterable[int]) -> Iterator[str]:
        """Text as it becomes complete; bytes that form no character come out as U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        between = b""
        for token in tokens:
            yield state.decode(between + self.pieces[token])
            between = self.separator
        yield state.decode(b"", True)

    def decode(self, tokens: list[int]) -> str:
        """The whole text of a list of tokens, decoded in blocks."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        parts = []
        for at in range(0, len(tokens), 1 << 16):
            block = self.separator.join([self.pieces[token] for token in tokens[at : at + (1 << 16)]])
            parts.append(state.decode(self.separator + block if at else block))
        return "".join(parts) + state.decode(b"", True)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


@lru_cache(maxsize=1)
def _decoder(vocabulary: str) -> Decoder:
    return Decoder(vocabulary)


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer's JSON file, read where the driver can reach it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _encoded(encoder: Encoder, texts: pa.Array) -> pa.ListArray:
    """The token numbers of every text; each different word of a batch is encoded once."""
    words = split_words(texts)
    encoded = [encoder.encode_chunk(word) for word in words.distinct.to_numpy(zero_copy_only=False).tolist()]
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    flat = np.fromiter(chain.from_iterable(encoded), np.int32, int(sizes.sum()))
    first = np.cumsum(sizes) - sizes
    size = sizes[words.codes]
    ends = np.concatenate(([0], np.cumsum(size)))
    take = np.arange(ends[-1]) + np.repeat(first[words.codes] - ends[:-1], size)
    return pa.ListArray.from_arrays(pa.array(ends[words.starts].astype(np.int32)), pa.array(flat[take]))


def _decoded(decoder: Decoder, tokens: pa.ListArray) -> pa.Array:
    return pa.array([decoder.decode(some.values.to_numpy().tolist() if some.is_valid else []) for some in tokens], pa.string())


def encode_texts(
    docs: DataFrame, vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """The id and ``tokens`` (array of token numbers) of every row.

    Null, empty and blank texts have an empty array.  Texts are encoded whole.
    Ids are passed on as they are, null or repeated.  With ``decode``, a third
    column ``decoded`` has the text that the tokens stand for.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in whole_batches(batches, _SLICE_BYTES):
            columns = {"id": batch.column(0), "tokens": _encoded(encoder, batch.column(1))}
            if decode:
                columns["decoded"] = _decoded(_decoder(vocabulary), columns["tokens"])
            yield pa.RecordBatch.from_pydict(columns)

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {id_type}, tokens array<int>" + ", decoded string" * decode
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, vocabulary: str, *, tokens_col: str = "tokens") -> DataFrame:
    """The input's other columns and ``decoded``, the text of each row's tokens."""
    others = [name for name in encoded.columns if name != tokens_col]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(vocabulary)
        for batch in whole_batches(batches, _SLICE_BYTES):
            texts = _decoded(decoder, batch.column(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*others, "decoded"])

    schema = "".join(f"`{name}` {encoded.schema[name].dataType.simpleString()}, " for name in others)
    return encoded.select(*others, tokens_col).mapInArrow(decode, schema + "decoded string")


def tokens_digest(tokens: Column) -> Column:
    """SHA-256 of the token numbers as text, joined by one space."""
    return F.sha2(F.array_join(tokens.cast("array<string>"), " "), 256)
