"""Credentials in text, by pattern and by sliding-window entropy.

Patterns find assignments, access keys and long hexadecimal strings.  Beyond
them, any long unbroken string is a candidate: a window slides over it, counts
of its characters are kept up to date one character at a time, and the
Shannon entropy of the best window decides, with a limit for each class of
characters.  Strings that are known to be harmless are let go.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.spans import apart_from, find_spans, named

ASSIGN = (
    "((?i:password|passwd|secret|token|api_?key))"
    "[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]++)"
)
ACCESS = "AKIA[A-Z0-9]{14,}+"
HEX = "(?<![0-9a-f])[0-9a-f]{16,}+"
CANDIDATE = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"

WINDOW = 20

#: Character classes with the least entropy, in bits per character, that a
#: window of random characters of the class practically always exceeds.
CLASSES = (("^[0-9A-Fa-f]+$", 2.8), ("^[A-Za-z0-9+/_=-]+$", 3.5))

#: A word in a path: in one case or with capitals at the start of its parts, few digits at its end.
PATH_WORD = "(?:(?:[A-Z]{0,4}[a-z]{2,}+)++|[A-Z]++|[a-z])?[0-9]{0,4}+"

#: Harmless strings: words and numbers alone, words joined by marks, paths, UUIDs.
#: Random keys hold slashes too, so a string with one must consist of words.
ALLOWED = (
    "^[A-Za-z+_=-]+$",
    "^[0-9+/_=-]+$",
    "^(?:[A-Za-z]*+[+_=-]++)*+[A-Za-z]*+[0-9]{0,4}$",
    f"^(?:{PATH_WORD}[+/_=-]++)*+{PATH_WORD}$",
    "^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
)

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


#: What the sum of ``n * log2(n)`` gains when a count grows from n to n + 1.
GAINS = [(n + 1) * math.log2(n + 1) - (n * math.log2(n) if n else 0.0) for n in range(WINDOW + 1)]


def window_entropy(value: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of a string.

    Keeps the sum of ``n * log2(n)`` over the window's character counts; a
    character that enters or leaves changes one count and one term.  Strings
    shorter than a window give 0.
    """
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    left = F.concat(F.array_repeat(F.lit(-1), WINDOW), codes)
    moves = F.slice(F.zip_with(codes, left, lambda a, b: F.struct(a.alias("enters"), b.alias("leaves"))), 1, F.size(codes))
    gains = F.lit(GAINS)
    begin = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(1e9).alias("least"),
        F.lit(0).alias("size"),
    )

    def slide(state: Column, move: Column) -> Column:
        enters, leaves, counts = move["enters"], move["leaves"], state["counts"]
        remain = F.get(counts, leaves) - 1 + (enters == leaves).cast("int")
        lost = F.when(leaves >= 0, F.get(gains, remain)).otherwise(0.0)
        return F.struct(
            F.transform(counts, lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int")).alias("counts"),
            (state["total"] + F.get(gains, F.get(counts, enters)) - lost).alias("total"),
            F.when(state["size"] >= WINDOW, F.least(state["least"], state["total"])).otherwise(1e9).alias("least"),
            (state["size"] + 1).alias("size"),
        )

    def finish(state: Column) -> Column:
        least = F.least(state["least"], state["total"])
        return F.when(state["size"] >= WINDOW, math.log2(WINDOW) - least / WINDOW).otherwise(0.0)

    return F.aggregate(moves, begin, slide, finish)


def looks_random(value: Column) -> Column:
    """Whether a candidate exceeds the entropy limit of its character class and is not known as harmless."""
    limit = F.lit(99.0)
    for pattern, least in reversed(CLASSES):
        limit = F.when(value.rlike(pattern), least).otherwise(limit)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    return F.when(allowed, False).otherwise(window_entropy(value) >= limit)


def find_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``base`` and ``spans``.

    Both are arrays of ``start, nth, end, kind``, sorted; ``base`` has what the
    patterns find, ``spans`` adds high-entropy strings that overlap none of
    it.  Null and empty texts have none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lower = F.lower(text)
    keyword = lower.contains("passw") | lower.contains("secret") | lower.contains("token") | lower.contains("api")
    assign = F.filter(find_spans(text, ASSIGN, only_if=keyword, part=2), lambda x: F.char_length(x["part"]) >= 12)
    found = docs.select(
        F.col(id_col).alias("id"),
        named(assign, "assign", 0).alias("assign"),
        named(find_spans(text, ACCESS, only_if=text.contains("AKIA")), "access", 1).alias("access"),
        named(find_spans(text, HEX, only_if=text.rlike("[0-9a-f]{16}")), "hex", 2).alias("hex"),
        find_spans(text, CANDIDATE, only_if=text.rlike(CANDIDATE)).alias("candidates"),
    )
    base = found.select("id", F.array_sort(F.concat("assign", "access", "hex")).alias("base"), "candidates")
    random = F.filter(apart_from(F.col("candidates"), F.col("base")), lambda x: looks_random(x["value"]))
    return base.select(
        F.col("id").alias(id_col),
        "base",
        F.array_sort(F.concat("base", named(random, "entropy", 3))).alias("spans"),
    )
