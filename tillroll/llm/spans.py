"""Where patterns match in a text, with Spark's own functions.

Spark gives the matches of a pattern and the text between them, but not their
positions; adding up the lengths of both gives those.  Positions count
characters from zero, ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Matches placed together; the square root of the most that texts usually have.
_BLOCK = 128

SPAN = "struct<start:int,end:int,value:string,part:string>"


def find_spans(text: Column, pattern: str, *, only_if: Column, part: int = 0) -> Column:
    """The leftmost non-overlapping matches of a pattern, as an array of ``SPAN``.

    ``part`` names the group whose text goes into the field of that name.
    ``only_if`` is a cheap test that texts without a match mostly fail.
    """
    pieces = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(part)) if part else values
    sizes = F.zip_with(pieces, values, lambda gap, value: F.struct(F.char_length(gap), F.char_length(value)))
    places = _once(F.slice(sizes, 1, F.size(values)), _places)
    joined = F.transform(
        F.arrays_zip(places.alias("place"), values.alias("value"), parts.alias("part")),
        lambda x: F.struct(
            x["place"]["start"].alias("start"), x["place"]["end"].alias("end"), x["value"].alias("value"), x["part"].alias("part")
        ),
    )
    return F.when(only_if & (F.size(values) > 0), joined).otherwise(F.expr(f"cast(array() as array<{SPAN}>)"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a value; functions of array elements inside of it do not work the value out again."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """An array cut into arrays of up to ``_BLOCK`` elements."""
    last = F.floor((F.greatest(F.size(items), F.lit(1)) - 1) / _BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda n: F.slice(items, n * _BLOCK + 1, _BLOCK))


def _places(sizes: Column) -> Column:
    """Starts and ends of matches, from the lengths of the text before each and of the match.

    Every step of a sum copies the list made so far, so matches are placed in
    blocks first, and then the blocks.
    """
    places = "array<struct<start:int,end:int>>"

    def place(state: Column, size: Column) -> Column:
        begin = state["at"] + size["col1"]
        end = begin + size["col2"]
        found = F.concat(state["found"], F.array(F.struct(begin.alias("start"), end.alias("end"))))
        return F.struct(end.alias("at"), found.alias("found"))

    def shift(state: Column, block: Column) -> Column:
        moved = F.transform(
            block["found"], lambda x: F.struct((x["start"] + state["at"]).alias("start"), (x["end"] + state["at"]).alias("end"))
        )
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["found"], F.array(moved)).alias("found"))

    def begin_with(kind: str) -> Column:
        return F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {kind})").alias("found"))

    blocks = F.transform(_blocks(sizes), lambda block: F.aggregate(block, begin_with(places), place))
    return F.aggregate(blocks, begin_with(f"array<{places}>"), shift, lambda state: F.flatten(state["found"]))


def named(spans: Column, kind: str, nth: int, *, kind_first: bool = False) -> Column:
    """Spans with their kind, as structs that sort by start, then the kinds' order, or the other way round."""

    def name(x: Column) -> Column:
        start, order = x["start"].alias("start"), F.lit(nth).alias("nth")
        first, second = (order, start) if kind_first else (start, order)
        return F.struct(first, second, x["end"].alias("end"), F.lit(kind).alias("kind"))

    return F.transform(spans, name)


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that share no character with any of the others, which are sorted by start.

    A span is compared with the blocks of others first, and only within those that it touches.
    """

    def touches(x: Column, y: Column) -> Column:
        return (x["start"] < y["end"]) & (y["start"] < x["end"])

    def bounded(block: Column) -> Column:
        low, high = F.array_min(F.transform(block, lambda y: y["start"])), F.array_max(F.transform(block, lambda y: y["end"]))
        return F.struct(low.alias("start"), high.alias("end"), block.alias("members"))

    def apart(blocks: Column) -> Column:
        return F.filter(spans, lambda x: ~F.exists(blocks, lambda b: touches(x, b) & F.exists(b["members"], lambda y: touches(x, y))))

    blocks = F.transform(_blocks(others), bounded)
    return F.when(F.size(others) > 0, _once(blocks, apart)).otherwise(spans)


def written(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ","
    )
