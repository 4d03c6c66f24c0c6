"""Near-duplicate embeddings, found through cells of a lattice.

Random projections cut a vector's direction into points of eight coordinates,
and each is rounded to the E8 lattice, the densest packing there is of eight
coordinates.  The lattice points of a table's projections together name a cell.
A vector is placed in its own cell and in the nearest neighbouring cells of
every table, so that two near vectors practically always meet somewhere.  Where
they meet, the cosine of their full vectors decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow_text import whole_batches
from tillroll.llm.components import connected_components
from tillroll.llm.storage import stored

#: Independent sets of projections.
TABLES = 3

#: Lattice points that name a cell.
POINTS = 4

#: Cells of a table that a vector is placed in: its own and the nearest others.
PLACES = 4

#: Distance between neighbouring coordinates of a table's lattice, for vectors of length one.
SPACING = 0.45

#: Vectors of one cell that are compared as one block; larger cells are cut into pairs of blocks.
BLOCK = 1024

_SEED = 42
_UNIT, _WEIGHT = 2.0**22, 2.0**12


@lru_cache(maxsize=8)
def _projections(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions of all tables in whole numbers, as columns, and the shift of each.

    Within a table the directions are at right angles as far as the size of
    the vectors allows.
    """
    random = np.random.default_rng(_SEED)
    tables = []
    for _ in range(TABLES):
        wanted, columns = 8 * POINTS, []
        while wanted > 0:
            basis, _ = np.linalg.qr(random.standard_normal((size, size)))
            columns.append(basis[:, :wanted])
            wanted -= size
        tables.append(np.concatenate(columns, axis=1))
    shifts = random.uniform(0, 2, (TABLES, POINTS, 8))
    return np.rint(np.concatenate(tables, axis=1) * _WEIGHT), shifts


def _even_point(x: np.ndarray) -> np.ndarray:
    """The nearest point of whole coordinates with an even sum."""
    point = np.rint(x)
    rest = x - point
    worst = np.abs(rest).argmax(axis=-1)[..., None]
    odd = point.sum(axis=-1, keepdims=True) % 2 != 0
    moved = np.take_along_axis(point, worst, -1) + np.where(np.take_along_axis(rest, worst, -1) >= 0, 1, -1) * odd
    np.put_along_axis(point, worst, moved, -1)
    return point


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point: all coordinates whole or all halves, with an even sum."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=-1) <= ((x - half) ** 2).sum(axis=-1)
    return np.where(closer[..., None], whole, half)


def neighbouring_point(x: np.ndarray, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lattice point across the nearest wall of a point's cell, and how far off that wall is.

    A cell's nearest neighbours differ by two coordinates of one or by eight
    of a half with an even number of minus signs.
    """
    rest = x - point
    signs = np.where(rest >= 0, 1.0, -1.0)
    order = np.abs(rest).argsort(axis=-1)
    two = np.zeros_like(rest)
    np.put_along_axis(two, order[..., 6:], np.take_along_axis(signs, order[..., 6:], -1), -1)
    eight = signs / 2
    odd = (signs < 0).sum(axis=-1, keepdims=True) % 2 != 0
    least = order[..., :1]
    np.put_along_axis(eight, least, np.take_along_axis(eight, least, -1) * np.where(odd, -1, 1), -1)
    reach_two, reach_eight = (two * rest).sum(axis=-1), (eight * rest).sum(axis=-1)
    step = np.where((reach_two >= reach_eight)[..., None], two, eight)
    return point + step, 1 - np.maximum(reach_two, reach_eight)


def cells(units: np.ndarray) -> np.ndarray:
    """The cells of vectors of length one, as numbers by vector, table and place.

    Projections are sums of whole numbers, so that a vector has the same cells
    wherever and beside whatever others it is looked at.
    """
    count, size = units.shape
    directions, shifts = _projections(size)
    x = np.rint(units * _UNIT) @ directions / (_UNIT * _WEIGHT * SPACING)
    x = x.reshape(count, TABLES, POINTS, 8) + shifts
    point = nearest_point(x)
    neighbour, wall = neighbouring_point(x, point)
    # Either lattice point can stand at each place of a cell's name; those with the nearest walls come first.
    choices = np.array(list(product((0, 1), repeat=POINTS)))
    chosen = choices[(wall @ choices.T).argsort(axis=-1, kind="stable")[..., :PLACES]]
    names = np.where(chosen[..., None] == 1, neighbour[:, :, None], point[:, :, None])
    return _numbered((2 * names).astype(np.int64).reshape(count, TABLES, PLACES, -1), size)


def _numbered(names: np.ndarray, size: int) -> np.ndarray:
    """One number for each cell name, made of its lattice points, its table and the size of the vectors."""
    number = np.full(names.shape[:-1], size, np.uint64) * np.uint64(TABLES) + np.arange(TABLES, dtype=np.uint64)[:, None]
    for column in np.moveaxis(names.view(np.uint64), -1, 0):
        number = (number ^ column) * np.uint64(0x9E3779B97F4A7C15)
        number ^= number >> np.uint64(29)
    return number.view(np.int64)


def _units(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of one size as rows of length one in double precision, and their places; those without a direction are left out."""
    lists = vectors.to_numpy(zero_copy_only=False)
    rows = np.stack(lists).astype(float) if len(lists) else np.empty((0, 1))
    with np.errstate(all="ignore"):
        rows = rows / np.abs(rows).max(axis=1, keepdims=True)
        rows /= np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    valid = np.isfinite(rows).all(axis=1)
    return rows[valid], np.flatnonzero(valid)


def _placed(vectors: DataFrame) -> DataFrame:
    """``node`` and ``cell`` for every place of every vector."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_batches(batches, 2 << 20):
            sizes = batch.column(1).value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                units, valid = _units(batch.column(1).take(pa.array(rows)))
                found = cells(units)
                nodes = batch.column(0).take(pa.array(np.repeat(rows[valid], TABLES * PLACES)))
                yield pa.RecordBatch.from_arrays([nodes, pa.array(found.ravel())], names=["node", "cell"])

    return vectors.select("node", "vector").mapInArrow(place, "node long, cell long")


def _first_meeting(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The lowest number of a cell that each pair of vectors shares."""
    shared = (one[:, :, :, None] == other[:, :, None, :]).any(axis=-1)
    return np.where(shared, one, np.iinfo(np.int64).max).min(axis=(1, 2))


def _compared(
    cell: int, units: np.ndarray, copies: np.ndarray, sides: np.ndarray, least_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a group, the copies it is linked to first in this cell, and the first vector it can reach.

    ``sides`` is 0 throughout in a cell of one block.  In a pair of blocks it
    is 1 or 2, and only vectors of different blocks are compared.
    """
    near = units @ units.T >= least_cosine
    np.fill_diagonal(near, False)
    if sides[0]:
        near &= sides[:, None] != sides
    one, other = np.nonzero(np.triu(near))
    links = np.zeros(len(units), np.int64)
    reach = np.arange(len(units))
    if not len(one):
        return links, reach
    members = np.flatnonzero(near.any(axis=1))
    own = np.zeros((len(units), TABLES, PLACES), np.int64)
    own[members] = cells(units[members])
    for at in range(0, len(one), 1 << 14):
        a, b = one[at : at + (1 << 14)], other[at : at + (1 << 14)]
        counted = _first_meeting(own[a], own[b]) == cell
        np.add.at(links, a[counted], copies[b[counted]])
        np.add.at(links, b[counted], copies[a[counted]])
    while True:
        before = reach.copy()
        np.minimum.at(reach, one, before[other])
        np.minimum.at(reach, other, before[one])
        reach = reach[reach]
        if (reach == before).all():
            return links, reach


def _linked(grouped: DataFrame, least_cosine: float) -> DataFrame:
    """``node``, its ``links`` counted in a cell and a node it can ``reach``, from rows sorted by cell and pair of blocks."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            units, valid = _units(group.column("vector"))
            if len(units) < 2:
                continue
            nodes, copies, sides = (group.column(name).to_numpy()[valid] for name in ("node", "copies", "side"))
            links, reach = _compared(group.column("cell")[0].as_py(), units, copies, sides, least_cosine)
            found = (links > 0) | (reach != np.arange(len(reach)))
            if found.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[found]) for values in (nodes, links, nodes[reach])], names=["node", "links", "reach"]
                )

    return grouped.mapInArrow(compare, "node long, links long, reach long")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with equal cell and pair of blocks together, where there are at least two."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(name).to_numpy() for name in ("cell", "pair")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        if rest and [rest[-1].column(name)[-1].as_py() for name in ("cell", "pair")] != keys[:, 0].tolist():
            yield from _whole(rest)
            rest = []
        bounds = [0, *cuts.tolist(), batch.num_rows]
        for start, end in zip(bounds[:-2], bounds[1:-1]):
            if rest or end - start > 1:
                yield from _whole([*rest, batch.slice(start, end - start)])
                rest = []
        rest.append(batch.slice(bounds[-2]))
    yield from _whole(rest)


def _whole(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if sum(part.num_rows for part in parts) > 1:
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def _in_blocks(placed: DataFrame, classes: DataFrame) -> DataFrame:
    """The vectors of every cell that has several, with the pair of blocks that they are compared in.

    A cell of up to ``BLOCK`` vectors is one group.  A larger one is dealt into
    blocks, and every block meets itself and every other one in a group of its own.
    """
    sizes = placed.groupBy("cell").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("long")
    dealt = placed.join(sizes, "cell").select(
        "node", "cell", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).alias("block")
    )
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    low, high = F.least("block", "other"), F.greatest("block", "other")
    pairs = dealt.select("node", "cell", "blocks", "block", other).select(
        "node",
        "cell",
        (low * F.col("blocks") + high).alias("pair"),
        F.when(low == high, 0).when(F.col("block") == low, 1).otherwise(2).alias("side"),
    )
    return pairs.join(classes.select("node", "vector", "copies"), "node")


def near_vectors(
    vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", least_cosine: float = 0.95
) -> DataFrame:
    """One row per vector: the id, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if their cosine in double precision is at least
    ``least_cosine``.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the rows that have it.  Links below the limit never appear; very few of
    those just above it can be missed, when two vectors share no cell.

    Rows with equal vectors are compared once and counted each.  Vectors of
    different sizes are never linked.  Null, empty and zero vectors and those
    with null or non-finite numbers have no links and are kept.  A null id is a
    component's id only if no member has another.
    """
    item = F.col(vector_col)
    valid = item.isNotNull() & F.forall(item, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    valid = F.coalesce(valid & F.exists(item, lambda x: x != 0), F.lit(False))
    rows = vectors.select(
        F.col(id_col).alias("id"),
        F.when(valid, F.struct(F.xxhash64(F.lit(1), item), F.xxhash64(F.lit(2), item))).alias("content"),
        item.alias("vector"),
    )
    found = rows.where("content is not null").groupBy("content")
    classes = stored(
        found.agg(F.min("id").alias("least_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")).withColumn(
            "node", F.monotonically_increasing_id()
        ),
        "vector-classes",
    )
    placed = stored(_placed(classes), "vector-cells")
    grouped = _in_blocks(placed, classes)
    grouped = grouped.repartition("cell", "pair").sortWithinPartitions("cell", "pair")
    links = stored(_linked(grouped, least_cosine), "vector-links")
    reached = connected_components(links.select(F.col("node").alias("a"), F.col("reach").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = (
        classes.drop("vector")
        .join(counted, "node", "left")
        .join(reached, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    least = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    labels = labelled.join(least, "component").select(
        "content", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.when(F.col("content").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return rows.drop("vector").join(labels, "content", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
