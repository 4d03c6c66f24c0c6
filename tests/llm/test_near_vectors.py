import numpy as np

from tillroll.llm import near_vectors as nv

SCHEMA = "vec_id long, embedding array<float>, component_id string, node int, links int, content string, cell int"


def _table(spark, rows):
    return spark.createDataFrame([(n, vector, "a", 1, 2, "b", 3) for n, vector in rows], SCHEMA)


def _copies(rng, base, count, cosine):
    """Vectors at a given cosine from the first one, which comes first."""
    base = base / np.linalg.norm(base)
    aside = rng.standard_normal((count, len(base)))
    aside -= (aside @ base)[:, None] * base
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    return [base, *(cosine * base + np.sqrt(1 - cosine**2) * aside)]


def test_nearest_points_of_the_lattice():
    rng = np.random.default_rng(4)
    x = rng.uniform(-1, 1, (200, 8))
    whole = np.stack(np.meshgrid(*[[-1, 0, 1]] * 8, indexing="ij"), -1).reshape(-1, 8)
    half = np.stack(np.meshgrid(*[[-1.5, -0.5, 0.5, 1.5]] * 8, indexing="ij"), -1).reshape(-1, 8)
    points = np.concatenate([part[part.sum(axis=1) % 2 == 0] for part in (whole, half)])
    nearest = nv.nearest_point(x)
    neighbour, wall = nv.neighbouring_point(x, nearest)
    for row in range(len(x)):
        distance = ((points - x[row]) ** 2).sum(axis=1)
        assert np.isclose(((nearest[row] - x[row]) ** 2).sum(), distance.min())
        assert np.isclose(((neighbour[row] - nearest[row]) ** 2).sum(), 2) and wall[row] >= -1e-9


def test_groups_agree_with_comparing_all_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = list(rng.standard_normal((300, 64)))
    for count, cosine in ((40, 0.98), (3, 0.96), (5, 0.94), (10, 0.999)):
        vectors += _copies(rng, rng.standard_normal(64), count, cosine)
    vectors += [vectors[0]] * 5 + [3 * vectors[1]]
    rows = np.array(vectors, np.float32).astype(float)
    order = rng.permutation(len(rows))
    found = {row.vec_id: row for row in nv.near_vectors(_table(spark, [(n, rows[k].tolist()) for n, k in enumerate(order)])).collect()}
    units = rows[order] / np.linalg.norm(rows[order], axis=1)[:, None]
    near = units @ units.T >= 0.95
    component = np.arange(len(near))
    while ((lower := np.where(near, component, len(near)).min(axis=1)) != component).any():
        component = lower
    links = near.sum(axis=1) - 1
    got = np.array([found[n].n_links for n in range(len(near))])
    assert (got <= links).all() and got.sum() >= 0.98 * links.sum()
    assert [found[n].component_id for n in range(len(near))] == component.tolist()
    assert all(row.kept == (row.vec_id == row.component_id) for row in found.values())


def test_large_cells_are_compared_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(6)
    rows = list(enumerate(np.array(_copies(rng, rng.standard_normal(16), 60, 0.995)).tolist()))
    whole = sorted(map(tuple, nv.near_vectors(_table(spark, rows)).collect()))
    monkeypatch.setattr(nv, "BLOCK", 7)
    assert sorted(map(tuple, nv.near_vectors(_table(spark, rows)).collect())) == whole
    assert whole[0][1] == 60 and {row[2] for row in whole} == {0}


def test_vectors_without_a_direction_and_of_other_sizes(spark):
    odd = [None, [], [0.0, 0.0], [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0], [1.0], [1.0, 0.0], [2.0, 0.0], [1.0, 0.0, 0.0]]
    rows = [*enumerate(odd), (None, [1.0, 0.0]), (None, None), (8, [2.0, 0.0])]
    found = [tuple(row) for row in nv.near_vectors(_table(spark, rows)).collect()]
    alone = [(n, 0, n, True) for n in (0, 1, 2, 3, 4, 5, 6, 9)]
    assert sorted(row for row in found if row[0] is not None) == sorted([*alone, (7, 3, 7, True), (8, 3, 7, False), (8, 3, 7, False)])
    assert sorted((row for row in found if row[0] is None), key=str) == [(None, 0, None, True), (None, 3, 7, False)]
    assert nv.near_vectors(_table(spark, rows).limit(0)).count() == 0
