"""Near-duplicate and whitened embeddings against direct computations on made-up vectors."""

import math

import numpy as np
import pytest

from weft.llm import vectors, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, node string, key int, number int"
ODD = [None, [], [0.0] * 24, [1.0, None] + [0.0] * 22, [math.nan] * 24, [math.inf] + [1.0] * 23]


def frame(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], None, "n", 1, 2)
                                  for i, v in rows], SCHEMA)


@pytest.fixture(scope="module")
def made():
    """Vectors in groups around the least cosine, with copies."""
    rng = np.random.default_rng(5)
    out = []
    for _ in range(120):
        centre = rng.standard_normal(24)
        for spread in rng.uniform(0.02, 0.6, size=rng.integers(1, 6)):
            out.append((centre / np.linalg.norm(centre) + spread * rng.standard_normal(24) / 24 ** 0.5).astype(np.float32))
    out += out[:20] + [out[3]] * 30 + [-out[5], out[6] * 7]
    return [(1000 - i, v) for i, v in enumerate(out)]


def direct(rows, least=0.9):
    ids = np.array([i for i, _ in rows])
    x = np.stack([v for _, v in rows]).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= least
    low = ids
    while True:
        new = np.where(near, low, 1 << 40).min(1)
        if (new == low).all():
            return {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(1), low)}
        low = new


@pytest.mark.parametrize("slice_rows", [2048, 16])
def test_near_groups_equal_all_comparisons(spark, made, slice_rows):
    want = direct(made)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_groups(frame(spark, made), slice_rows=slice_rows).collect()}
    assert set(got) == set(want)
    links = sum(n for n, _ in want.values())
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.99 * links
    assert sum(got[i] == want[i] for i in want) >= 0.98 * len(want)


def test_lattice_points_are_the_nearest():
    rng = np.random.default_rng(1)
    x = rng.normal(scale=2, size=(300, 8))
    points = vectors.nearest_points(x, 4)
    whole = np.abs(points - np.rint(points)).max(2) < 1e-9
    half = np.abs(points - 0.5 - np.rint(points - 0.5)).max(2) < 1e-9
    assert (whole ^ half).all() and (points.sum(2) % 2 == 0).all()
    gaps = ((x[:, None] - points) ** 2).sum(2)
    around = ((x[:, None] - points[:, :1] - vectors.SHORTEST[None]) ** 2).sum(2)
    assert (gaps[:, 0] <= around.min(1) + 1e-9).all() and (gaps[:, 0] <= 1 + 1e-9).all()


def test_odd_vectors_link_with_nothing(spark):
    rows = list(enumerate(ODD)) + [(None, [1.0, 2.0]), (10, [1.0, 2.0]), (10, [1.0, 2.0]), (11, [2.0, 4.0]), (12, [-0.0, 1.0]), (13, [0.0, 1.0])]
    got = sorted(map(tuple, vectors.near_groups(frame(spark, rows)).collect()), key=str)
    assert got == sorted([(i, 0, i, True) for i in range(6)] + [(None, 3, 10, False), (10, 3, 10, True), (10, 3, 10, True), (11, 3, 10, False),
                         (12, 1, 12, True), (13, 1, 12, False)], key=str)
    assert vectors.near_groups(frame(spark, [])).count() == 0


def test_whitened_equals_numpy(spark, made):
    rows = made + [(2000 + i, v) for i, v in enumerate(ODD)] + [(3000, [1.0] * 5), (None, made[0][1])]
    got = whitening.whitened(frame(spark, rows), components=8).collect()
    kept = made + [(2002, ODD[2]), rows[-1]]
    x = np.floor(64 * np.stack([v for _, v in kept]).astype(float)) + 1_000_000
    n, z = len(x), len(x) * x - x.sum(0)
    values, axes = np.linalg.eigh((z / n).T @ (z / n) / n)
    values, axes = values[::-1], axes[:, ::-1]
    want = z / n @ axes[:, :8] / np.sqrt(values[:8])
    rank = {(-1 if i is None else i): k for k, (i, _) in enumerate(kept)}
    assert len(got) == 8 * n and {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    table = np.zeros_like(want)
    for r in got:
        k = rank[-1 if r.vec_id is None else r.vec_id]
        table[k, r.component - 1] = r.whitened
        assert r.deviation == int((z[k] ** 2).sum()) and abs(r.explained - values[r.component - 1] / values.sum()) < 1e-9
    assert np.abs(table * np.sign((table * want).sum(0)) - want).max() < 1e-8


def test_whitened_without_variance(spark):
    one = whitening.whitened(frame(spark, [(1, [1.0, 2.0])])).collect()
    assert [(r.component, r.whitened, r.deviation) for r in one] == [(1, None, 0), (2, None, 0)]
    line = whitening.whitened(frame(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0])])).collect()
    assert sorted((r.vec_id, r.component, r.whitened and abs(round(r.whitened, 9))) for r in line) == [
        (1, 1, 1.0), (1, 2, None), (2, 1, 1.0), (2, 2, None)]
    assert whitening.whitened(frame(spark, [(1, None)])).count() == 0
