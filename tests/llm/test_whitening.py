"""Whitened components agree with numpy on small made-up vectors."""

import numpy as np
import pytest

from roomscope.llm.whitening import whitened

#: Made up: repeated and equal vectors, -0.0, a repeated row, NULL, missing, infinite and NaN entries, a NULL id, a short vector.
RANDOM = np.random.default_rng(5).normal(size=(40, 6)) * np.array([4.0, 3.0, 2.0, 1.0, 0.5, 0.1])
ODD = [*[(k, row.tolist()) for k, row in enumerate(RANDOM)], *[(100 + k, RANDOM[3].tolist()) for k in range(30)],
       (200, [-0.0] * 6), (201, [0.0] * 6), (201, [0.0] * 6), (202, None), (203, [1.0, None, 0.0, 0.0, 0.0, 0.0]),
       (204, [float("inf")] * 6), (205, [float("nan")] * 6), (None, [1.0] * 6), (206, [1.0, 2.0])]


def vectors(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, x string, n int")


def expected(rows, by_count):
    """Numbers of each remaining row, by plain numpy."""
    kept = [(k, np.floor(256 * np.array(v + [0.0] * (6 - len(v)), np.float32).astype(float)).astype(int))
            for k, v in rows if v is not None and None not in v and np.isfinite(v).all()]
    x = np.array([v for _, v in kept])
    fit = x if by_count else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    return [k for k, _ in kept], n, ((n * x - sums) ** 2).sum(axis=1), white, values[::-1][:4] / values.sum()


@pytest.mark.parametrize("by_count", [False, True])
def test_components_match_numpy(spark, by_count):
    found = whitened(vectors(spark, ODD), by_count=by_count).collect()
    ids, n, deviation, white, explained = expected(ODD, by_count)
    assert {r["n"] for r in found} == {n}
    assert all(r["identity_error"] < 1e-9 for r in found)
    for component in range(4):
        rows = sorted(((-1 if r["vec_id"] is None else r["vec_id"], r["deviation"], r["whitened"], r["explained"]) for r in found if r["component"] == component + 1))
        sign = np.sign(white[0, component]) * np.sign(next(w for k, _, w, _ in rows if k == ids[0]))
        wanted = sorted((-1 if k is None else k, int(d), w * sign) for k, d, w in zip(ids, deviation, white[:, component]))
        assert [r[:2] for r in rows] == [w[:2] for w in wanted]
        assert [r[2] for r in rows] == pytest.approx([w[2] for w in wanted], abs=1e-9)
        assert rows[0][3] == pytest.approx(explained[component])


def test_large_entries_stay_exact_or_null(spark):
    found = {r["vec_id"]: r["deviation"] for r in whitened(vectors(spark, [(1, [1e3, 0.0]), (2, [1e3, 1.0]), (3, [3e3, 1.0])])).collect()}
    x = np.array([[256_000, 0], [256_000, 256], [768_000, 256]], object)
    assert found == dict(zip((1, 2, 3), ((3 * x - x.sum(axis=0)) ** 2).sum(axis=1)))
    assert {r["deviation"] for r in whitened(vectors(spark, [(1, [1e12, 0.0]), (2, [0.0, 1.0])])).collect()} == {None}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0]), (2, [1.0])], [(1, [])]])
def test_no_rows_without_variance(spark, rows):
    assert whitened(vectors(spark, rows)).collect() == []
