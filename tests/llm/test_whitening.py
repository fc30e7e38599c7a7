"""Whitening against a dense solver over all different vectors."""

import numpy as np
import pytest

from jobforge.llm import whitening


@pytest.mark.parametrize(("dims", "n"), [(1, 5), (5, 3), (8, 100), (30, 90)])
def test_rank_one_updates_add_up(dims, n):
    rng = np.random.default_rng(dims)
    rows = rng.integers(-3, 4, (n, dims)) * rng.choice([1, 1e-3, 100], dims)
    rows[::5] = rows[0]  # repeats and zeros leave equal eigenvalues, which have to be set aside
    rows[1] = 0
    spectrum = np.zeros(dims), np.eye(dims)
    for row in rows:
        spectrum = whitening.rank_one(spectrum, row)
    values, vectors = spectrum
    whole = rows.T @ rows
    assert np.allclose(values, np.linalg.eigvalsh(whole), atol=1e-12 * whole.max()) and (np.diff(values) >= 0).all()
    assert np.allclose(vectors.T @ vectors, np.eye(dims), atol=1e-12)
    assert np.allclose(vectors * values @ vectors.T, whole, atol=1e-12 * whole.max())


def dense(rows, components):
    different = np.unique(rows, axis=0)
    n, total = len(different), different.sum(axis=0)
    centred = different - total / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    chosen = [i for i in range(len(values))[::-1] if values[i] > 1e-9 * values[-1]][:components]
    return n, ((n * rows - total) ** 2).sum(axis=1), (rows - total / n) @ basis[:, chosen] / np.sqrt(values[chosen]), values[chosen] / values.sum()


@pytest.mark.parametrize("kind", ["array<long>", "array<float>"])
def test_whitening(spark, kind):
    rng = np.random.default_rng(2)
    whole = kind == "array<long>"
    vectors = rng.integers(-20, 20, (500, 6)) @ rng.integers(-2, 3, (6, 6)) + 1_000_000 * whole
    vectors[100:300] = vectors[0]  # copies count once
    vectors[:, 5] = vectors[:, 4]  # one direction has no variance
    rows = [(n, v.tolist() if whole else (v / 8).tolist(), "own") for n, v in enumerate(vectors)]
    odd = [None, [], [1, None, 1, 1, 1, 1], [1, 2], *([] if whole else [[float("nan")] * 6, [float("inf")] * 6])]
    rows += [(None, v if v is None or whole else [x if x is None else float(x) for x in v], "own") for v in odd]
    frame = spark.createDataFrame(rows, f"vec_id long, embedding {kind}, n string").repartition(7)
    found = sorted(whitening.whiten(frame, components=16).collect(), key=lambda r: r["vec_id"])
    n, deviation, white, explained = dense(vectors if whole else vectors / 8, 16)
    assert [r["vec_id"] for r in found] == list(range(500)) and {r["n"] for r in found} == {n}
    got = np.array([r["whitened"] for r in found])
    assert got.shape == white.shape == (500, 5)
    assert np.allclose(got * np.sign((got * white).sum(axis=0)), white, atol=1e-9)
    assert np.allclose(found[0]["explained"], explained) and found[0]["identity_error"] < 1e-9
    assert [int(r["deviation"]) for r in found] == deviation.tolist() if whole else np.allclose([r["deviation"] for r in found], deviation)


def test_exact_squares_of_large_numbers():
    rows = np.array([[2**40 + 3, -(2**39) - 7, 5], [1, -1, 0]])
    assert whitening._sum_of_squares(rows) == [sum(int(x) ** 2 for x in row) for row in rows]


def test_too_few_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<double>")
    assert [(r["n"], r["whitened"], r["deviation"]) for r in whitening.whiten(frame).collect()] == [(1, [], 0.0)] * 2
    assert whitening.whiten(frame.where("vec_id = 3")).count() == whitening.whiten(frame.limit(0)).count() == 0
