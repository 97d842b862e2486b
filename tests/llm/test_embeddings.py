"""Near-duplicate links and whitening of embeddings, against numpy on built vectors."""

from __future__ import annotations

import numpy as np
import pytest

from courtline.llm import embedding_links, whitening
from courtline.llm.embedding_links import link_embeddings
from courtline.llm.whitening import leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, component string"
NAN, INFINITE = float("nan"), float("inf")


def cluster(rng, centre: np.ndarray, size: int, noise: float) -> list[list[float]]:
    near = centre + noise * rng.standard_normal((size, len(centre)))
    return near.astype(np.float32).tolist()


def table(spark, rows):
    return spark.createDataFrame([(*r, "an extra column") for r in rows], SCHEMA)


def brute_force(rows) -> dict[int, tuple[int, int]]:
    """Links and smallest reachable id, by comparing every two vectors."""
    near = {i: set() for i, *_ in rows}
    for i, a, label in rows:
        for j, b, other in rows:
            if i != j and label == other and len(a) == len(b):
                a64, b64 = np.array(a, float), np.array(b, float)
                if a64 @ b64 / np.linalg.norm(a64) / np.linalg.norm(b64) >= 0.98:
                    near[i].add(j)
    found = {}
    for i in near:
        reached, open_ids = {i}, [i]
        while open_ids:
            new = near[open_ids.pop()] - reached
            reached |= new
            open_ids += new
        found[i] = (len(near[i]), min(reached))
    return found


@pytest.mark.parametrize("part_rows", [12, 1500])
def test_links_equal_all_pairs(spark, monkeypatch, part_rows):
    """Few rows a part: cells are split by signs, and crowded ones dealt into parts."""
    monkeypatch.setattr(embedding_links, "PART_ROWS", part_rows)
    rng = np.random.default_rng(5)
    vectors = [v.tolist() for v in rng.standard_normal((80, 16)).astype(np.float32)]
    for noise in (0.02, 0.1, 0.14, 0.2):  # cosines from far above the threshold to below it
        vectors += cluster(rng, rng.standard_normal(16), 25, noise)
    vectors += [vectors[0]] * 30  # equal ones, more than fit in a part
    vectors += [[2 * x for x in vectors[1]], [1.0, 2.0], [1.0, 2.1], [-1.0, -2.0]]
    order = rng.permutation(len(vectors))
    rows = [(int(i) + 100, vectors[k], int(i) % 2) for i, k in enumerate(order)]
    want = brute_force(rows)
    assert sum(links > 0 for links, _ in want.values()) > 60
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_embeddings(table(spark, rows)).collect()}
    assert got == want


def test_vectors_that_link_with_nothing(spark):
    good = [0.5, 0.5]
    rows = [(1, good, 0), (2, good, 0), (2, good, 0), (None, good, 0), (4, good, None), (5, None, 0),
            (6, [0.5, None], 0), (7, [0.5, NAN], 0), (8, [0.5, INFINITE], 0), (9, [0.0, 0.0], 0),
            (10, [], 0), (11, good, 1), (12, [0.0, 0.0], 0)]
    got = sorted(((r.vec_id or 0), r.n_links, r.component_id, r.kept)
                 for r in link_embeddings(table(spark, rows)).collect())
    alone = [(i, 0, i, True) for i in range(4, 13)]
    assert got == [(0, 0, None, True), (1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), *alone]
    assert link_embeddings(table(spark, [])).collect() == []


@pytest.mark.parametrize("matrix", [
    np.diag([5.0, 5.0, 2.0, 1.0, 1.0, 0.0]), np.eye(3), np.ones((4, 4)),
    np.cov(np.random.default_rng(1).standard_normal((40, 12)) * np.logspace(0, -5, 12), rowvar=False),
], ids=["repeated values", "identity", "one direction", "wide range"])
def test_components_are_eigenvectors(matrix):
    values, vectors = leading_components(matrix, 5)
    want = np.linalg.eigvalsh(matrix)[::-1][:5]
    want = want[want > 1e-13]
    assert len(values) == len(want) and np.allclose(values, want, rtol=1e-8, atol=1e-14)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((50, 4)) * [1, 2, 3, 0.5]).astype(np.float32).tolist()
    odd = [None, [], [1.0], [1.0, None, 0.0, 0.0], [NAN, 0.0, 0.0, 0.0], [0.0, INFINITE, 0.0, 0.0],
           [1e30, 0.0, 0.0, 0.0]]
    rows = [(i, v, 0) for i, v in enumerate(vectors + [vectors[0]] + odd)]
    got = whiten(table(spark, rows), 3).orderBy("vec_id", "component").collect()
    x = np.floor(1024 * np.array(vectors + [vectors[0]], float)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    assert [(r.vec_id, r.component) for r in got] == [(i, c) for i in range(n) for c in (1, 2, 3)]
    assert [r.deviation for r in got[::3]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ directions[:, :0:-1] / np.sqrt(values[:0:-1])
    white = np.array([r.whitened for r in got]).reshape(n, 3)
    assert np.allclose(np.abs(white), np.abs(want))
    assert np.allclose(white.T @ white / n, np.eye(3))
    assert np.allclose([r.explained for r in got[:3]], values[:0:-1] / values.sum())
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9


def test_deviation_of_more_than_63_bits_is_null():
    numbers = np.array([[2 ** 40], [3]])
    fit = whitening.Whitening(1, 2, (2 ** 40 + 3,), np.array([(2 ** 40 + 3) / 2]), *[np.ones(1)] * 3)
    assert whitening.deviations(numbers, fit).to_pylist() == [None, None]
    fit = whitening.Whitening(1, 2, (2 ** 31 + 3,), np.array([(2 ** 31 + 3) / 2]), *[np.ones(1)] * 3)
    assert whitening.deviations(np.array([[2 ** 31], [3]]), fit).to_pylist() == [(2 ** 31 - 3) ** 2] * 2


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [1.0, 2.0], 0)],
                                  [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)]])
def test_nothing_to_whiten(spark, rows):
    assert whiten(table(spark, rows)).collect() == []
