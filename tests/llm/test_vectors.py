"""Whitening and clustering against plain computations on one machine."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from returnscope.llm import centroid_clusters, jobs, whitening
from returnscope.llm.integer_vectors import on_grid

SCHEMA = "vec_id long, embedding array<float>, x string, cluster string"


def rows_of(spark, vectors):
    return spark.createDataFrame(
        [(i, None if v is None else [None if c is None else float(c) for c in v], "own", None)
         for i, v in vectors], SCHEMA)


@pytest.fixture(scope="module")
def random_vectors():
    rng = np.random.default_rng(5)
    mixed = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    odd = [(300, None), (301, [1, 2, None, 4, 5, 6]), (302, [1, float("nan"), 3, 4, 5, 6]),
           (303, [1, float("-inf"), 3, 4, 5, 6]), (304, [1, 2]), (305, [])]
    return list(enumerate(mixed.astype(np.float32).tolist())) + odd + [(7, mixed[7].astype(np.float32).tolist())]


def test_grid_leaves_out_what_is_no_vector(spark, random_vectors):
    got = {(r.vec_id, tuple(r.x)) for r in on_grid(rows_of(spark, random_vectors), 64, 1_000_000).collect()}
    assert got == {(i, tuple(int(np.floor(64 * c)) + 1_000_000 for c in v))
                   for i, v in random_vectors[:300]}


def test_whitened_vectors_equal_a_full_decomposition(spark, random_vectors):
    grid = on_grid(rows_of(spark, random_vectors), 64, 1_000_000)
    white, model, error = whitening.whiten(grid, components=4)
    x = np.array([r.x for r in grid.collect()])
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert model.count == 301 and error < 1e-9
    np.testing.assert_allclose(model.values, values[::-1][:4], rtol=1e-10)
    np.testing.assert_allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-10)
    signs = np.sign((model.directions * vectors[:, ::-1][:, :4]).sum(axis=0))
    want = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]) * signs
    got = sorted((r.vec_id, r.deviation, *r.whitened) for r in white.collect())
    expected = sorted((r.vec_id, int(d), *w) for r, d, w in zip(
        grid.collect(), ((n * x - sums) ** 2).sum(axis=1), want))
    np.testing.assert_allclose(np.array(got), np.array(expected), atol=1e-8)


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 12), st.integers(1, 30), st.integers(0, 10**6), st.booleans())
def test_eigenpairs(size, rows, seed, repeated):
    rng = np.random.default_rng(seed)
    own = rng.normal(size=(rows, size))
    if repeated:
        own = np.concatenate([own, own[:, :size // 2]], axis=1)
    symmetric = own.T @ own
    values, vectors = whitening.leading_eigenpairs(symmetric, 5)
    want = np.linalg.eigvalsh(symmetric)[::-1][:len(values)]
    np.testing.assert_allclose(values, want, rtol=1e-9, atol=1e-12 * want[0])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)
    np.testing.assert_allclose(symmetric @ vectors, vectors * values, atol=1e-9 * want[0])
    rest = np.linalg.eigvalsh(symmetric)[::-1][len(values):5]
    assert (rest < 1e-7 * want[0]).all()


def test_equal_eigenvalues_get_vectors_at_right_angles():
    values, vectors = whitening.leading_eigenpairs(np.diag([2.0, 5, 5, 5, 1]), 4)
    np.testing.assert_allclose(values, [5, 5, 5, 2])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [1, 2])], [(1, [1, 2]), (2, [1, 2])]])
def test_nothing_to_whiten(spark, vectors):
    white, model, error = whitening.whiten(on_grid(rows_of(spark, vectors), 64))
    usable = [i for i, v in vectors if v]
    assert [(r.vec_id, r.deviation, r.whitened) for r in white.orderBy("vec_id").collect()] == \
        [(i, 0, []) for i in usable]
    assert model.count == len(usable) and error == 0


def plain_clusters(rows, clusters, rounds, seed="3"):
    """Lloyd's rounds without any bounds, in Python's whole numbers."""
    def order(row):
        return hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1]

    def nearest(x):
        apart = [sum((a - b) ** 2 for a, b in zip(x, c)) for c in centroids]
        return apart.index(min(apart)), min(apart)

    centroids = [list(x) for _, x in sorted(rows, key=order)[:clusters]]
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, x in rows:
            members[nearest(x)[0]].append(x)
        centroids = [[sum(c) // len(own) for c in zip(*own)] if own else old
                     for own, old in zip(members, centroids)]
    return sorted((i, *nearest(x)) for i, x in rows), centroids


@pytest.mark.parametrize("scale", [3, 1024, 10**9])
@pytest.mark.parametrize("clusters", [1, 8])
def test_clusters_equal_plain_rounds(spark, random_vectors, clusters, scale):
    grid = on_grid(rows_of(spark, random_vectors), scale, length=6)
    rows = [(r.vec_id, r.x) for r in grid.collect()]
    found, centroids = centroid_clusters.cluster_vectors(grid, clusters, rounds=7)
    want, want_centroids = plain_clusters(rows, clusters, 7)
    assert centroids == want_centroids
    if scale < 10**9:  # Larger distances do not fit into a long.
        assert sorted(tuple(r) for r in found.collect()) == want


def test_fewer_vectors_than_clusters_and_ties(spark):
    rows = rows_of(spark, [(1, [0, 0]), (2, [2, 0]), (3, [1, 0]), (3, [1, 0])])
    grid = on_grid(rows, 1)
    found, centroids = centroid_clusters.cluster_vectors(grid, 8, 10)
    want, want_centroids = plain_clusters([(r.vec_id, r.x) for r in grid.collect()], 8, 10)
    assert sorted(tuple(r) for r in found.collect()) == want and centroids == want_centroids
    nothing, none = centroid_clusters.cluster_vectors(on_grid(rows_of(spark, []), 1), 8)
    assert nothing.collect() == [] and none == []
    assert nothing.schema.simpleString() == found.schema.simpleString()


def test_jobs_cover_every_usable_vector(spark, odd):
    usable = on_grid(spark.read.parquet(f"{odd}/embeddings.parquet"), 1024, length=64).count()
    white = jobs.whitened_vectors(spark, odd)
    assert white.count() == 32 * usable
    assert white.agg({"identity_error": "max"}).first()[0] < 1e-4
    clusters = jobs.vector_clusters(spark, odd)
    assert clusters.count() == usable
    assert clusters.select("cluster", "cluster_inertia", "centroid_sha256").distinct().count() <= 8
