"""Centroid clustering against a plain search over all centroids."""

import hashlib

import numpy as np
import pytest

from ledgerlens.llm import centroids


def plain_clusters(rows, k, rounds, dims):
    """Every vector measured against every centroid, in whole numbers of any size."""
    kept = {i: [int(np.floor(1024 * x)) for x in v] for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and np.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    marks = [kept[i] for i in first]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, mark)), n) for n, mark in enumerate(marks)) for i, v in kept.items()}

    for _ in range(rounds):
        found = assign()
        for n in range(len(marks)):
            own = [kept[i] for i, (_, number) in found.items() if number == n]
            if own:
                marks[n] = [sum(column) // len(own) for column in zip(*own)]
    return assign(), marks


@pytest.mark.parametrize("k,rounds", [(8, 10), (3, 1), (50, 4)])
def test_clusters_equal_a_search_over_all_centroids(spark, k, rounds):
    draw = np.random.default_rng(5)
    vectors = [(draw.normal(size=6) * draw.choice([0.01, 1, 30])).tolist() for _ in range(200)]
    vectors[3:9] = [None, [], [1.0, None] * 3, [float("inf")] * 6, [1.0] * 5, vectors[0]]
    vectors += [[0.0] * 6] * 20
    rows = list(enumerate(vectors))
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, cluster string")
    got = {r.vec_id: r for r in centroids.cluster(table, k=k, rounds=rounds, dims=6).collect()}
    want, marks = plain_clusters(rows, k, rounds, 6)
    assert {i: (r.distance, r.cluster) for i, r in got.items()} == want
    assert all(r.centroid == marks[r.cluster] for r in got.values())
    assert {r.inertia for r in got.values()} == {sum(d for d, _ in want.values())}
    assert all(r.cluster_inertia == sum(d for d, n in want.values() if n == r.cluster) for r in got.values())


def test_the_search_stays_exact_for_very_large_and_equal_components():
    draw = np.random.default_rng(6)
    marks = draw.integers(-centroids.REACH, centroids.REACH, (40, 64))
    marks[1], marks[2] = marks[0], marks[0] + 1
    vectors = np.concatenate([marks[:5], marks[:20] + draw.integers(-2, 3, (20, 64)), np.zeros((2, 64), np.int64)])
    number, distance = centroids.nearest(vectors, marks)
    every = ((vectors[:, None].astype(object) - marks[None]) ** 2).sum(2)
    assert number.tolist() == [int(np.argmin(row)) for row in every] and distance.tolist() == [min(row) for row in every]


def test_tables_with_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert centroids.cluster(spark.createDataFrame([], schema), dims=2).count() == 0
    rows = spark.createDataFrame([(1, [0.5, 1.0])] * 3 + [(2, None), (None, [1.0, 1.0])], schema)
    assert [(r.vec_id, r.cluster, r.distance) for r in centroids.cluster(rows, dims=2).collect()] == [(1, 0, 0)] * 3
