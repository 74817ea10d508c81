import hashlib
import math
import random

import numpy as np
import pytest

from stationstats.llm.centroids import VantageTree, cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def usable(vector, width):
    return vector is not None and len(vector) == width and all(x is not None and math.isfinite(x) for x in vector)


def clusters(rows, k, rounds, scale, width):
    """Brute force: every vector against every centroid."""
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if usable(v, width)]
    centres = [v for _, v in sorted(whole, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in whole:
            groups.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centres)]
    return {i: nearest(v)[::-1] for i, v in whole}, centres


@pytest.mark.parametrize("k", [3, 16, 40])
def test_matches_brute_force(spark, k):
    rnd = random.Random(k)
    vectors = [[rnd.gauss(i % 5, 0.7) for _ in range(6)] for i in range(300)]
    vectors += [vectors[7]] * 40 + [None, [], [1.0] * 5, [1.0] * 5 + [None], [math.nan] * 6, [math.inf] * 6]
    rows = list(enumerate(vectors))
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(3)
    out, centres = cluster_vectors(frame, k=k, rounds=3, scale=4.0, width=6)
    want, want_centres = clusters(rows, k, 3, 4.0, 6)
    assert out.columns == ["vec_id", "cluster", "distance"]
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in out.collect()} == want
    assert centres.tolist() == want_centres


def test_tree_gives_the_smallest_number_of_equally_near_centroids():
    centroids = np.array([[x, y] for x in (0, 4, 0, 4) for y in (0, 4, 8)])
    cluster, distance = VantageTree(centroids).nearest(np.array([[2, 2], [2, 6], [0, 0], [4, 8], [9, 9]]))
    assert cluster.tolist() == [0, 1, 0, 5, 5]
    assert distance.tolist() == [8, 8, 0, 0, 26]


def test_few_and_no_rows(spark):
    frame = spark.createDataFrame([(None, [0.5, 1.0], "x"), (1, [0.0, 0.0], "x"), (1, [0.0, 0.0], "x")], SCHEMA)
    out, centres = cluster_vectors(frame, k=5, rounds=2, scale=2.0, width=2)
    assert sorted(out.collect(), key=str) == [(1, 0, 0), (1, 0, 0), (None, 2, 0)] and len(centres) == 3
    out, centres = cluster_vectors(frame.limit(0), k=5, rounds=2, scale=2.0, width=2)
    assert out.collect() == [] and len(centres) == 0


def test_components_beyond_exact_distances_raise_an_error(spark):
    frame = spark.createDataFrame([(1, [1e12, 0.0], "x")], SCHEMA)
    with pytest.raises(ValueError, match="too large"):
        cluster_vectors(frame, k=1, rounds=1, scale=1.0, width=2)
