"""Exact clustering against a serial run in Python integers."""

import hashlib
import math
import random

import pytest

from kiln.llm import centroids


def serial(rows, clusters, rounds, size, scale, seed):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    hashed = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centres = [v for _, v in hashed[:clusters]]
    nearest = lambda v: min(range(len(centres)), key=lambda k: (apart(v, centres[k]), k))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v), []).append(v)
        centres = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else centre for k, centre in enumerate(centres)]
    return sorted(((i or 0, nearest(v), apart(v, centres[nearest(v)]), centres[nearest(v)]) for i, v in kept), key=repr)


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster int, v string")


@pytest.mark.parametrize("clusters, rounds", [(7, 5), (40, 2), (3, 0), (500, 2)])
def test_equals_a_serial_run(spark, clusters, rounds):
    draw = random.Random(clusters)
    rows = [(i, [draw.gauss(i % 5, 0.3) for _ in range(4)]) for i in range(300)]
    rows += [(7, rows[7][1]), (7, [0.0] * 4), (None, [9.0] * 4), (400, None), (401, []), (402, [1.0] * 3), (403, [1.0, None, 1.0, 1.0])]
    rows += [(404, [math.nan, 1.0, 1.0, 1.0]), (405, [math.inf, 1.0, 1.0, 1.0]), *((500 + i, [-0.001, 0.5, 2.0, 1e4]) for i in range(50))]
    got = centroids.cluster(table(spark, rows), clusters, rounds, size=4, scale=256, seed=3)
    assert got.columns == ["vec_id", "cluster", "distance", "centroid"]
    assert sorted(((r[0] or 0, *r[1:]) for r in got.collect()), key=repr) == serial(rows, clusters, rounds, 4, 256, 3)


def test_inertia_sums_distances(spark):
    rows = [(i, [float(i % 3), 1.0]) for i in range(9)]
    found = centroids.with_inertia(centroids.cluster(table(spark, rows), 2, 3, size=2)).collect()
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for k in {r.cluster for r in found}:
        assert {r.cluster_inertia for r in found if r.cluster == k} == {sum(r.distance for r in found if r.cluster == k)}


def test_no_vectors(spark):
    assert centroids.with_inertia(centroids.cluster(table(spark, []), size=2)).collect() == []
    assert centroids.cluster(table(spark, [(1, None)]), size=2).collect() == []


def test_components_too_large_for_exact_distances(spark):
    with pytest.raises(Exception, match="too large"):
        centroids.cluster(table(spark, [(1, [1e300, 1.0])]), size=2).collect()
