"""Clustering with dealt-out dimensions against a plain k-means on Python integers."""

import hashlib
import random

import pytest

from feedcurator.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, part string"


def expected(rows, k, rounds, dimensions):
    kept = [(i, [int(1024 * x // 1) for x in own]) for i, own in rows if own and len(own) == dimensions and all(x is not None and abs(x) < 1e30 for x in own)]
    chance = lambda row: (row[0] is None, hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(), row[1])
    centres = [own for _, own in sorted(kept, key=chance)[:k]]
    far = lambda own, centre: sum((x - y) ** 2 for x, y in zip(own, centre))
    nearest = lambda own: min((far(own, centre), i) for i, centre in enumerate(centres))
    for _ in range(rounds):
        found = [nearest(own)[1] for _, own in kept]
        for cluster in set(found):
            members = [own for (_, own), i in zip(kept, found) if i == cluster]
            centres[cluster] = [sum(column) // len(members) for column in zip(*members)]
    assigned = [(name, *nearest(own)[::-1]) for name, own in kept]
    for name, cluster, distance in assigned:
        own = sum(d for _, i, d in assigned if i == cluster)
        sha = hashlib.sha256(",".join(map(str, centres[cluster])).encode()).hexdigest()
        yield name, cluster, distance, own, sum(d for *_, d in assigned), sha


@pytest.mark.parametrize("dimensions, rounds, count", [(64, 3, 400), (20, 10, 60), (5, 10, 3)])
def test_clusters_match_plain_k_means(spark, dimensions, rounds, count):
    rng = random.Random(dimensions)
    centre = [[rng.uniform(-1, 1) for _ in range(dimensions)] for _ in range(5)]
    made = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(centre)]) for i in range(count)]
    made += [made[1], (900, made[1][1]), (None, made[2][1]), (901, None), (902, []), (903, [1.0] * (dimensions + 1))]
    made += [(904, [float("nan")] * dimensions), (905, [float("inf"), *[0.0] * (dimensions - 1)]), (906, [None, *[0.0] * (dimensions - 1)])]
    table = spark.createDataFrame([(*row, "x", "y") for row in made], SCHEMA)
    stored = [(row.vec_id, row.embedding) for row in table.collect()]  # as single-precision numbers
    found = centroids.cluster_vectors(table, k=8, rounds=rounds, dimensions=dimensions).collect()
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found), key=key) == sorted(expected(stored, 8, rounds, dimensions), key=key)


def test_no_usable_vectors(spark):
    assert centroids.cluster_vectors(spark.createDataFrame([(1, None, "", "")], SCHEMA)).count() == 0


def test_components_too_large_for_exact_distances_are_refused(spark):
    table = spark.createDataFrame([(1, [1e9] * 64, "", "")], SCHEMA)
    with pytest.raises(ValueError, match="exact distance"):
        centroids.cluster_vectors(table).count()
