"""Clustered and whitened vectors and packed shards, held against plain computations of the same results."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtide.llm import centroids, eigen, queries, shards, vectors, whitening


def _frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumns(
        {name: F.lit("extra") for name in ("x", "point", "cluster", "distance", "component", "n")})


def _vectors(count, seed, width=8):
    draw = np.random.default_rng(seed)
    found = draw.standard_normal((count, width)).astype(np.float32)
    found[count // 2:count // 2 + count // 3] = found[1]  # one vector holds a third of all rows
    return found


ODD = [(9001, None), (9002, []), (9003, [None] * 8), (9004, [float("nan")] * 8), (9005, [float("inf")] * 8),
       (9006, [1.0] * 7), (9007, [0.0] * 8)]


def _plain_clusters(points, count, rounds, seed=2):
    """{vec_id: (cluster, distance)} and the centroids, from {vec_id: integers}."""
    lot = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centres = [points[i] for i in lot[:count]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centres)) for i, p in points.items()}

    for _ in range(rounds):
        best = assign()
        for k in range(len(centres)):
            mine = [points[i] for i, (_, c) in best.items() if c == k]
            if mine:
                centres[k] = [sum(column) // len(mine) for column in zip(*mine)]
    return {i: (k, d) for i, (d, k) in assign().items()}, centres


def test_clusters_match_brute_force(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(_vectors(300, 1))] + ODD
    members, clusters = centroids.cluster_vectors(_frame(spark, rows), 12, 3, dimensions=8, pivots=4, pivot_sample=50)
    points = {i: [int(np.floor(256 * float(x))) for x in v] for i, v in rows if i < 9000 or i == 9007}
    expected, centres = _plain_clusters(points, 12, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in members.collect()} == expected
    spent = {k: sum(d for c, d in expected.values() if c == k) for k in range(12)}
    assert {r.cluster: (r.centroid, r.inertia) for r in clusters.collect()} == {k: (centres[k], spent[k]) for k in range(12)}


def test_few_or_no_vectors_to_cluster(spark):
    frame = _frame(spark, [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (3, [5.0, 2.0])])
    members, clusters = centroids.cluster_vectors(frame, 40, dimensions=2)
    assert clusters.count() == 3 and members.agg(F.sum("distance")).first()[0] == 0
    members, clusters = centroids.cluster_vectors(frame, 40, dimensions=3)
    assert members.count() == clusters.count() == 0


def test_pivots_save_exact_distances():
    draw = np.random.default_rng(3)
    points = np.floor(draw.standard_normal((40, 1, 16)) * 900 + draw.standard_normal((40, 25, 16)) * 20).astype(np.int64)
    centres, points = points[:, 0], points.reshape(-1, 16)
    pivots = centroids.spread_pivots(points, 12)
    best, distance, tried = centroids.nearest_centroids(
        points, centroids.pivot_distances(points, pivots), centres, centroids.pivot_distances(centres, pivots))
    every = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (best == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert tried < 0.1 * every.size


def test_registered_clusters_carry_their_sums(spark, data_root):
    rows = queries.clustered_vectors(spark, f"{data_root}/odd").collect()
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)} and len({r.vec_id for r in rows}) == len(rows)
    table = {r.vec_id: r.embedding for r in spark.read.parquet(f"{data_root}/odd/embeddings.parquet").collect()}
    points = {i: [int(np.floor(256 * x)) for x in v] for i, v in table.items()
              if v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)}
    expected, centres = _plain_clusters(points, 40, 5)
    assert {r.vec_id: (r.cluster, r.distance) for r in rows} == expected
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    assert all(r.centroid_sha256 == digests[r.cluster] for r in rows)
    assert all(r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster) for r in rows)


def test_characteristic_polynomial_and_roots():
    assert eigen.characteristic_polynomial([[2, 0, 0], [0, 3, 0], [0, 0, 3]]) == [-18, 21, -8, 1]
    roots, shift = eigen.largest_roots([-18, 21, -8, 1], 3)
    assert [r / 2 ** shift for r in roots] == [3, 3, 2]
    assert eigen.largest_roots([0, 0, -5, 1], 3)[0] == [5 << eigen.largest_roots([0, 0, -5, 1], 3)[1]]
    draw = np.random.default_rng(5)
    rows = draw.integers(-50, 50, (20, 7))
    scatter = (rows.T @ rows).tolist()
    found = np.array(eigen.characteristic_polynomial(scatter), float)
    assert np.allclose(found[::-1], np.poly(np.array(scatter, float)), rtol=1e-9)
    assert all(p % d for p in eigen.primes(60) for d in range(2, 2000))


def test_components_of_equal_and_close_eigenvalues():
    spread = [[7, 0, 0, 0], [0, 7, 0, 0], [0, 0, 10 ** 18 + 1, 0], [0, 0, 0, 10 ** 18]]
    values, vectors_ = eigen.principal_components(spread, 4)
    assert [int(v) for v in values] == [10 ** 18 + 1, 10 ** 18, 7, 7]
    assert np.allclose(vectors_.T @ vectors_, np.eye(4), atol=1e-15) and abs(vectors_[2, 0]) == 1 == abs(vectors_[3, 1])
    assert eigen.principal_components([[0, 0], [0, 0]], 2)[0] == []


def test_whitening_matches_double_precision(spark):
    sample = _vectors(240, 6)
    rows = [(i, v.tolist()) for i, v in enumerate(sample)] + ODD
    found = whitening.whiten(_frame(spark, rows), 5).collect()
    every = {i: np.floor(64 * np.array(v, float)).astype(int) + 1_000_000 for i, v in rows if i < 9000 or i == 9007}
    fit = np.array(sorted({tuple(x) for x in every.values()}))
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 5 * len(every) and {r.n for r in found} == {len(fit)}
    signs = {}
    for r in found:
        share = (every[r.vec_id] - fit.mean(axis=0)) @ directions[:, -r.component] / np.sqrt(values[-r.component])
        sign = signs.setdefault(r.component, np.sign(share * r.whitened))
        assert r.whitened == pytest.approx(sign * share, abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
        assert int(r.deviation) == sum((len(fit) * int(x) - int(s)) ** 2 for x, s in zip(every[r.vec_id], fit.sum(axis=0)))


def test_whitening_without_variance(spark):
    assert whitening.whiten(_frame(spark, [])).count() == 0
    assert whitening.whiten(_frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    flat = whitening.whiten(_frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 3.0]), (3, [1.0]), (4, None)])).collect()
    assert sorted((r.vec_id, r.component, abs(r.whitened)) for r in flat) == [(1, 1, 1.0), (2, 1, 1.0)]


def test_products_stay_exact_beyond_doubles():
    large = np.array([[2 ** 40 + 1, 3]])
    assert vectors.products(large, large.T)[0, 0] == (2 ** 40 + 1) ** 2 + 9


def test_shards_balance_and_keep_groups(documents):
    draw = random.Random(8)  # made-up texts: a third of all rows are copies of one text, others repeat now and then
    texts = {i: " ".join("word" * draw.randint(1, 3) for _ in range(draw.choice([3, 30, 200]))) for i in range(3000)}
    texts |= {i: "the same text again" for i in range(1000)} | {i: f"pair {i // 2}" for i in range(1000, 1100)}
    texts |= {3000: None, 3001: "", 3002: "long " * 20_000, 3003: "ünï"}
    found = shards.shard_documents(documents(texts), 10, carried={"shared": F.col("lang")}).collect()
    assert {r.doc_id for r in found} == set(texts) and len(found) == len(texts) and {r.shared for r in found} == {"en"}
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 16 for r in found)
    by_shard = {}
    for r in found:
        by_shard.setdefault(r.shard, []).append(r)
    assert set(by_shard) == set(range(10))
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in by_shard.values())
    sizes = [sum(r.size for r in rows) for rows in by_shard.values()]
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes) / 10
    assert max(map(len, by_shard.values())) < 2 * len(found) / 10
    where = {r.doc_id: r.shard for r in found}
    assert all(where[i] == where[i + 1] for i in range(1000, 1100, 2)) and where[3000] == where[3001]
    assert shards.shard_documents(documents({})).count() == 0


def test_registered_shards_carry_checksums(spark, data_root):
    rows = {r.doc_id: r for r in queries.sharded_documents(spark, f"{data_root}/odd").collect()}
    for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect():
        text = (r.text or "").encode()
        assert (rows[r.doc_id].text_crc32, rows[r.doc_id].size) == (zlib.crc32(text), len(text) + 16)
