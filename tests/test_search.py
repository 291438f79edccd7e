"""Vector search against brute force, on small tables with awkward rows."""

from __future__ import annotations

import numpy as np
import pytest

from vitrine.operators import ann, knn

SIDE = knn.Side("id", "embedding", "image_path")


def _table(spark, n=120, d=8, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = [(i, f"c{i % 5}/{i}.jpg", x[i].astype(np.float32).tolist()) for i in range(n)]
    rows.append((n, "c0/0.jpg", x[0].astype(np.float32).tolist()))          # the same path stored twice
    rows.append((n + 1, "c1/copy.jpg", x[1].astype(np.float32).tolist()))   # an exact copy under another path
    return spark.createDataFrame(rows, "id long, image_path string, embedding array<float>"), rows


def _brute(rows, k):
    ids = np.array([r[0] for r in rows])
    paths = np.array([r[1] for r in rows])
    x = np.array([r[2] for r in rows], dtype=np.float64)
    out = {}
    for i, (qid, qpath, _) in enumerate(rows):
        d = np.sqrt(((x - x[i]) ** 2).sum(1))
        d[paths == qpath] = np.inf
        order = np.lexsort((ids, d))
        out[qid] = [(int(ids[j]), d[j]) for j in order[:k] if np.isfinite(d[j])]
    return out


def _as_dict(df):
    got = {}
    for r in df.collect():
        got.setdefault(r.query_key, []).append((r.rank, r.neighbor_key, r.distance))
    return {q: [(n, d) for _, n, d in sorted(v)] for q, v in got.items()}


def _same(a, b):
    assert a.keys() == b.keys()
    for q in a:
        assert [n for n, _ in a[q]] == [n for n, _ in b[q]], q
        assert np.allclose([d for _, d in a[q]], [d for _, d in b[q]], atol=1e-9)


@pytest.mark.parametrize("broadcast", [True, False])
def test_exact_search_matches_brute_force(spark, broadcast):
    df, rows = _table(spark)
    limit = knn.MAX_BROADCAST_BYTES if broadcast else 0
    found = knn.nearest(df, SIDE, df.repartition(5), SIDE, 7, exclude_same_path=True, max_broadcast_bytes=limit,
                        block_rows=16, chunk_queries=8)
    _same(_as_dict(found), _brute(rows, 7))


def test_fewer_candidates_than_k(spark):
    df, rows = _table(spark, n=4)
    found = knn.nearest(df, SIDE, df, SIDE, 19, exclude_same_path=True)
    _same(_as_dict(found), _brute(rows, 19))


def test_approximate_search_with_every_cell_is_exact(spark):
    df, rows = _table(spark)
    centroids = ann.fit_centroids(df, n_cells=6, seed=1)
    cells = ann.assign_cells(df, centroids)
    found = knn.nearest(df, SIDE, cells, SIDE, 7, exclude_same_path=True, centroids=centroids,
                        mode="approximate", nprobe=6)
    _same(_as_dict(found), _brute(rows, 7))


def test_cells_are_stable_under_reassignment(spark):
    df, _ = _table(spark)
    centroids = ann.fit_centroids(df, n_cells=5, seed=2)
    first = {r.id: r.cell for r in ann.assign_cells(df, centroids).collect()}
    second = {r.id: r.cell for r in ann.assign_cells(df.repartition(3), centroids).collect()}
    assert first == second


def test_radius_search(spark):
    df, rows = _table(spark)
    pairs = knn.within_radius(df, SIDE, df, SIDE, 0.9, exclude_same_path=True, max_broadcast_bytes=0, block_rows=16)
    got = {(r.query_key, r.neighbor_key) for r in pairs.collect()}
    x = np.array([r[2] for r in rows], dtype=np.float64)
    want = {(rows[i][0], rows[j][0]) for i in range(len(rows)) for j in range(len(rows))
            if rows[i][1] != rows[j][1] and np.sqrt(((x[i] - x[j]) ** 2).sum()) < 0.9}
    assert got == want


def test_long_vectors_in_a_radius_give_each_pair_once_from_a_table_made_once(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(30, 500))[np.arange(240) % 30] + rng.normal(size=(240, 500)) * 0.02 * (np.arange(240) % 7)[:, None]).astype(np.float32)
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, embedding array<float>")
    rows = rows.mapInArrow(count, rows.schema)
    side = knn.Side("id", "embedding")
    found = {(r.query_key, r.neighbor_key): r.distance for r in knn.within_radius(
        rows, side, rows, side, 2.0, max_broadcast_bytes=0, block_rows=16, chunk_queries=50, above=True).collect()}
    d = np.sqrt(((x[:, None].astype(float) - x[None]) ** 2).sum(2))
    want = {(i, j): d[i, j] for i in range(240) for j in range(i + 1, 240) if d[i, j] < 2.0}
    assert 100 < len(want) and found.keys() == want.keys()
    assert all(abs(found[p] - want[p]) < 1e-9 for p in want)
    assert made.value <= 2 * len(x)  # to measure the table and to write it


def test_close_vectors_of_large_norm_keep_all_neighbours():
    from vitrine.operators.knn import _best_pairs

    rng = np.random.default_rng(4)
    rows = 1e5 / np.sqrt(64) + rng.normal(size=(60, 64)) * 1e-4
    found, near, _ = _best_pairs(rows[:5], rows, 19, None)
    exact = np.argsort(((rows[:5, None] - rows[None]) ** 2).sum(-1), axis=1)[:, :19]
    for query in range(5):
        assert set(exact[query]) <= set(near[found == query])


def test_large_searches_copy_no_vector_per_query_or_cell(spark):
    df, _ = _table(spark)
    centroids = ann.fit_centroids(df, n_cells=6, seed=1)
    searches = [
        knn.nearest(df, SIDE, df, SIDE, 7, exclude_same_path=True, max_broadcast_bytes=0),
        knn.within_radius(df, SIDE, df, SIDE, 0.9, max_broadcast_bytes=0),
        knn.nearest(df, SIDE, df, SIDE, 7, centroids=centroids, mode="approximate"),
    ]
    for found in searches:
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "Generate" not in plan and "CoGroup" not in plan and "Join" not in plan


def test_queries_are_prepared_once_for_all_candidates(monkeypatch):
    prepared = []

    class Counted(knn._Centred):
        def __init__(self, matrix):
            prepared.append(len(matrix))
            super().__init__(matrix)

    monkeypatch.setattr(knn, "_Centred", Counted)
    x = np.random.default_rng(3).normal(size=(90, 8)).astype(np.float32)
    asked = knn._Asked(np.arange(30), x[:30], None, 5, None)
    for at in range(0, 90, 30):
        list(asked.offer(np.arange(at, at + 30), x[at:at + 30], np.full(30, None, dtype=object)))
    exact = np.argsort(((x[:30, None].astype(float) - x[None]) ** 2).sum(-1), axis=1)[:, :5]
    assert prepared == [30] and asked.ids.tolist() == exact.tolist()


def test_centroids_are_fitted_on_a_bounded_sample(spark, monkeypatch):
    from pyspark.ml.clustering import KMeans

    df, _ = _table(spark, n=1000)
    fit, seen = KMeans.fit, []
    monkeypatch.setattr(KMeans, "fit", lambda self, rows: seen.append(rows.count()) or fit(self, rows))
    assert len(ann.fit_centroids(df, n_cells=2)) == 2
    assert 64 < seen[0] < 256
