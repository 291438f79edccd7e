"""Upkeep of index, store and database: cell splits, backfill, sync, several encoders, leaked twins."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.operators import ann, knn
from vitrine.plans import ingest, scoring
from vitrine.sources.tables import TableStore
from vitrine.streaming.sinks import CurrentTable

SIDE = knn.Side("id", "embedding", "image_path")


def _vectors(spark, x, first=0):
    rows = [(first + i, f"c{i % 3}/{first + i}.jpg", v.astype(np.float32).tolist()) for i, v in enumerate(x)]
    return spark.createDataFrame(rows, "id long, image_path string, embedding array<float>")


@pytest.fixture(scope="module")
def grown_index(spark, tmp_path_factory):
    """An index into one cell of which most later vectors fell, with 40 equal ones in another."""
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(6, 16)) * 4
    old = np.concatenate([centers[rng.integers(0, 6, 120)] + rng.normal(size=(120, 16)), np.repeat(centers[1:2] + 9, 40, axis=0)])
    new = centers[0] + rng.normal(size=(300, 16))
    folder = str(tmp_path_factory.mktemp("index"))
    ann.build_index(_vectors(spark, old), f"{folder}/old", n_cells=7)
    ann.append_to_index(_vectors(spark, new, 1000), f"{folder}/old")
    return folder, np.concatenate([old, new]).astype(np.float32).astype(float)


def test_split_cells_hold_their_nearest_rows_up_to_the_limit(spark, grown_index):
    folder, x = grown_index
    centroids, cells = ann.split_cells(spark, f"{folder}/old", f"{folder}/new", limit=30)
    got = {r.id: r.cell for r in cells.collect()}
    away = np.sqrt(((x[:, None] - centroids[None]) ** 2).sum(-1))
    ids = [*range(160), *range(1000, 1300)]
    assert sorted(got) == ids and all(away[k, got[i]] <= away[k].min() + 1e-9 for k, i in enumerate(ids))
    sizes = {r.cell: r.n_rows for r in ann.cell_sizes(centroids, cells).collect()}
    assert sum(sizes.values()) == len(x) and sorted(sizes) == list(range(len(centroids)))
    assert [n for n in sizes.values() if n > 30] == [40]
    # nothing is left to do, and the old index is still there
    same, kept = ann.split_cells(spark, f"{folder}/new", f"{folder}/again", limit=30)
    assert (same == centroids).all() and {r.id: r.cell for r in kept.collect()} == got
    assert ann.load_index(spark, f"{folder}/old")[1].count() == len(x)


def test_split_index_finds_most_true_neighbours(spark, grown_index):
    folder, _ = grown_index
    centroids, cells = ann.split_cells(spark, f"{folder}/old", f"{folder}/searched")
    rows = cells.select("id", "image_path", "embedding")
    near = lambda found: {(r.query_key, r.neighbor_key) for r in found.collect()}
    exact = near(knn.nearest(rows, SIDE, rows, SIDE, 10, exclude_same_path=True))
    found = near(knn.nearest(rows, SIDE, cells, SIDE, 10, exclude_same_path=True, centroids=centroids, mode="approximate"))
    assert len(found & exact) >= 0.9 * len(exact)


@pytest.mark.parametrize("radius", [None, 5.0])
def test_few_candidates_travel_to_many_queries(spark, monkeypatch, radius):
    rng = np.random.default_rng(5)
    queries, few = _vectors(spark, rng.normal(size=(700, 8))), _vectors(spark, rng.normal(size=(25, 8)), 690)
    monkeypatch.setattr(knn, "_indexed_join", None)  # the candidates are small enough
    run = lambda size: (knn.nearest(queries, SIDE, few, SIDE, 6, True, max_broadcast_bytes=size) if radius is None
                        else knn.within_radius(queries, SIDE, few, SIDE, radius, True, max_broadcast_bytes=size))
    assert sorted(map(tuple, run(25 * 8 * 8).collect())) == sorted(map(tuple, run(knn.MAX_BROADCAST_BYTES).collect()))


def test_upserts_rewrite_only_the_parts_they_touch(spark, tmp_path):
    pick = lambda rows: rows.groupBy("name").agg(F.max("n").alias("n")).select("name", "n")
    table = lambda parts=8: CurrentTable(spark, str(tmp_path), "name string, n long", "name", pick, parts)
    rows = lambda pairs: spark.createDataFrame(pairs, "name string, n long")
    stream = table()
    stream.upsert(rows([(f"k{k}", k) for k in range(40)]), 0)
    first = {r.part: r.folder for r in stream._folders()}
    stream.upsert(rows([("k3", 99), ("k4", 1)]), 1)
    second = {r.part: r.folder for r in stream._folders()}
    assert first.keys() == second.keys() and 1 <= sum(first[p] != second[p] for p in first) <= 2
    # another run with another setting goes on with the table as it is; a replayed batch adds nothing
    again = table(parts=3)
    again.upsert(rows([("k3", 1000)]), 1)
    again.upsert(rows([("new", 5), ("k5", 7)]), 2)
    want = {f"k{k}": k for k in range(40)} | {"k3": 99, "k5": 7, "new": 5}
    assert sorted(map(tuple, table().read().collect())) == sorted(want.items())


def test_each_validation_is_the_next_epoch_of_its_run(spark, tmp_path):
    tables = TableStore(spark, root=str(tmp_path))
    metrics = lambda *runs: spark.createDataFrame([(r, 5, 0.5, 0.9) for r in runs], "run_id string, n_rows long, val_loss double, val_accuracy double")
    scoring.log_validation(metrics("a", "b"), tables)
    scoring.log_validation(metrics("a"), tables)
    history = scoring.log_validation(metrics("a", "b", "c"), tables)
    assert sorted((r.run_id, r.epoch) for r in history.collect()) == [("a", 0), ("a", 1), ("a", 2), ("b", 0), ("b", 1), ("c", 0)]


def test_only_rows_that_pass_the_check_are_fetched(spark, tmp_path):
    rows = [("a", "1", "u1"), ("a", "2", None), (None, "3", "u3"), ("b", "4", "u4"), ("b", "4", "u5"), ("../x", "6", "u6"), ("a", "1", "u1")]
    manifest = spark.createDataFrame(rows, "category_name string, image_id string, image_url string")
    answers = spark.createDataFrame([(f"u{k}", 200, None, b"x") for k in range(1, 7)], "image_url string, http_code int, error string, body binary")
    bad, log = ingest.checked_ingest(spark, manifest, answers, f"{tmp_path}/images", TableStore(spark, root=f"{tmp_path}/tables"))
    assert {r.image_url for r in bad.collect()} == {None, "u3", "u4", "u5", "u6"}
    assert [(r.image_url, r.status) for r in log.collect()] == [("u1", "success")] * 2
    assert [p.name for p in (tmp_path / "images").glob("*/*.jpg")] == ["1.jpg"]
