"""Centroids and heads too large for one task's memory, tried with tiny blocks."""

from __future__ import annotations

import numpy as np
import pytest

from vitrine.operators import ann
from vitrine.operators import scoring as sc


def _table(spark, x):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, embedding array<double>").repartition(3)


def test_cells_do_not_depend_on_the_size_of_blocks(spark):
    rng = np.random.default_rng(5)
    x, centroids = rng.normal(size=(80, 6)), rng.normal(size=(23, 6))
    centroids[20] = centroids[3]  # a tie, in different blocks
    x[0] = centroids[3]
    nearest = np.sqrt(((x[:, None] - centroids[None]) ** 2).sum(2))
    for block_bytes in (1, 5 * 6 * 8, 1 << 20):
        found = ann.assign_cells(_table(spark, x), centroids, block_bytes=block_bytes).collect()
        assert {r.id: r.cell for r in found} == dict(enumerate(nearest.argmin(1)))
        assert all(abs(r.cell_distance - nearest[r.id].min()) < 1e-12 for r in found)


@pytest.mark.parametrize("hidden", [False, True])
def test_scores_do_not_depend_on_the_size_of_blocks(spark, hidden):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(20, 6))
    head = {"weight": rng.normal(size=(11, 4 if hidden else 6)), "bias": rng.normal(size=11)}
    inner = x
    if hidden:
        head |= {"hidden_weight": rng.normal(size=(4, 6)), "bn_mean": rng.normal(size=4), "bn_var": rng.random(4) + 1,
                 "bn_scale": rng.normal(size=4), "bn_shift": rng.normal(size=4), "bn_eps": np.array(1e-5)}
        norm = (x @ head["hidden_weight"].T - head["bn_mean"]) / np.sqrt(head["bn_var"] + 1e-5)
        inner = np.maximum(norm * head["bn_scale"] + head["bn_shift"], 0)
    want = inner @ head["weight"].T + head["bias"]
    for block_bytes in (1, 200, 1 << 20):
        found = sc.head_logits(_table(spark, x), head, block_bytes=block_bytes).collect()
        assert len(found) == 20 and all(np.allclose(r.logits, want[r.id]) for r in found)


def test_centroids_fitted_in_two_levels_are_complete_and_near(spark, monkeypatch):
    monkeypatch.setattr(ann, "GROUP_CELLS", 5)
    rng = np.random.default_rng(7)
    # a third of the vectors are equal, the others lie around 30 points
    points = rng.normal(size=(30, 8)) * 10
    x = np.concatenate([np.repeat(points[:1], 200, 0), points[rng.integers(0, 30, 400)] + rng.normal(size=(400, 8)) * 0.1])
    df = _table(spark, x)
    centroids = ann.fit_centroids(df, n_cells=60, flat_cells=20)
    assert centroids.shape == (60, 8)
    reach = lambda c: np.sqrt(((x[:, None] - c[None]) ** 2).sum(2)).min(1).mean()
    assert reach(centroids) < reach(ann.fit_centroids(df, n_cells=8)) / 2


def test_shares_are_whole_and_complete():
    assert list(ann.shares(np.array([1.0, 1.0, 98.0]), 10)) == [1, 1, 8]
    assert list(ann.shares(np.array([5.0]), 7)) == [7]
    assert ann.shares(np.array([3.0, 3.0, 3.0]), 11).sum() == 11
