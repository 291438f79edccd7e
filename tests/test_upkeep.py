"""Upkeep of the store, its index and the similar-items table; groups and temperatures against plain versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from vitrine.operators import scoring as sc
from vitrine.operators.components import components


def vectors(spark, n=80, d=768, seed=3):
    x = np.random.default_rng(seed).normal(size=(n, d))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return spark.createDataFrame([(i, f"c{i % 4}/{i}.jpg", x[i].tolist()) for i in range(n)],
                                 "id long, image_path string, embedding array<float>")


def test_components_join_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (500, 500)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert len({found[i] for i in range(41)}) == len({found[i] for i in range(100, 130)}) == 1
    assert found[0] != found[100] and 500 not in found
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_temperatures_match_a_grid(spark):
    rng = np.random.default_rng(5)
    z, y = rng.normal(size=(60, 4)) * 8, rng.integers(0, 4, 60)
    y[:40] = z[:40].argmax(1)
    rows = [("a", int(y[i]), z[i].tolist()) for i in range(60)]
    rows += [("shifted", int(y[i]), (z[i] + 3000).tolist()) for i in range(60)] + [("none", 0, None)]
    got = {r.run_id: r for r in sc.fit_temperatures(
        spark.createDataFrame(rows, "run_id string, label int, logits array<double>")).collect()}

    def loss(t):
        s = z / t
        return np.mean(np.log(np.exp(s).sum(1)) - s[np.arange(60), y])

    best = min(loss(t) for t in np.geomspace(0.1, 100, 20000))
    assert set(got) == {"a", "shifted"} and got["a"].n_rows == 60
    assert got["a"].loss_after == pytest.approx(best, abs=1e-6) == got["shifted"].loss_after
    assert got["a"].loss_after == pytest.approx(loss(got["a"].temperature)) and got["a"].loss_before == pytest.approx(loss(1))
