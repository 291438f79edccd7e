"""Exported training sets, and the choice of a loss."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from vitrine.plans import losses

WHEN = dt.datetime(2025, 1, 1)


def _listing(spark, files: dict[str, bytes]):
    rows = [(f"file:/shop/{name}", WHEN, len(content), content) for name, content in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


@pytest.mark.parametrize("right, chosen", [
    ((9, 9, 9, 9), "nll"), ((5, 6, 9, 9), "weighted_nll"), ((5, 5, 6, 5), "asl"), ((9, 0, 0, 0), "nll"), ((5, 5, 5, 5), "weighted_asl")])
def test_the_simplest_loss_that_is_good_enough_is_taken(spark, right, chosen):
    rows = [(name, "val", True, i < n) for name, n in zip(losses.LOSSES, right) for i in range(10)]
    # neither test samples nor large classes count
    rows += [(name, split, tail, name == "asl") for name in losses.LOSSES for split, tail in (("test", True), ("val", False)) for _ in range(50)]
    scored = spark.createDataFrame(rows, "method string, split string, tail boolean, correct boolean")
    assert losses.choose(scored) == chosen
    assert losses.choose(scored.where(~F.col("tail"))) == "nll"


def test_every_head_is_read_from_its_own_scores(spark):
    heads = {name: {"weight": np.eye(3)[[(c + i) % 3 for c in range(3)]], "bias": np.zeros(3)} for i, name in enumerate(losses.LOSSES)}
    rows = spark.createDataFrame([("p", [0.0, 0.0, 1.0]), ("tie", [1.0, 1.0, 1.0])], "image_path string, embedding array<double>")
    found = {(r.image_path, r.method): r.predicted_label for r in losses.guesses(rows, heads).collect()}
    assert [found["p", name] for name in losses.LOSSES] == [2, 1, 0, 2]
    assert all(found["tie", name] == 0 for name in losses.LOSSES)
