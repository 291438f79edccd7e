"""Column expressions against hand-worked values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from vitrine.functions import scores as S
from vitrine.functions.vectors import l2_distance, l2_norm, similarity_band, unit_vector, valid_vector
from vitrine.operators import samples as smp


def test_softmax_losses_and_confidence(spark):
    df = spark.createDataFrame(
        [([2.0, 1.0, 0.0], 0), ([2.0, 1.0, 0.0], 2), ([0.0, 0.0, 0.0], 1), ([1000.0, 0.0, -1000.0], 0)],
        "z array<double>, y int")
    rows = df.select(S.softmax("z").alias("p"), S.log_softmax("z").alias("lp"),
                     S.asymmetric_loss(F.col("z"), F.col("y")).alias("asl"),
                     S.nll(F.col("z"), F.col("y")).alias("ce"), S.argmax("z").alias("am"),
                     S.confidence("z").alias("conf")).collect()
    assert [round(v, 6) for v in rows[0].p] == [0.665241, 0.244728, 0.090031]
    assert [round(r.asl, 6) for r in rows] == [0.383893, 2.255922, 1.033509, 0.0]
    assert [round(r.ce, 6) for r in rows] == [0.407606, 2.407606, 1.098612, 0.0]
    assert rows[2].am == 0 and math.isclose(rows[2].conf, 1 / 3)
    assert rows[3].p == [1.0, 0.0, 0.0] and all(math.isfinite(v) for v in rows[3].lp)
    mean_first_three = sum(r.asl for r in rows[:3]) / 3
    assert round(mean_first_three, 6) == 1.224441


def test_smoothed_targets_sum_to_one(spark):
    df = spark.createDataFrame([(0,), (2,), (5,)], "y int")
    rows = df.select(S.smoothed_targets(F.col("y"), 3).alias("t")).collect()
    assert math.isclose(sum(rows[0].t), 1.0) and rows[0].t[0] == max(rows[0].t)
    assert rows[2].t is None


def test_report_line_pads_without_cutting(spark):
    df = spark.createDataFrame([(True, 1, "Bags", 0.7357), (False, 2, "A very long category name!", 0.05)],
                               "t boolean, r int, n string, p double")
    lines = [r.line for r in df.select(S.report_line(F.col("t"), F.col("r"), F.col("n"), F.col("p")).alias("line")).collect()]
    assert lines[0] == "★ 1. " + "Bags".ljust(20) + " " + "█" * 22 + " 73.57%"
    assert lines[1] == "  2. A very long category name! █ " + " 5.00%"


def test_vectors(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],), ([float("nan"), 1.0],), (None,)], "v array<float>")
    rows = df.select(l2_norm("v").alias("n"), unit_vector("v").alias("u"), valid_vector("v", 2).alias("ok")).collect()
    assert rows[0].n == 5.0 and rows[0].u == [0.6, 0.8] and rows[0].ok
    assert rows[1].u == [0.0, 0.0]
    assert math.isnan(rows[2].n) and all(math.isnan(x) for x in rows[2].u) and not rows[2].ok
    assert rows[3].n is None and rows[3].ok is False
    d = spark.createDataFrame([([0.0, 0.0], [3.0, 4.0])], "a array<double>, b array<double>")
    assert d.select(l2_distance("a", "b")).first()[0] == 5.0


@pytest.mark.parametrize("distance,band", [(0.49, "Very high"), (0.5, "High"), (0.99, "High"), (1.0, "Medium"),
                                           (1.4, "Medium"), (1.41, "Low")])
def test_similarity_band(spark, distance, band):
    df = spark.createDataFrame([(distance,)], "d double")
    assert df.select(similarity_band("d")).first()[0] == band


@pytest.mark.parametrize("method,expected", [("inverse", [0.1, 0.4, 2.5]), ("inverse_sqrt", [0.375, 0.75, 1.875]),
                                             ("effective", [0.100451, 0.400300, 2.499249])])
def test_class_weight_methods(spark, method, expected):
    counts = spark.createDataFrame([(0, "a", 100), (1, "b", 25), (2, "c", 4)], "label int, category_name string, n long")
    got = [round(r.weight, 6) for r in smp.class_weights(counts, method).orderBy("label").collect()]
    assert got == expected
    if method == "inverse_sqrt":
        summary = smp.weight_summary(smp.class_weights(counts, method), method).first()
        assert round(summary.std_weight, 6) == 0.780625 and math.isclose(summary.mean_weight, 1.0)


def test_unknown_weight_method_raises(spark):
    counts = spark.createDataFrame([(0, "a", 1)], "label int, category_name string, n long")
    with pytest.raises(ValueError):
        smp.class_weights(counts, "bogus")
