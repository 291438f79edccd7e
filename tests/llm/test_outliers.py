"""Text counts and outlier verdicts against plain computations."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import outliers, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    held = {j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(k, k + 8)}
    duplicates = sum(line in lines[:k] for k, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), duplicates, len(held), len(lines)


def test_counts_equal_plain_ones(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choice(["a", "été", "b#", "日本", "x\x0by", "c\n", "|", "\x85", " "]) for _ in range(draw.randrange(120))) for _ in range(80)]
    texts += [None, "", " \n\t", "a b c d e f g h " * 3, "one line\none line\n\n \none line ", "word " * 9, "word " * 8, texts[3]]
    got = text_statistics.with_counts(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == [(k, *_plain_counts(t)) for k, t in enumerate(texts)]


def test_chi2_limits():
    # textbook values
    for share, size, limit in ((0.95, 4, 9.488), (0.975, 4, 11.143), (0.5, 6, 5.348), (0.99, 1, 6.635)):
        assert outliers.chi2_limit(share, size) == pytest.approx(limit, abs=1e-3)


def _smallest_determinant(rows, tries=200):
    """The least log determinant of the nearer half over many random starts."""
    draw, best = np.random.default_rng(2), np.inf
    floors = np.diag(np.square(list(outliers.SPREADS.values())))
    half = len(rows) // 2
    for _ in range(tries):
        some, last = draw.choice(len(rows), 6, replace=False), np.inf
        while True:
            spread = np.cov(rows[some].T, bias=True) * outliers._widened(0.5) + floors
            now = np.linalg.slogdet(spread)[1]
            if now >= last - 1e-9 and len(some) == half:
                break
            last = now if len(some) == half else np.inf
            away = rows - rows[some].mean(axis=0)
            some = np.argsort(np.einsum("ij,jk,ik->i", away, np.linalg.inv(spread), away))[:half]
        best = min(best, last)
    return best


def test_estimates_reach_the_smallest_determinant_despite_many_outliers(spark):
    draw = np.random.default_rng(5)
    usual = draw.normal([1.6, 0.3, 0.1, 0.1], [0.2, 0.3, 0.02, 0.1], (900, 4))
    usual[:, 1] += usual[:, 0]
    odd = draw.normal([3, 5, 0.9, 0.5], 0.1, (300, 4))
    both = np.concatenate([usual, odd])
    table = spark.createDataFrame([("g", *map(float, r)) for r in both], "group string, " + ", ".join(f"{c} double" for c in outliers.SPREADS))
    fit = np.array(outliers.robust_estimates(table).first().fit)
    assert np.abs(fit[:4] - usual.mean(axis=0)).max() < 0.05
    away = F.array(*[F.lit(float(x)) for x in fit])
    far = table.withColumn("d", outliers.squared_distance([F.col(c) for c in outliers.SPREADS], away)).where(f"d > {outliers.chi2_limit(0.999, 4)}").count()
    assert 300 <= far <= 310
    # the half before the last estimate is as compact as the best of many random starts
    start = spark.createDataFrame([("g", fit.tolist())], "group string, fit array<double>")
    half = outliers._estimates(outliers._nearest(table, start, 0.5), 0.5).first().fit
    assert half[-1] < _smallest_determinant(both) + 0.1


def _prose(draw, count):
    return " ".join("".join(draw.choices("etaoinshr", k=draw.randrange(2, 9))) for _ in range(count))


def test_unusual_texts_go_and_usual_ones_stay(spark):
    draw = random.Random(3)
    rows = [(k, "en" if k % 3 else None, f"s{k % 40}" if k % 2 else "hot", _prose(draw, draw.randrange(20, 400))) for k in range(900)]
    rows += [(1000 + k, "en", "hot", _prose(draw, 60).replace(" ", "### ")) for k in range(100)]
    rows += [(2000, "en", "hot", None), (2001, None, None, ""), (2002, "en", "s1", "same words again and here " * 9), (None, "en", "hot", rows[0][3]), rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string").withColumns({"group": F.lit(1), "kept": F.lit("x")})
    got = outliers.judged_texts(docs).collect()
    assert len(got) == len(rows)
    assert all(r.kept == (r.doc_id is None or r.doc_id < 900) for r in got)
    assert {r.doc_id for r in got if r.base_failed} == {2000, 2001, 2002}
    assert outliers.judged_texts(docs.limit(0)).count() == 0
    assert [r.kept for r in outliers.judged_texts(docs.where("doc_id = 1")).collect()] == [True]
