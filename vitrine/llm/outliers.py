"""Texts whose statistics lie far outside those of their language and source.

Mean word length, symbols, repeated lines and repeated words form a vector per
text. For each group, the half of its vectors with the smallest covariance
determinant tells what is usual there: from medians and quartile ranges on,
each step keeps the half that lies nearest and takes its mean and covariance,
until the determinants stop falling. A text is rejected by its Mahalanobis
distance. All steps are aggregations over the whole table.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.tables import stored
from vitrine.llm.text_statistics import COUNTS, with_counts

#: A group of fewer texts is judged with the other small ones of its language, then with all.
LEAST_ROWS = 200
#: Words at the group's mean length that a text's own are averaged with, so that short texts don't stand out by chance.
PRIOR_WORDS = 30
#: Share of usual texts that may lie beyond the limit, were they normally distributed.
TAIL = 1e-5
#: The statistics, and differences in them that mean nothing, whatever the group looks like.
SPREADS = {"word_length": 0.05, "symbols": 0.1, "repeated_lines": 0.12, "repeated_words": 0.12}
_SIZE = len(SPREADS)
_PAIRS = [(i, j) for i in range(_SIZE) for j in range(i, _SIZE)]
#: Buckets to a doubling of the distance.
_FINE = 32


def chi2_share(limit: float, size: int) -> float:
    """The share of squared distances up to ``limit`` among normal vectors of ``size`` values."""
    half, power = limit / 2, size / 2
    term = total = math.exp(-half + power * math.log(half) - math.lgamma(power + 1)) if half > 0 else 0.0
    k = power
    while term > 1e-17 * total:
        k += 1
        term *= half / k
        total += term
    return min(1.0, total)


def chi2_limit(share: float, size: int) -> float:
    """The squared distance up to which ``share`` of normal vectors lie."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if chi2_share(middle, size) < share else (low, middle)
    return low


def _widened(share: float) -> float:
    """How much too small the covariance of the nearest ``share`` of normal vectors is."""
    return share / chi2_share(chi2_limit(share, _SIZE), _SIZE + 2)


def estimate(count: float, sums: np.ndarray, products: np.ndarray, share: float) -> list[float]:
    """Centre, inverse covariance (upper half) and log determinant from the moments of the nearest ``share``."""
    mean = sums / count
    spread = np.zeros((_SIZE, _SIZE))
    for (i, j), product in zip(_PAIRS, products, strict=True):
        spread[i, j] = spread[j, i] = product / count - mean[i] * mean[j]
    spread = spread * _widened(share) + np.diag(np.square(list(SPREADS.values())))
    inverse = np.linalg.inv(spread)
    return [*mean.tolist(), *(float(inverse[i, j]) for i, j in _PAIRS), float(np.linalg.slogdet(spread)[1])]


def _estimates(moments: DataFrame, share: float) -> DataFrame:
    """``group, fit`` from ``group, n, sums, products``."""

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def fit(count: pd.Series, sums: pd.Series, products: pd.Series) -> pd.Series:
        return pd.Series([estimate(n, np.asarray(s), np.asarray(p), share) for n, s, p in zip(count, sums, products, strict=True)])

    return moments.select("group", fit("n", "sums", "products").alias("fit"))


def squared_distance(values: list[Column], fit: Column) -> Column:
    away = [value - fit[k] for k, value in enumerate(values)]
    return F.greatest(F.lit(0.0), sum((away[i] * away[j] * fit[_SIZE + k] * (1 if i == j else 2) for k, (i, j) in enumerate(_PAIRS)), F.lit(0.0)))


def _moments(rows: DataFrame, *keys: str) -> DataFrame:
    values = [F.col(c) for c in SPREADS]
    return rows.groupBy(*keys).agg(
        F.count("*").alias("n"), F.array(*[F.sum(v) for v in values]).alias("sums"),
        F.array(*[F.sum(values[i] * values[j]) for i, j in _PAIRS]).alias("products"))


def _nearest(rows: DataFrame, fits: DataFrame, share: float) -> DataFrame:
    """Moments of the ``share`` of each group that lies nearest to its estimate.

    Rows are summed by distance first, in buckets 2 % wide, so that the cut needs no sort of a group.
    """
    away = squared_distance([F.col(c) for c in SPREADS], F.col("fit"))
    rings = _moments(rows.join(fits, "group").withColumn("ring", F.floor(F.log2(away + 1e-6) * _FINE)), "group", "ring")
    inwards = Window.partitionBy("group").orderBy("ring")
    before = F.sum("n").over(inwards) - F.col("n")
    inner = rings.withColumns({"before": before, "all": F.sum("n").over(Window.partitionBy("group"))}).where(F.col("before") < F.col("all") * share)
    return inner.groupBy("group").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[k]) for k in range(_SIZE)]).alias("sums"),
        F.array(*[F.sum(F.col("products")[k]) for k in range(len(_PAIRS))]).alias("products"))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """``group, fit``: minimum-covariance-determinant estimates of the statistics of each ``group``."""
    quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75], 10_000) for c in SPREADS]
    scales = [F.greatest((q[2] - q[0]) / 1.349, F.lit(s)) for q, s in zip(quartiles, SPREADS.values(), strict=True)]
    inverse = [1 / (scales[i] * scales[i]) if i == j else F.lit(0.0) for i, j in _PAIRS]
    fits = stored(rows.groupBy("group").agg(F.array(*[q[1] for q in quartiles], *inverse, F.lit(1e9)).alias("fit")), "estimates")
    falls = True
    while falls:
        nearer = stored(_estimates(_nearest(rows, fits, 0.5), 0.5), "estimates")
        falls = not nearer.join(fits.select("group", F.col("fit").alias("last")), "group").where(F.col("fit")[_SIZE + len(_PAIRS)] < F.col("last")[_SIZE + len(_PAIRS)] - 0.01).isEmpty()
        if falls:
            fits = nearer
    # the half leaves out usual texts too: a last estimate takes in all that lie near
    limit = chi2_limit(0.975, _SIZE)
    near = rows.join(fits, "group").where(squared_distance([F.col(c) for c in SPREADS], F.col("fit")) <= limit)
    return stored(_estimates(_moments(near, "group"), 0.975), "estimates")


def _grouped(counts: DataFrame) -> DataFrame:
    """The group by which texts of each language and source are judged, and its mean word length."""
    sizes = counts.groupBy("lang_key", "source_key").agg(F.count("*").alias("n"), F.sum("n_words").alias("words"), F.sum("word_chars").alias("chars"))
    small = F.col("n") < LEAST_ROWS
    pool = F.sum("n").over(Window.partitionBy("small", "lang_key"))
    group = (
        F.when(~F.col("small"), F.concat("lang_key", F.lit("\n"), "source_key"))
        .when(F.col("pool") >= LEAST_ROWS, F.col("lang_key")).otherwise(F.lit("")))
    every = Window.partitionBy("group")
    return (
        sizes.withColumn("small", small).withColumn("pool", pool).withColumn("group", group)
        .withColumn("mean_length", F.sum("chars").over(every) / F.greatest(F.sum("words").over(every), F.lit(1)))
        .select("lang_key", "source_key", "group", "mean_length"))


def judged_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                 least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``least_words`` words or with more
    than ``most_repeated`` percent of repeated ones; they are not kept and do not
    count as examples of what is usual. ``distance`` is null for them. Other
    texts are kept unless they lie outside what is usual for their language and
    source.

    A null text is an empty one. Nulls in language or source form groups of
    their own. Repeated rows are judged alike. Other columns are not read. An
    empty table gives no rows.
    """
    key = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-"))
    named = docs.select(F.col(id_col).alias("doc_id"), key(lang_col).alias("lang_key"), key(source_col).alias("source_key"), F.col(text_col).alias("text"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counts = stored(with_counts(named, keep=("doc_id", "lang_key", "source_key")).withColumn("base_failed", failed), "counts")
    groups = _grouped(counts.where("not base_failed"))
    per = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    rows = stored(
        counts.join(groups, ["lang_key", "source_key"], "left").withColumns({
            "word_length": F.log((F.col("word_chars") + PRIOR_WORDS * F.col("mean_length")) / (F.col("n_words") + PRIOR_WORDS)),
            "symbols": F.sqrt(per("n_symbols", "n_words")),
            "repeated_lines": per("n_dup_lines", "n_lines"),
            "repeated_words": per("n_repeat_words", "n_words"),
        }).drop("lang_key", "source_key", "mean_length"), "statistics")
    fits = robust_estimates(rows.where("not base_failed"))
    away = F.when(~F.col("base_failed"), F.sqrt(squared_distance([F.col(c) for c in SPREADS], F.col("fit"))))
    return (
        rows.join(fits, "group", "left").withColumn("distance", away)
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= math.sqrt(chi2_limit(1 - TAIL, _SIZE))))
        .select("doc_id", *COUNTS, "base_failed", "distance", "kept"))
