"""Classifier scoring: heads, predictions, top-k classes, losses and accuracy per run.

Per-run losses never join rows to weights: rows are first aggregated per
(run, label) -- count and loss sums, with map-side partial aggregation -- and
the class weights, which depend only on those counts, are applied to the
small per-label table.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions import scores as S
from vitrine.functions.vectors import with_scalar
from vitrine.operators.samples import tier_of
from vitrine.session import checkpoint_root, ship_package
from vitrine.sources.arrays import BLOCK_BYTES, SharedMatrix

# Scores, over all classes, that a task computes at once.
SCORE_BYTES = 64 << 20


def scored_rows(logits_df: DataFrame, logits_col: str = "logits") -> DataFrame:
    return logits_df.where(F.col(logits_col).isNotNull())


def predictions(logits_df: DataFrame, logits_col: str = "logits") -> DataFrame:
    """Add ``predicted_label`` (first largest logit), ``confidence`` and ``correct``."""
    z = F.col(logits_col)
    return (
        scored_rows(logits_df, logits_col)
        .withColumn("predicted_label", S.argmax(z))
        .withColumn("confidence", S.confidence(z))
        .withColumn("correct", F.col("predicted_label") == F.col("label"))
    )


def attach_names(df: DataFrame, classes: DataFrame, label_col: str, name_col: str) -> DataFrame:
    """Left-join class names by label; the class table has K rows."""
    names = classes.select(F.col("label").cast("int").alias("_lbl"), F.col("category_name").alias(name_col))
    return df.join(names, df[label_col] == names["_lbl"], "left").drop("_lbl")


def topk_classes(logits_df: DataFrame, classes: DataFrame, k: int = 5, logits_col: str = "logits") -> DataFrame:
    """The ``min(k, K)`` likeliest classes per row, rank 1 first, ties to the smaller index."""
    z = F.col(logits_col)
    probs = S.softmax(z)
    ranked = F.array_sort(F.transform(probs, lambda p, i: F.struct((-p).alias("neg"), i.alias("idx"), p.alias("p"))))
    top = F.slice(ranked, 1, k)
    rows = scored_rows(logits_df, logits_col).select(
        "run_id", "image_path", "label", F.posexplode(top).alias("_pos", "_top"))
    rows = rows.select(
        "run_id", "image_path", "label",
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_top.idx").cast("int").alias("class_idx"),
        F.col("_top.p").alias("probability"),
    )
    rows = attach_names(rows, classes, "class_idx", "class_name")
    return rows.withColumn("is_true", F.col("class_idx") == F.col("label"))


def report_lines(topk: DataFrame) -> DataFrame:
    return topk.select("run_id", "image_path", "rank",
                       S.report_line(F.col("is_true"), F.col("rank"), F.col("class_name"), F.col("probability")).alias("line"))


def per_label_sums(logits_df: DataFrame, logits_col: str = "logits", gamma_pos: float = S.GAMMA_POS,
                   gamma_neg: float = S.GAMMA_NEG, eps: float = S.EPSILON) -> DataFrame:
    """Per (run, label): rows, correct rows and sums of the asymmetric and cross-entropy losses."""
    z = F.col(logits_col)
    y = F.col("label")
    rows = scored_rows(logits_df, logits_col).select(
        "run_id", "label",
        S.asymmetric_loss(z, y, gamma_pos, gamma_neg, eps).alias("_asl"),
        S.nll(z, y).alias("_nll"),
        (S.argmax(z) == y).alias("_ok"),
    )
    return rows.groupBy("run_id", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("_ok").alias("n_correct"),
        F.sum("_asl").alias("asl_sum"),
        F.sum("_nll").alias("nll_sum"),
    )


def with_run_weights(per_label: DataFrame) -> DataFrame:
    """``w = r / sum(r) * L`` with ``r = 1/sqrt(n)`` over the L labels present in each run."""
    run = Window.partitionBy("run_id")
    r = F.lit(1.0) / F.sqrt(F.col("n").cast("double"))
    return per_label.withColumn("_r", r).withColumn(
        "w", F.col("_r") / F.sum("_r").over(run) * F.count(F.lit(1)).over(run)).drop("_r")


def run_metrics(per_label: DataFrame) -> DataFrame:
    """Per run: rows, correct, accuracy, mean asymmetric loss, weighted losses."""
    weighted = with_run_weights(per_label)
    return weighted.groupBy("run_id").agg(
        F.sum("n").alias("n_rows"),
        F.sum("n_correct").alias("correct"),
        (F.sum("asl_sum") / F.sum("n")).alias("asl"),
        (F.sum(F.col("w") * F.col("asl_sum")) / F.sum("n")).alias("weighted_asl"),
        (F.sum(F.col("w") * F.col("nll_sum")) / F.sum(F.col("w") * F.col("n"))).alias("weighted_ce"),
        (F.sum("n_correct").cast("double") / F.sum("n")).alias("accuracy"),
    )


def tier_accuracy(pred: DataFrame, classes: DataFrame, counts: DataFrame, head_min: int, tail_max: int,
                  low_below: float = 0.6) -> DataFrame:
    """Accuracy per run and class tier; ``low`` flags tail accuracy below ``low_below``."""
    named = attach_names(pred, classes, "label", "_name")
    sized = named.join(counts.select(F.col("category_name").alias("_name"), F.col("n").alias("_n")), "_name", "left")
    sized = sized.withColumn("tier", tier_of(F.col("_n"), head_min, tail_max))
    out = sized.groupBy("run_id", "tier").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("correct").alias("correct"))
    out = out.withColumn("accuracy", F.col("correct").cast("double") / F.col("rows"))
    return out.withColumn("low", (F.col("tier") == "tail") & (F.col("accuracy") < low_below))


def class_report(pred: DataFrame, classes: DataFrame) -> DataFrame:
    """Precision, recall, F1 and the commonest mistake per run and class.

    Rows are counted per (run, label, prediction) first; everything else comes from those counts.
    """
    pairs = pred.groupBy("run_id", "label", F.col("predicted_label").alias("guess")).agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    hit = F.col("label") == F.col("guess")
    as_label = pairs.select(
        "run_id", "label", F.col("n").alias("support"), none.alias("predicted"), F.when(hit, F.col("n")).otherwise(none).alias("correct"),
        F.when(~hit, F.struct("n", (-F.col("guess")).alias("first"))).alias("mistake"))
    as_guess = pairs.select(
        "run_id", F.col("guess").alias("label"), none.alias("support"), F.col("n").alias("predicted"),
        none.alias("correct"), F.lit(None).alias("mistake"))
    per_class = as_label.union(as_guess).groupBy("run_id", "label").agg(
        F.sum("support").alias("support"), F.sum("predicted").alias("predicted"),
        F.sum("correct").alias("correct"), F.max("mistake").alias("mistake"))
    return attach_names(per_class, classes, "label", "class_name").select(
        "run_id", "label", "class_name", "support", "predicted", "correct",
        F.try_divide("correct", "predicted").alias("precision"), F.try_divide("correct", "support").alias("recall"),
        (2 * F.col("correct") / (F.col("support") + F.col("predicted"))).alias("f1"),
        (-F.col("mistake.first")).cast("int").alias("mistaken_for"))


# ----------------------------------------------------------- temperatures

# Scales (1 / temperature) tried between the bounds of each run in one pass, and the number of passes:
# bounds narrow 17-fold a pass, to a relative width below 1e-10.
SCALES_PER_PASS = 16
PASSES = 9


def _scales(low, high):
    """``SCALES_PER_PASS`` scales between each ``low`` and ``high``, evenly spaced in their logarithm."""
    steps = np.arange(1, SCALES_PER_PASS + 1) / (SCALES_PER_PASS + 1)
    return np.exp(np.log(low)[:, None] + (np.log(high) - np.log(low))[:, None] * steps)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _slopes(logits: pd.Series, label: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
    """Slope of each row's cross-entropy at every tried scale."""
    out = []
    for z, y, scales in zip(logits, label, _scales(low.to_numpy(), high.to_numpy())):
        below = np.asarray(z, dtype=np.float64) - np.max(z)
        p = np.exp(scales[:, None] * below)
        out.append((p @ below) / p.sum(1) - below[y])
    return pd.Series(out)


def fit_temperatures(logits_df: DataFrame, coldest: float = 0.01, hottest: float = 100.0) -> DataFrame:
    """The temperature per run under which its cross-entropy is smallest.

    The loss is convex in 1 / temperature, so the sign of its slope tells on
    which side the optimum lies. Each pass sums the slopes at several scales
    over all rows and narrows the bounds of every run at once.
    """
    spark = logits_df.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    rows = scored_rows(logits_df).select("run_id", "label", "logits")
    bounds = rows.select("run_id").distinct().select(
        "run_id", F.lit(1.0 / hottest).alias("low"), F.lit(1.0 / coldest).alias("high"))
    for _ in range(PASSES):
        slopes = rows.join(bounds, "run_id").select(
            "run_id", "low", "high", _slopes("logits", "label", "low", "high").alias("slopes"))
        sums = slopes.groupBy("run_id", "low", "high").agg(
            F.array(*[F.sum(F.get("slopes", F.lit(i))) for i in range(SCALES_PER_PASS)]).alias("slopes"))
        falling = F.size(F.filter("slopes", lambda s: s < 0))
        width = F.log(F.col("high") / F.col("low")) / (SCALES_PER_PASS + 1)
        bounds = sums.select(
            "run_id", (F.col("low") * F.exp(width * falling)).alias("low"),
            F.least("high", F.col("low") * F.exp(width * (falling + 1))).alias("high")).checkpoint()
    scale = F.col("low")
    losses = rows.join(bounds, "run_id").select(
        "run_id", scale.alias("scale"), S.nll("logits", "label").alias("before"),
        S.nll(with_scalar(F.col("logits"), scale, lambda x, s: x * s), "label").alias("after"))
    means = losses.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.first("scale").alias("scale"),
        F.avg("before").alias("loss_before"), F.avg("after").alias("after"))
    better = F.col("after") < F.col("loss_before")
    return means.select(
        "run_id", "n_rows",
        F.when(better, F.greatest(F.lit(coldest), F.least(F.lit(hottest), 1 / F.col("scale")))).otherwise(1.0)
        .alias("temperature"),
        "loss_before", F.least("after", "loss_before").alias("loss_after"))


# ---------------------------------------------------------------- heads

def _scorer(output: SharedMatrix, bc):
    """Logits of each vector; ``bc`` holds all parameters but the output weights."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        params = bc.value
        step = max(1, SCORE_BYTES // (8 * output.shape[0]))
        for vecs in batches:
            logits = []
            for start in range(0, len(vecs), step):
                x = np.stack(vecs.iloc[start:start + step].to_numpy()).astype(np.float64)
                logits += list(output.products(_hidden(x, params)) + params["bias"])
            yield pd.Series(logits, dtype=object)
    return score


def _hidden(x: np.ndarray, params: dict[str, np.ndarray]) -> np.ndarray:
    """Input of the output layer: the hidden layer's values, or the vectors themselves in a linear head."""
    if "hidden_weight" not in params:
        return x
    h = x @ params["hidden_weight"].T
    if "hidden_bias" in params:
        h = h + params["hidden_bias"]
    h = (h - params["bn_mean"]) / np.sqrt(params["bn_var"] + params["bn_eps"]) * params["bn_scale"] + params["bn_shift"]
    return np.maximum(h, 0.0)


def head_logits(df: DataFrame, params: dict[str, np.ndarray], vector_col: str = "embedding",
                out: str = "logits", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score vectors with a linear head (``weight``, ``bias``) or an MLP head.

    The MLP head also carries ``hidden_weight`` (and optionally
    ``hidden_bias``), batch-norm running ``bn_mean``, ``bn_var``, ``bn_scale``,
    ``bn_shift`` and scalar ``bn_eps``; scoring uses the running statistics and
    no dropout. Classes are scored in blocks, so a task holds ``block_bytes`` of
    output weights at a time, however many classes there are.
    """
    spark = df.sparkSession
    ship_package(spark)
    arrays = {k: np.asarray(v, dtype=np.float64) for k, v in params.items()}
    output = SharedMatrix(spark, arrays.pop("weight"), block_bytes)
    udf = F.pandas_udf(_scorer(output, spark.sparkContext.broadcast(arrays)), returnType=T.ArrayType(T.DoubleType()))
    return df.withColumn(out, udf(F.col(vector_col)))
