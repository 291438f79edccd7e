"""Choice of the training loss when some categories have few images.

Heads are fitted with several losses, simplest first, and the first one that
is good enough on the small categories is taken: a more involved loss has to
earn its place. All heads start from zero, since a start from class means would
treat all categories alike whatever the loss. They see the same steps, and each
step computes the gradients of every head in one pass over its rows.
"""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import scores as S
from vitrine.operators import samples as smp
from vitrine.operators import scoring as sc
from vitrine.operators import split as spl
from vitrine.operators import training as tr
from vitrine.plans.training import DIM, EPOCHS, prepare
from vitrine.session import fresh_folder
from vitrine.sources import models
from vitrine.sources.tables import TableStore, read_table

#: Losses to try, simplest first.
LOSSES = {
    "nll": tr.Loss(),
    "weighted_nll": tr.Loss(weighted=True),
    "asl": tr.Loss(S.GAMMA_POS, S.GAMMA_NEG, S.EPSILON),
    "weighted_asl": tr.Loss(S.GAMMA_POS, S.GAMMA_NEG, S.EPSILON, weighted=True, tail_copies=3),
}
#: Accuracy on the validation samples of tail classes at which a loss is good enough.
GOAL = 0.6
#: Training rows per step, for tables that need fewer than the largest number of steps.
STEP_ROWS = 512


def fit_heads(train: DataFrame, weights: np.ndarray, tail: np.ndarray, steps: int, epochs: int = EPOCHS, lr: float = 0.02,
              weight_decay: float = 0.01, seed: int = spl.DEFAULT_SEED, dim: int = DIM) -> dict[str, dict[str, np.ndarray]]:
    """One linear head per loss, fitted to ``train`` (``embedding, label, step``)."""
    heads = {name: {"weight": np.zeros((len(weights), dim)), "bias": np.zeros(len(weights))} for name in LOSSES}
    optimisers = {name: tr.AdamW(head, lr=lr, weight_decay=weight_decay) for name, head in heads.items()}
    for epoch in range(epochs):
        for step in np.random.default_rng([seed, epoch]).permutation(steps):
            found = tr.gradients_by_loss(train.where(F.col("step") == int(step)), heads, LOSSES, weights, tail)
            for name, grads in found.items():
                n = grads.pop("loss")[1]
                if n:
                    optimisers[name].step(heads[name], {part: g / n for part, g in grads.items()})
    return heads


def guesses(rows: DataFrame, heads: dict[str, dict[str, np.ndarray]]) -> DataFrame:
    """``method, predicted_label`` of every head for each row, from one matrix product with all heads."""
    k = len(next(iter(heads.values()))["bias"])
    stacked = {part: np.concatenate([head[part] for head in heads.values()]) for part in ("weight", "bias")}
    each = F.array(*[
        F.struct(F.lit(name).alias("method"), S.argmax(F.slice("logits", i * k + 1, k)).alias("predicted_label"))
        for i, name in enumerate(heads)])
    return sc.head_logits(rows, stacked).withColumn("guess", F.explode(each)).select(
        *[c for c in rows.columns if c != "embedding"], "guess.*")


def choose(scored: DataFrame, goal: float = GOAL) -> str:
    """The first loss whose accuracy on the tail's validation samples reaches ``goal``.

    The last loss if none does; the first one if there are no such samples.
    """
    tail = scored.where((F.col("split") == "val") & F.col("tail"))
    accuracy = {r["method"]: r["accuracy"] for r in tail.groupBy("method").agg(F.avg(F.col("correct").cast("int")).alias("accuracy")).collect()}
    if not accuracy:
        return next(iter(LOSSES))
    return next((name for name in LOSSES if accuracy[name] >= goal), list(LOSSES)[-1])


def select_loss(spark: SparkSession, store: DataFrame, run_dir: str, epochs: int = EPOCHS, step_rows: int = STEP_ROWS,
                seed: int = spl.DEFAULT_SEED) -> DataFrame:
    """Fit a head per loss to the vectors of ``store``; returns every head's validation and test predictions.

    ``chosen`` marks the rows of the loss taken, whose head is saved to
    ``<run_dir>/model`` with the settings of the loss and the class dictionary.
    """
    tables = TableStore(spark, root=f"{run_dir}/tables")
    feats, classes, weights, steps = prepare(spark, store, tables, seed, step_rows)
    per_class = weights.select("label", "weight", (F.col("n") <= smp.TAIL_MAX).alias("tail")).orderBy("label").toPandas()
    train = feats.where(F.col("split") == "train")
    if train.isEmpty():
        raise ValueError("the training split is empty")
    heads = fit_heads(train, per_class["weight"].to_numpy(), per_class["tail"].to_numpy(), steps, epochs, seed=seed)
    held_out = feats.where(F.col("split") != "train").select("image_path", "split", "label", "embedding")
    small = weights.select("label", (F.col("n") <= smp.TAIL_MAX).alias("tail"))
    scored = tables.save(
        guesses(held_out, heads).join(small, "label").withColumn("correct", F.col("predicted_label") == F.col("label")), "predictions")
    name = choose(scored)
    models.save_head(spark, f"{run_dir}/model", heads[name],
                     {"head": "linear", "dim": DIM, "classes": len(per_class), "epochs": epochs, "loss": name, **asdict(LOSSES[name])}, classes)
    return scored.select("method", "image_path", "split", "label", "tail", "predicted_label", "correct",
                         (F.col("method") == name).alias("chosen"))


def loss_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loss to train with on the stored vectors, with the predictions that led to the choice."""
    return select_loss(spark, read_table(spark, data_dir, "image_embeddings"), fresh_folder(spark, "losses"))
