"""Training-history analytics: latest value per epoch, early stopping, best checkpoints.

A run resumed from a checkpoint logs some epochs again; the row logged last
stands for its epoch. All windows are per run (tens of epochs each).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PATIENCE = 5
TOP_K = 3


def latest_epochs(history: DataFrame) -> DataFrame:
    """One row per (run_id, epoch): the one with the latest ``logged_at``."""
    cols = [c for c in history.columns if c not in ("run_id", "epoch")]
    picked = history.groupBy("run_id", "epoch").agg(
        F.max_by(F.struct(*cols), F.struct("logged_at", *[c for c in cols if c != "logged_at"])).alias("_row"))
    return picked.select("run_id", "epoch", "_row.*")


def improvement_flags(epochs: DataFrame, metric: str = "val_accuracy") -> DataFrame:
    """Per epoch: ``improves`` (strictly above every earlier value) and ``streak``,
    the epochs in a row without improvement ending here."""
    by_epoch = Window.partitionBy("run_id").orderBy("epoch")
    before = by_epoch.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_epoch.rowsBetween(Window.unboundedPreceding, 0)
    m = F.col(metric)
    best_before = F.max(m).over(before)
    flagged = epochs.withColumn("_idx", F.row_number().over(by_epoch) - 1).withColumn(
        "improves", m.isNotNull() & (best_before.isNull() | (m > best_before)))
    last_gain = F.max(F.when(F.col("improves"), F.col("_idx"))).over(upto)
    return flagged.withColumn("streak", F.col("_idx") - F.coalesce(last_gain, F.lit(-1))).drop("_idx")


def early_stopping(history: DataFrame, patience: int = PATIENCE, metric: str = "val_accuracy") -> DataFrame:
    """Per run: epochs seen, best epoch and value, and the epoch where patience ran out."""
    flagged = improvement_flags(latest_epochs(history), metric)
    m = F.col(metric)
    return flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_epochs"),
        F.max_by(F.when(m.isNotNull(), F.col("epoch")), F.struct(m, -F.col("epoch"))).cast("int").alias("best_epoch"),
        F.max(m).alias(f"best_{metric}"),
        F.min(F.when(F.col("streak") == patience, F.col("epoch"))).cast("int").alias("stop_epoch"),
    )


def best_checkpoints(history: DataFrame, k: int = TOP_K, metric: str = "val_accuracy") -> DataFrame:
    """Up to ``k`` epochs per run with the best metric, rank 1 first, ties to the smaller epoch."""
    epochs = latest_epochs(history).where(F.col(metric).isNotNull())
    w = Window.partitionBy("run_id").orderBy(F.col(metric).desc(), F.col("epoch"))
    return epochs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
