"""Jobs over logged training histories (``train_history``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import history as hist
from vitrine.sources.tables import read_table


def early_stopping(spark: SparkSession, data_dir: str, patience: int = hist.PATIENCE) -> DataFrame:
    """Per run: the epoch where validation accuracy failed to improve ``patience`` times running."""
    out = hist.early_stopping(read_table(spark, data_dir, "train_history"), patience)
    return out.select("run_id", "n_epochs", "best_epoch", "best_val_accuracy", "stop_epoch")


def best_checkpoints(spark: SparkSession, data_dir: str, k: int = hist.TOP_K) -> DataFrame:
    """Per run: the three epochs with the best validation accuracy."""
    out = hist.best_checkpoints(read_table(spark, data_dir, "train_history"), k)
    return out.select("run_id", "rank", "epoch", "val_accuracy", "val_loss")


# ----------------------------------------------------- results stated in SQL

_LATEST_EPOCHS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) AS rn
               FROM train_history) WHERE rn = 1
"""

BEST_CHECKPOINTS_SQL = f"""
SELECT run_id, CAST(rank AS INTEGER) AS rank, epoch, val_accuracy, val_loss FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY val_accuracy DESC, epoch) AS rank
  FROM ({_LATEST_EPOCHS_SQL}) WHERE val_accuracy IS NOT NULL) WHERE rank <= 3
"""

EARLY_STOPPING_SQL = f"""
WITH e AS ({_LATEST_EPOCHS_SQL}),
f AS (SELECT *, max(val_accuracy) OVER (PARTITION BY run_id ORDER BY epoch
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before,
             row_number() OVER (PARTITION BY run_id ORDER BY epoch) - 1 AS idx FROM e),
g AS (SELECT *, val_accuracy IS NOT NULL AND (best_before IS NULL OR val_accuracy > best_before) AS improves FROM f),
h AS (SELECT *, idx - coalesce(max(CASE WHEN improves THEN idx END) OVER (PARTITION BY run_id ORDER BY epoch
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -1) AS streak FROM g)
SELECT run_id, count(*) AS n_epochs,
       CAST(arg_max(CASE WHEN val_accuracy IS NOT NULL THEN epoch END, (val_accuracy, -epoch)) AS INTEGER) AS best_epoch,
       max(val_accuracy) AS best_val_accuracy,
       CAST(min(CASE WHEN streak = 5 THEN epoch END) AS INTEGER) AS stop_epoch
FROM h GROUP BY run_id
"""
