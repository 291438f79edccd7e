"""Scoring jobs over logged classifier outputs (``model_logits``) and the class dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import scores as S
from vitrine.operators import samples as smp
from vitrine.operators import scoring as sc
from vitrine.session import workspace
from vitrine.sources.tables import TableStore, read_table


def _logits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_logits")


def _classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_dictionary")


def softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities and log-probabilities of every logged row."""
    z = F.col("logits")
    return _logits(spark, data_dir).select(
        "run_id", "image_path", "label", S.softmax(z).alias("probs"), S.log_softmax(z).alias("log_probs"))


def argmax_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likeliest class and its probability per row."""
    return sc.predictions(_logits(spark, data_dir)).select(
        "run_id", "image_path", "label", "predicted_label", "confidence", "correct")


def smoothed_targets(spark: SparkSession, data_dir: str, eps: float = S.EPSILON) -> DataFrame:
    """Label-smoothed targets over the K classes of the dictionary."""
    k = _classes(spark, data_dir).count()
    return _logits(spark, data_dir).select(
        "run_id", "image_path", "label", S.smoothed_targets(F.col("label"), int(k), eps).alias("target"))


def _run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.run_metrics(sc.per_label_sums(_logits(spark, data_dir)))


def asymmetric_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean asymmetric focal loss per scoring run."""
    return _run_metrics(spark, data_dir).select("run_id", "n_rows", F.col("asl").alias("loss"))


def weighted_asymmetric_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted asymmetric loss per run, divided by the row count."""
    return _run_metrics(spark, data_dir).select("run_id", "n_rows", F.col("weighted_asl").alias("loss"))


def weighted_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted cross-entropy per run, divided by the weight sum."""
    return _run_metrics(spark, data_dir).select("run_id", "n_rows", F.col("weighted_ce").alias("loss"))


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation loss (weighted asymmetric) and accuracy per scoring run, also logged to a history table."""
    metrics = _run_metrics(spark, data_dir).select(
        "run_id", "n_rows", F.col("weighted_asl").alias("val_loss"), F.col("accuracy").alias("val_accuracy"))
    log_validation(metrics, TableStore(spark, root=f"{workspace(spark)}/tables"))
    return metrics


def log_validation(metrics: DataFrame, tables: TableStore) -> DataFrame:
    """Append one row per run to the table ``train_history``, as the epoch after the run's last; returns the whole table."""
    last = tables.load("train_history") if tables.exists("train_history") else None
    epoch = F.lit(0)
    if last is not None:
        metrics = metrics.join(last.groupBy("run_id").agg(F.max("epoch").alias("last_epoch")), "run_id", "left")
        epoch = F.coalesce(F.col("last_epoch") + 1, F.lit(0))
    return tables.save(metrics.select(
        "run_id", epoch.alias("epoch"), F.lit(None).cast("double").alias("train_loss"), "val_loss",
        "val_accuracy", F.current_timestamp().alias("logged_at")), "train_history", mode="append")


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which classes each run gets wrong, and what it takes them for."""
    return sc.class_report(sc.predictions(_logits(spark, data_dir)), _classes(spark, data_dir))


def temperature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """One temperature per run that makes its confidences honest."""
    return sc.fit_temperatures(_logits(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct predictions, total and their ratio per run."""
    return _run_metrics(spark, data_dir).select(
        "run_id", "correct", F.col("n_rows").alias("total"), "accuracy")


def predict_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and predicted class with names, confidence and correctness per row."""
    classes = _classes(spark, data_dir)
    pred = sc.predictions(_logits(spark, data_dir))
    pred = sc.attach_names(pred, classes, "label", "true_class")
    pred = sc.attach_names(pred, classes, "predicted_label", "predicted_class")
    return pred.select(
        "run_id", "image_path", F.col("label").alias("true_label"), "true_class",
        F.col("predicted_label").alias("predicted_class_idx"), "predicted_class", "confidence", "correct")


def class_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class name of every row's true label."""
    rows = _logits(spark, data_dir).select("run_id", "image_path", "label")
    return sc.attach_names(rows, _classes(spark, data_dir), "label", "class_name")


def sample_weight_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training weight (inverse_sqrt over stored samples) of every row's true class."""
    store = read_table(spark, data_dir, "image_embeddings")
    weights = smp.class_weights(smp.class_counts(smp.sample_keys(store)), "inverse_sqrt")
    rows = class_name_lookup(spark, data_dir)
    w = weights.select(F.col("category_name").alias("_name"), "weight")
    return rows.join(w, rows["class_name"] == w["_name"], "left").select(
        "run_id", "image_path", "label", "class_name", "weight")


def topk_classes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five likeliest classes per row with names and a true-class mark."""
    return sc.topk_classes(_logits(spark, data_dir), _classes(spark, data_dir), k).select(
        "run_id", "image_path", "rank", "class_idx", "class_name", "probability", "is_true")


def prediction_report(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Printable top-5 lines per row."""
    return sc.report_lines(sc.topk_classes(_logits(spark, data_dir), _classes(spark, data_dir), k))


def tail_accuracy(spark: SparkSession, data_dir: str, head_min: int = smp.HEAD_MIN,
                  tail_max: int = smp.TAIL_MAX) -> DataFrame:
    """Accuracy per run and class tier, flagging weak tail classes."""
    store = read_table(spark, data_dir, "image_embeddings")
    counts = smp.class_counts(smp.sample_keys(store))
    pred = sc.predictions(_logits(spark, data_dir))
    return sc.tier_accuracy(pred, _classes(spark, data_dir), counts, head_min, tail_max).select(
        "run_id", "tier", "rows", "correct", "accuracy", "low")


# ----------------------------------------------------- results stated in SQL
# DuckDB statements over the catalogue tables stating what the jobs return.

ARGMAX_CONFIDENCE_SQL = """
SELECT run_id, image_path, label,
       CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS predicted_label,
       1.0 / list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))) AS confidence,
       list_position(logits, list_max(logits)) - 1 = label AS correct
FROM model_logits WHERE logits IS NOT NULL
"""

ACCURACY_SQL = f"""
SELECT run_id, count(*) FILTER (WHERE correct) AS correct, count(*) AS total,
       CAST(count(*) FILTER (WHERE correct) AS DOUBLE) / count(*) AS accuracy
FROM ({ARGMAX_CONFIDENCE_SQL}) GROUP BY run_id
"""

CLASS_NAME_LOOKUP_SQL = """
SELECT m.run_id, m.image_path, m.label, d.category_name AS class_name
FROM model_logits m LEFT JOIN class_dictionary d ON m.label = d.label
"""

PREDICT_CATEGORIES_SQL = f"""
SELECT p.run_id, p.image_path, p.label AS true_label, t.category_name AS true_class,
       p.predicted_label AS predicted_class_idx, q.category_name AS predicted_class, p.confidence, p.correct
FROM ({ARGMAX_CONFIDENCE_SQL}) p
LEFT JOIN class_dictionary t ON p.label = t.label
LEFT JOIN class_dictionary q ON p.predicted_label = q.label
"""

CLASS_REPORT_SQL = f"""
WITH p AS ({ARGMAX_CONFIDENCE_SQL}),
s AS (SELECT run_id, label, count(*) AS support, count(*) FILTER (WHERE correct) AS correct FROM p GROUP BY ALL),
g AS (SELECT run_id, predicted_label AS label, count(*) AS predicted FROM p GROUP BY ALL),
m AS (SELECT run_id, label, predicted_label, row_number() OVER (
        PARTITION BY run_id, label ORDER BY count(*) DESC, predicted_label) AS rn
      FROM p WHERE NOT correct GROUP BY run_id, label, predicted_label)
SELECT run_id, label, d.category_name AS class_name, coalesce(support, 0) AS support, coalesce(predicted, 0) AS predicted,
       coalesce(correct, 0) AS correct, coalesce(correct, 0)::DOUBLE / predicted AS precision,
       correct::DOUBLE / support AS recall,
       2.0 * coalesce(correct, 0) / (coalesce(support, 0) + coalesce(predicted, 0)) AS f1, m.predicted_label AS mistaken_for
FROM s FULL JOIN g USING (run_id, label) LEFT JOIN m ON m.run_id = coalesce(s.run_id, g.run_id)
  AND m.label = coalesce(s.label, g.label) AND rn = 1 LEFT JOIN class_dictionary d ON d.label = coalesce(s.label, g.label)
"""

_ROW_TERMS_SQL = """
SELECT run_id, label, logits, list_max(logits) AS m,
       ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits))))) AS lse, len(logits) AS k
FROM model_logits WHERE logits IS NOT NULL
"""

_ROW_LOSSES_SQL = f"""
SELECT run_id, label,
       -list_sum(list_transform(range(k), lambda i:
            (0.1 / k + CASE WHEN i = label THEN 0.9 ELSE 0 END)
          * CASE WHEN i = label THEN 1.0 ELSE pow(exp(logits[i + 1] - m - lse), 2) END
          * (logits[i + 1] - m - lse))) AS asl,
       lse + m - logits[label + 1] AS nll
FROM ({_ROW_TERMS_SQL})
"""

_PER_LABEL_SQL = f"""
SELECT run_id, label, count(*) AS n, sum(asl) AS asl_sum, sum(nll) AS nll_sum,
       1.0 / sqrt(CAST(count(*) AS DOUBLE)) AS r
FROM ({_ROW_LOSSES_SQL}) GROUP BY run_id, label
"""

_WEIGHTED_SQL = f"""
SELECT *, r / sum(r) OVER (PARTITION BY run_id) * count(*) OVER (PARTITION BY run_id) AS w FROM ({_PER_LABEL_SQL})
"""

ASYMMETRIC_LOSS_SQL = f"""
SELECT run_id, sum(n) AS n_rows, sum(asl_sum) / sum(n) AS loss FROM ({_PER_LABEL_SQL}) GROUP BY run_id
"""

WEIGHTED_ASYMMETRIC_LOSS_SQL = f"""
SELECT run_id, sum(n) AS n_rows, sum(w * asl_sum) / sum(n) AS loss FROM ({_WEIGHTED_SQL}) GROUP BY run_id
"""

WEIGHTED_CROSS_ENTROPY_SQL = f"""
SELECT run_id, sum(n) AS n_rows, sum(w * nll_sum) / sum(w * n) AS loss FROM ({_WEIGHTED_SQL}) GROUP BY run_id
"""

VALIDATION_METRICS_SQL = f"""
SELECT p.run_id, p.n_rows, p.loss AS val_loss, a.accuracy AS val_accuracy
FROM ({WEIGHTED_ASYMMETRIC_LOSS_SQL}) p JOIN ({ACCURACY_SQL}) a ON p.run_id = a.run_id
"""

_STORE_COUNTS_SQL = """
SELECT split_part(image_path, '/', 1) AS category_name, count(DISTINCT image_path) AS n FROM image_embeddings
WHERE embedding IS NOT NULL AND len(embedding) = 768
  AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
GROUP BY 1
"""

TAIL_ACCURACY_SQL = f"""
WITH p AS ({ARGMAX_CONFIDENCE_SQL}),
t AS (SELECT p.run_id, p.correct,
             CASE WHEN coalesce(c.n, 0) >= 500 THEN 'head' WHEN coalesce(c.n, 0) <= 50 THEN 'tail' ELSE 'middle' END AS tier
      FROM p LEFT JOIN class_dictionary d ON p.label = d.label
      LEFT JOIN ({_STORE_COUNTS_SQL}) c ON d.category_name = c.category_name)
SELECT run_id, tier, count(*) AS rows, count(*) FILTER (WHERE correct) AS correct,
       CAST(count(*) FILTER (WHERE correct) AS DOUBLE) / count(*) AS accuracy,
       tier = 'tail' AND CAST(count(*) FILTER (WHERE correct) AS DOUBLE) / count(*) < 0.6 AS low
FROM t GROUP BY run_id, tier
"""

SAMPLE_WEIGHT_LOOKUP_SQL = f"""
WITH c AS ({_STORE_COUNTS_SQL}),
w AS (SELECT category_name, (1.0 / sqrt(CAST(n AS DOUBLE))) / sum(1.0 / sqrt(CAST(n AS DOUBLE))) OVER ()
             * count(*) OVER () AS weight FROM c)
SELECT m.run_id, m.image_path, m.label, d.category_name AS class_name, w.weight
FROM model_logits m LEFT JOIN class_dictionary d ON m.label = d.label
LEFT JOIN w ON d.category_name = w.category_name
"""
