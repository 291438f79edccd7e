"""Catalogue jobs over the vector store: classes, weights, splits, positions, store upkeep.

Each job takes a SparkSession and the folder holding the catalogue tables and
returns a DataFrame; parameters have the defaults the training pipeline uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import embeddings as emb
from vitrine.operators import samples as smp
from vitrine.operators import split as spl
from vitrine.session import fresh_folder
from vitrine.sources.tables import TableStore, read_table


def store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_embeddings")


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample keys (latest valid row per path) with their class label; no vectors."""
    return smp.labelled_samples(smp.sample_keys(store(spark, data_dir)))


def split_samples(spark: SparkSession, data_dir: str, seed: int = spl.DEFAULT_SEED) -> DataFrame:
    return spl.stratified_split(labelled(spark, data_dir), seed=seed)


def class_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of every store row, labelled 0..K-1 in code-point order, with row counts."""
    return smp.class_index(store(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples per class."""
    return smp.class_counts(smp.sample_keys(store(spark, data_dir)))


def class_weights(spark: SparkSession, data_dir: str, method: str = "inverse_sqrt") -> DataFrame:
    counts = class_counts(spark, data_dir)
    return smp.class_weights(counts, method).select("label", "category_name", "n", "weight")


def class_weights_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights proportional to 1/n, summing to K."""
    return class_weights(spark, data_dir, "inverse")


def class_weights_inverse_sqrt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights proportional to 1/sqrt(n), summing to K (the training default)."""
    return class_weights(spark, data_dir, "inverse_sqrt")


def class_weights_effective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective-number weights (1 - beta) / (1 - beta^n), beta 0.9999, summing to K."""
    return class_weights(spark, data_dir, "effective")


def class_weight_summary(spark: SparkSession, data_dir: str, method: str = "inverse_sqrt") -> DataFrame:
    """Smallest, largest, mean and sample standard deviation of one method's weights."""
    smp.raw_weight(F.lit(1), method)
    return smp.weight_summary(class_weights(spark, data_dir, method), method)


def class_weight_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Name, count and default weight of the first classes by label."""
    return class_weights(spark, data_dir, "inverse_sqrt").orderBy("label").limit(n)


def imbalance_profile(spark: SparkSession, data_dir: str, head_min: int = smp.HEAD_MIN,
                      tail_max: int = smp.TAIL_MAX) -> DataFrame:
    """Classes and samples per head/middle/tail tier and the largest-to-smallest ratio."""
    return smp.imbalance_profile(class_counts(spark, data_dir), head_min, tail_max)


def tail_oversample(spark: SparkSession, data_dir: str, factor: int = 3) -> DataFrame:
    """Tail-class samples repeated ``factor`` times."""
    sample_df = smp.sample_keys(store(spark, data_dir))
    counts = smp.class_counts(sample_df)
    return smp.tail_oversample(smp.labelled_samples(sample_df, counts), counts, factor)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = spl.DEFAULT_SEED) -> DataFrame:
    """Train/val/test per class, 70/15/15 with the remainder to test."""
    return split_samples(spark, data_dir, seed).select("image_path", "label", "split")


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class sizes of the split and whether they follow the rule."""
    return spl.split_audit(split_samples(spark, data_dir), labelled(spark, data_dir))


def split_select(spark: SparkSession, data_dir: str, view: str = "train") -> DataFrame:
    """The samples of one split view, with their latest valid id and vector."""
    if view not in spl.VIEWS:
        raise ValueError(f"unknown split view {view!r}; expected one of {spl.VIEWS}")
    chosen = spl.split_select(split_samples(spark, data_dir), view)
    return smp.with_vectors(chosen, store(spark, data_dir)).select("image_path", "id", "label", "embedding")


def epoch_batches(spark: SparkSession, data_dir: str, batch_size: int = 32, epochs: int = 5,
                  seed: int = spl.DEFAULT_SEED) -> DataFrame:
    """Batch numbers per sample, split and epoch."""
    return spl.epoch_batches(split_samples(spark, data_dir), batch_size, epochs, seed)


def sample_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense sample positions by image_path."""
    return spl.sample_index(labelled(spark, data_dir)).select("position", "id", "image_path", "label")


def random_test_sample(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 7) -> DataFrame:
    """Ten test samples drawn uniformly with replacement."""
    test = split_samples(spark, data_dir).where(F.col("split") == "test")
    test = spl.dense_positions(test, ["image_path"])
    draws = spl.draw_uniform(spark, test, n, seed, "test split")
    return draws.select(F.col("draw_no").cast("int"), "image_path", "label")


def balanced_resample(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = spl.DEFAULT_SEED) -> DataFrame:
    """Class-balanced draws with replacement from the training split."""
    train = split_samples(spark, data_dir).where(F.col("split") == "train").select("image_path", "label")
    return spl.balanced_resample(spark, train, n, seed)


def embedding_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current (latest valid) vector per image path."""
    return smp.latest_per_path(store(spark, data_dir)).select("id", "image_path", "embedding", "created_at")


def embedding_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows unfit for search or training, with the reason (also written to a quarantine table)."""
    tables = TableStore(spark, root=f"{fresh_folder(spark, 'store-check')}/tables")
    return tables.save(emb.validate_vectors(store(spark, data_dir)), "embedding_quarantine")


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Norm and unit-length version of every stored vector."""
    return emb.normalize_vectors(store(spark, data_dir))


def reembed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between the earliest and latest vector of each path stored more than once."""
    return emb.reembed_drift(store(spark, data_dir))


def random_image(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One stored row picked uniformly for a seed; fails on an empty store."""
    return emb.random_row(store(spark, data_dir), seed).select("id", "image_path", "embedding", "created_at")


# ----------------------------------------------------- results stated in SQL
# DuckDB statements over the catalogue tables (registered as views under
# their names) that state what the jobs above return; the tests compare them.

VALID_VECTOR_SQL = (
    "embedding IS NOT NULL AND len(embedding) = 768 "
    "AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))"
)

SAMPLES_SQL = f"""
SELECT image_path, split_part(image_path, '/', 1) AS category_name
FROM image_embeddings WHERE {VALID_VECTOR_SQL} GROUP BY image_path
"""

CLASS_COUNTS_SQL = f"""
WITH s AS ({SAMPLES_SQL}),
c AS (SELECT category_name, count(*) AS n FROM s GROUP BY category_name)
SELECT CAST(row_number() OVER (ORDER BY category_name) - 1 AS INTEGER) AS label, category_name, n FROM c
"""

CLASS_INDEX_SQL = """
WITH c AS (SELECT split_part(image_path, '/', 1) AS category_name, count(*) AS n FROM image_embeddings GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY category_name) - 1 AS INTEGER) AS label, category_name, n FROM c
"""


def _weights_sql(raw: str) -> str:
    return f"""
WITH c AS ({CLASS_COUNTS_SQL}), r AS (SELECT *, {raw} AS r FROM c)
SELECT label, category_name, n, r / sum(r) OVER () * count(*) OVER () AS weight FROM r
"""


CLASS_WEIGHTS_INVERSE_SQL = _weights_sql("1.0 / CAST(n AS DOUBLE)")
CLASS_WEIGHTS_INVERSE_SQRT_SQL = _weights_sql("1.0 / sqrt(CAST(n AS DOUBLE))")
CLASS_WEIGHTS_EFFECTIVE_SQL = _weights_sql("(1.0 - 0.9999) / (1.0 - pow(0.9999, CAST(n AS DOUBLE)))")

CLASS_WEIGHT_SUMMARY_SQL = f"""
WITH w AS ({CLASS_WEIGHTS_INVERSE_SQRT_SQL})
SELECT 'inverse_sqrt' AS method, count(*) AS k, min(weight) AS min_weight, max(weight) AS max_weight,
       avg(weight) AS mean_weight, stddev_samp(weight) AS std_weight FROM w
"""

CLASS_WEIGHT_PREVIEW_SQL = f"""
SELECT * FROM ({CLASS_WEIGHTS_INVERSE_SQRT_SQL}) WHERE label < 5
"""

IMBALANCE_PROFILE_SQL = f"""
WITH c AS ({CLASS_COUNTS_SQL}),
t AS (SELECT *, CASE WHEN n >= 500 THEN 'head' WHEN n <= 50 THEN 'tail' ELSE 'middle' END AS tier,
             CAST(max(n) OVER () AS DOUBLE) / CAST(min(n) OVER () AS DOUBLE) AS ratio FROM c)
SELECT tier, count(*) AS n_classes, sum(n) AS n_samples, min(n) AS min_n, max(n) AS max_n,
       any_value(ratio) AS imbalance_ratio FROM t GROUP BY tier
"""

EMBEDDING_LATEST_SQL = f"""
SELECT id, image_path, embedding, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY image_path ORDER BY created_at DESC, id DESC) AS rn
  FROM image_embeddings WHERE {VALID_VECTOR_SQL}) WHERE rn = 1
"""

EMBEDDING_VALIDATION_SQL = """
WITH v AS (
  SELECT id, image_path, embedding,
         list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x))) AS finite,
         sqrt(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm
  FROM image_embeddings)
SELECT * FROM (
  SELECT id, image_path,
         CASE WHEN embedding IS NULL THEN 'null_vector'
              WHEN len(embedding) <> 768 THEN 'wrong_length'
              WHEN NOT finite THEN 'not_finite'
              WHEN list_bool_and(list_transform(embedding, lambda x: x = 0)) THEN 'zero_vector'
              WHEN abs(norm - 1.0) > 1e-3 THEN 'not_unit' END AS reason,
         CAST(len(embedding) AS INTEGER) AS n_values,
         CASE WHEN embedding IS NOT NULL AND finite THEN norm END AS norm
  FROM v) WHERE reason IS NOT NULL
"""

REEMBED_DRIFT_SQL = f"""
WITH v AS (SELECT * FROM image_embeddings WHERE {VALID_VECTOR_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY image_path ORDER BY created_at, id) AS a,
               row_number() OVER (PARTITION BY image_path ORDER BY created_at DESC, id DESC) AS b,
               count(*) OVER (PARTITION BY image_path) AS n_rows FROM v)
SELECT f.image_path, f.id AS first_id, l.id AS last_id, f.n_rows,
       list_distance(CAST(f.embedding AS DOUBLE[]), CAST(l.embedding AS DOUBLE[])) AS distance
FROM r f JOIN r l ON f.image_path = l.image_path AND f.a = 1 AND l.b = 1 WHERE f.n_rows >= 2
"""

SAMPLE_INDEX_SQL = f"""
WITH s AS (SELECT image_path, arg_max(id, (created_at, id)) AS id FROM image_embeddings
           WHERE {VALID_VECTOR_SQL} GROUP BY image_path),
c AS (SELECT DISTINCT split_part(image_path, '/', 1) AS category_name FROM s),
l AS (SELECT category_name, CAST(row_number() OVER (ORDER BY category_name) - 1 AS INTEGER) AS label FROM c)
SELECT row_number() OVER (ORDER BY s.image_path) - 1 AS position, s.id, s.image_path, l.label
FROM s JOIN l ON split_part(s.image_path, '/', 1) = l.category_name
"""
