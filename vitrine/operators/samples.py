"""Samples, classes and class weights of the stored catalogue.

A *sample* is one image path with a valid vector; when a path was embedded
more than once, its latest valid row (latest ``created_at``, then larger id)
stands. A sample's class is the first folder of its path, and labels number
the classes 0..K-1 in code-point order of the names.

Every per-class table here has K rows, so the whole-table windows over it
never see more than K rows; the joins back to samples are left to adaptive
execution, which broadcasts the K-row side once its real size is known.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.paths import first_folder
from vitrine.functions.vectors import DEFAULT_DIM, valid_vector

# Beta of the effective-number class weighting.
EFFECTIVE_BETA = 0.9999
WEIGHT_METHODS = ("inverse", "inverse_sqrt", "effective")
HEAD_MIN = 500
TAIL_MAX = 50


def valid_rows(store: DataFrame, vector_col: str = "embedding", dim: int = DEFAULT_DIM) -> DataFrame:
    return store.where(valid_vector(vector_col, dim))


def latest_per_path(store: DataFrame, vector_col: str = "embedding", dim: int = DEFAULT_DIM) -> DataFrame:
    """One row per image_path: its valid row with the latest created_at, ties to the larger id.

    A hash aggregate with ``max_by``: partial aggregation keeps one row per
    path per task, so repeated paths never gather in one place.
    """
    cols = [c for c in store.columns]
    picked = (
        valid_rows(store, vector_col, dim)
        .groupBy("image_path")
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols if c != "image_path"]),
                      F.struct("created_at", "id")).alias("_row"))
    )
    return picked.select("image_path", "_row.*").select(*cols)


def sample_keys(store: DataFrame, vector_col: str = "embedding", dim: int = DEFAULT_DIM) -> DataFrame:
    """Samples without their vectors: ``image_path, id, category_name``.

    The latest valid id per path is chosen on keys alone, so no vector is
    shuffled; jobs that need the vectors join them back by ``id``.
    """
    keys = (
        valid_rows(store, vector_col, dim)
        .groupBy("image_path")
        .agg(F.max_by(F.col("id"), F.struct("created_at", "id")).alias("id"))
    )
    return with_category(keys)


def with_vectors(keys: DataFrame, store: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Attach each sample's vector from the store by ``id``."""
    return keys.join(store.select("id", vector_col), "id", "inner")


def with_category(df: DataFrame, path_col: str = "image_path", out: str = "category_name") -> DataFrame:
    return df.withColumn(out, first_folder(path_col))


def samples(store: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Samples of the catalogue: ``id, image_path, embedding, created_at, category_name``."""
    return with_category(latest_per_path(store, dim=dim))


def number_classes(per_class: DataFrame, name_col: str = "category_name") -> DataFrame:
    """Add ``label``: 0..K-1 in code-point order of ``name_col`` (K-row input)."""
    w = Window.orderBy(F.col(name_col))
    return per_class.withColumn("label", (F.row_number().over(w) - 1).cast("int"))


def class_index(store: DataFrame) -> DataFrame:
    """Every category in the store with its label and row count (repeated paths counted)."""
    per_class = with_category(store).groupBy("category_name").agg(F.count(F.lit(1)).alias("n"))
    return number_classes(per_class).select("label", "category_name", "n")


def class_counts(sample_df: DataFrame) -> DataFrame:
    """``label, category_name, n`` over samples (one per path)."""
    per_class = sample_df.groupBy("category_name").agg(F.count(F.lit(1)).alias("n"))
    return number_classes(per_class).select("label", "category_name", "n")


def labelled_samples(sample_df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Samples with their ``label`` from the K-row class table."""
    counts = class_counts(sample_df) if counts is None else counts
    return sample_df.join(counts.select("category_name", "label"), "category_name", "inner")


def raw_weight(n, method: str):
    n = n.cast("double")
    if method == "inverse":
        return F.lit(1.0) / n
    if method == "inverse_sqrt":
        return F.lit(1.0) / F.sqrt(n)
    if method == "effective":
        return F.lit(1.0 - EFFECTIVE_BETA) / (F.lit(1.0) - F.pow(F.lit(EFFECTIVE_BETA), n))
    raise ValueError(f"unknown class weight method {method!r}; expected one of {WEIGHT_METHODS}")


def class_weights(counts: DataFrame, method: str = "inverse_sqrt") -> DataFrame:
    """Per-class weight ``r / sum(r) * K`` so weights sum to K and fall as counts rise."""
    r = raw_weight(F.col("n"), method)
    everything = Window.partitionBy()
    return (
        counts.withColumn("_r", r)
        .withColumn("weight", F.col("_r") / F.sum("_r").over(everything) * F.count(F.lit(1)).over(everything))
        .drop("_r")
    )


def weight_summary(weights: DataFrame, method: str) -> DataFrame:
    return weights.agg(
        F.lit(method).alias("method"),
        F.count(F.lit(1)).alias("k"),
        F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"),
        F.avg("weight").alias("mean_weight"),
        F.stddev_samp("weight").alias("std_weight"),
    )


def tier_of(n, head_min: int = HEAD_MIN, tail_max: int = TAIL_MAX):
    n = F.coalesce(n, F.lit(0))
    return F.when(n >= head_min, "head").when(n <= tail_max, "tail").otherwise("middle")


def imbalance_profile(counts: DataFrame, head_min: int = HEAD_MIN, tail_max: int = TAIL_MAX) -> DataFrame:
    everything = Window.partitionBy()
    tiers = counts.withColumn("tier", tier_of(F.col("n"), head_min, tail_max))
    ratio = (F.max("n").over(everything).cast("double") / F.min("n").over(everything).cast("double"))
    tiers = tiers.withColumn("_ratio", ratio)
    return tiers.groupBy("tier").agg(
        F.count(F.lit(1)).alias("n_classes"),
        F.sum("n").alias("n_samples"),
        F.min("n").alias("min_n"),
        F.max("n").alias("max_n"),
        F.first("_ratio").alias("imbalance_ratio"),
    )


def tail_oversample(labelled: DataFrame, counts: DataFrame, factor: int = 3,
                    head_min: int = HEAD_MIN, tail_max: int = TAIL_MAX) -> DataFrame:
    """Tail-class samples repeated ``factor`` times (copies 1..factor), others once."""
    if not 2 <= factor <= 5:
        raise ValueError("factor must be between 2 and 5")
    tiers = counts.select("label", tier_of(F.col("n"), head_min, tail_max).alias("tier"))
    return (
        labelled.join(tiers, "label", "inner")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.when(F.col("tier") == "tail", F.lit(factor)).otherwise(F.lit(1)))))
        .select("image_path", "label", "tier", F.col("copy").cast("int"))
    )


def split_sizes(n: int, train_ratio: float = 0.7, val_ratio: float = 0.15) -> tuple[int, int, int]:
    """Train, val and test sizes for a class of ``n`` samples, in double arithmetic."""
    n_train = int(math.floor(n * float(train_ratio)))
    n_val = int(math.floor(n * float(val_ratio)))
    return n_train, n_val, n - n_train - n_val
