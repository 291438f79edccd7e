"""Vector-store checks and maintenance: validation, norms, re-embedding drift, random picks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.rand import uniform
from vitrine.functions.vectors import DEFAULT_DIM, finite_values, l2_distance, l2_norm, unit_vector, valid_vector


def validate_vectors(store: DataFrame, dim: int = DEFAULT_DIM, unit_tolerance: float = 1e-3) -> DataFrame:
    """Rows unfit for search or training, with the first failing reason.

    Order of checks: null_vector, wrong_length, not_finite, zero_vector, not_unit.
    """
    e = F.col("embedding")
    n_values = F.size(e)
    finite = F.coalesce(finite_values(e), F.lit(False))
    norm = l2_norm(e)
    reason = (
        F.when(e.isNull(), "null_vector")
        .when(n_values != dim, "wrong_length")
        .when(~finite, "not_finite")
        .when(F.forall(e, lambda x: x == 0), "zero_vector")
        .when(F.abs(norm - F.lit(1.0)) > unit_tolerance, "not_unit")
    )
    return (
        store.select(
            "id", "image_path", reason.alias("reason"),
            F.when(e.isNotNull(), n_values).cast("int").alias("n_values"),
            F.when(e.isNotNull() & finite, norm).alias("norm"),
        )
        .where(F.col("reason").isNotNull())
    )


def normalize_vectors(store: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """``norm`` and ``unit`` (v / max(norm, 1e-12)) for every row, any length."""
    norm = l2_norm(vector_col)
    return store.select("id", norm.alias("norm"), unit_vector(vector_col, norm).alias("unit"))


def reembed_drift(store: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Distance between the earliest and latest valid vector of each path stored twice or more."""
    valid = store.where(valid_vector("embedding", dim))
    per_path = valid.groupBy("image_path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by(F.struct("id", "embedding"), F.struct("created_at", "id")).alias("_first"),
        F.max_by(F.struct("id", "embedding"), F.struct("created_at", "id")).alias("_last"),
    ).where(F.col("n_rows") >= 2)
    return per_path.select(
        "image_path",
        F.col("_first.id").alias("first_id"),
        F.col("_last.id").alias("last_id"),
        "n_rows",
        l2_distance("_first.embedding", "_last.embedding").alias("distance"),
    )


def random_row(store: DataFrame, seed: int, key: str = "id") -> DataFrame:
    """One row chosen uniformly by a seeded hash of its key; partition-independent.

    Computed as a top-1 over the hash (``TakeOrderedAndProject``), so each task
    keeps a single candidate. Raises on an empty store.
    """
    if store.isEmpty():
        raise ValueError("the vector store is empty")
    return store.orderBy(uniform(seed, key), F.col(key)).limit(1)
