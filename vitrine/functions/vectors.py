"""Vector column expressions: validity, norms, unit vectors and distances.

All arithmetic is done in double even when vectors are stored as float, and
everything stays a built-in Spark expression (no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vector length produced by the default image encoder.
DEFAULT_DIM = 768


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_values(c) -> Column:
    """True when every element is a non-null, finite number."""
    inf = F.lit(float("inf"))
    return F.forall(_c(c), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < inf))


def valid_vector(c, dim: int = DEFAULT_DIM) -> Column:
    """A vector fit for search and training: present, ``dim`` long, all finite."""
    c = _c(c)
    return F.coalesce(c.isNotNull() & (F.size(c) == dim) & finite_values(c), F.lit(False))


def sum_squares(c) -> Column:
    return F.aggregate(_c(c), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def l2_norm(c) -> Column:
    """Euclidean norm in double; NaN when an element is NaN, null for a null vector."""
    return F.sqrt(sum_squares(c))


def with_scalar(arr, scalar, fn) -> Column:
    """``[fn(x, scalar) for x in arr]`` with ``scalar`` evaluated once per row.

    A scalar expression written inside a lambda is re-evaluated for every
    element; pairing each element with a repeated copy evaluates it once.
    """
    arr = _c(arr)
    return F.zip_with(arr, F.array_repeat(scalar, F.size(arr)), fn)


def unit_vector(c, norm: Column | None = None, floor: float = 1e-12) -> Column:
    """``v / max(|v|, floor)``: a zero vector stays zero."""
    c = _c(c)
    n = l2_norm(c) if norm is None else norm
    return with_scalar(c, F.greatest(n, F.lit(floor)), lambda x, d: x.cast("double") / d)


def squared_distance(a, b) -> Column:
    diffs = F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") - y.cast("double"))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d * d)


def l2_distance(a, b) -> Column:
    """Euclidean distance (not squared), computed in double."""
    return F.sqrt(squared_distance(a, b))


def dot(a, b) -> Column:
    prods = F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0), lambda acc, p: acc + p)


def similarity_band(distance) -> Column:
    """Readable similarity of an L2 distance between unit vectors.

    Very high below 0.5, High below 1.0, Medium up to 1.4 inclusive, Low above.
    """
    d = _c(distance)
    return (
        F.when(d < 0.5, "Very high")
        .when(d < 1.0, "High")
        .when(d <= 1.4, "Medium")
        .otherwise("Low")
    )
