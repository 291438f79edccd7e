"""Seeded, partition-independent randomness as column expressions.

Every draw is a hash of the seed and the row's own key, so a retried task or
a different partitioning gives exactly the same values (``rand()`` does not).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO53 = float(1 << 53)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform(seed: int, *keys) -> Column:
    """A double in [0, 1) drawn from the seed and the key columns."""
    h = F.xxhash64(F.lit(int(seed)), *[_c(k) for k in keys])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_TWO53)


def bernoulli(seed: int, p: float, *keys) -> Column:
    return uniform(seed, *keys) < F.lit(float(p))


def uniform_between(seed: int, lo: float, hi: float, *keys) -> Column:
    return F.lit(float(lo)) + uniform(seed, *keys) * F.lit(float(hi - lo))


def pick_index(seed: int, n, *keys) -> Column:
    """An integer in [0, n) drawn uniformly; ``n`` may be a column."""
    n = F.lit(n) if isinstance(n, int) else _c(n)
    return F.floor(uniform(seed, *keys) * n).cast("long")
