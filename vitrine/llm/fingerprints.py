"""Document fingerprints: quartile bucket digests.

Hashed byte triplets of a text are counted in buckets. The digest holds, per
bucket, in which quarter of all buckets its count lies (two bits), and the
text's length on a logarithmic scale. Small edits move few buckets across a
quartile, so digests of similar texts differ little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 256
#: Bytes counted at a time.
PIECE = 1 << 16
#: Cost of two buckets that are 0 to 3 quartiles apart: opposite ends count double.
STEPS = np.array([0, 1, 2, 6], np.int64)
#: Cost of a length one step apart, and the most that lengths add.
LENGTH_STEP, LENGTH_MOST = 4, 64
#: A length step is this factor.
LENGTH_BASE = 1.25
WORST = BUCKETS * int(STEPS[-1]) + LENGTH_MOST
#: Difference at which likeness is 0: what unrelated texts of one language reach.
UNLIKE = 1.15 * BUCKETS


def triplet_counts(data: bytes) -> np.ndarray:
    """Counts of hashed byte triplets: of neighbours, and of two neighbours with the byte after next."""
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, max(0, len(data) - 2), PIECE):
        part = np.frombuffer(data, np.uint8, min(PIECE + 3, len(data) - start), start).astype(np.uint32)
        pair = part[:-2] * np.uint32(0x9E3779B1) + part[1:-1] * np.uint32(0x85EBCA77)
        near = (pair + part[2:] * np.uint32(0xC2B2AE3D))[:PIECE]
        far = (pair[:-1] + part[3:] * np.uint32(0x27D4EB2F) + np.uint32(0x165667B1))[:PIECE]
        for triplet in (near, far):
            triplet ^= triplet >> np.uint32(15)
            triplet *= np.uint32(0x2C1B3C6D)
            counts += np.bincount(triplet >> np.uint32(24), minlength=BUCKETS)
    return counts


def digest(text: str | None) -> str:
    """Two hex digits of length, then two bits per bucket in hex. A null text is an empty one."""
    data = (text or "").encode("utf-8", "replace")
    counts = triplet_counts(data)
    bounds = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, None] > bounds).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = codes @ np.array([64, 16, 4, 1], np.uint8)
    length = min(255, round(np.log(len(data) + 1) / np.log(LENGTH_BASE)))
    return f"{length:02x}{packed.astype(np.uint8).tobytes().hex()}"


def _codes(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), -1)
    return raw[:, 0].astype(np.int64), raw[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3


def likeness(left: pd.Series, right: pd.Series) -> np.ndarray:
    """1 for equal digests, down to 0 for those as different as unrelated texts; null if either is."""
    out = np.full(len(left), np.nan)
    both = (left.notna() & right.notna()).to_numpy()
    if both.any():
        (m, a), (n, b) = _codes(left[both]), _codes(right[both])
        apart = STEPS[np.abs(a.astype(np.int8) - b.astype(np.int8))].sum(axis=(1, 2))
        apart = apart + np.minimum(LENGTH_MOST, LENGTH_STEP * np.abs(m - n))
        out[both] = np.maximum(0, 1 - apart / UNLIKE)
    return out


def fingerprint(text: Column) -> Column:
    """The digest of a text column."""

    @F.pandas_udf("string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([digest(text) for text in texts], dtype=object)

    return digests(text)


def fingerprint_likeness(left: Column, right: Column) -> Column:
    """The likeness of two digest columns, from 0 to 1."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(likeness(a, b))

    return compare(left, right)
