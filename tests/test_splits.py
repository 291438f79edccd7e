"""Stratified splits, positions and draws: exact sizes and partition independence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from vitrine.operators.positions import dense_positions
from vitrine.operators.samples import split_sizes

SIZES = [1, 2, 3, 6, 7, 10, 20, 50, 90, 500]
EXPECTED = {1: (0, 0, 1), 2: (1, 0, 1), 3: (2, 0, 1), 6: (4, 0, 2), 7: (4, 1, 2), 10: (7, 1, 2),
            20: (14, 3, 3), 50: (35, 7, 8), 90: (62, 13, 15), 500: (350, 75, 75)}


def _classes(spark):
    rows = [(f"c{n}/{i:05d}.jpg", label) for label, n in enumerate(SIZES) for i in range(n)]
    return spark.createDataFrame(rows, "image_path string, label int")


def test_split_sizes_helper():
    for n, sizes in EXPECTED.items():
        assert split_sizes(n) == sizes


def test_dense_positions_are_dense_under_any_partitioning(spark):
    df = spark.range(1000).select(F.format_string("k%04d", (F.col("id") * 7919) % 1000).alias("key"),
                                  (F.col("id") % 3).alias("g"))
    for parts in (1, 5, 16):
        out = dense_positions(df.repartition(parts), ["g", "key"], ["g"], partitions=parts).collect()
        by_group = {}
        for r in out:
            by_group.setdefault(r.g, []).append((r.key, r.position))
        for rows in by_group.values():
            rows.sort()
            assert [p for _, p in rows] == list(range(len(rows)))
