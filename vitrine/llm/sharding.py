"""Uniform shuffle of documents into shards of exact sizes.

How many rows each input partition sends to each shard is drawn first, from
the hypergeometric law that a full shuffle would follow. A partition deals its
rows to the shards by a random permutation, the rows travel once, and a second
permutation orders each shard. No sort of the whole table is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import free_name, stored
from vitrine.llm.words import mixed

#: Most cells of the matrix; beyond it, neighbouring partitions deal together.
CELLS = 16_000_000
#: Rows of a shard that travel together.
RUN = 200_000
_POSITION = (1 << 33) - 1


def _drawn(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """A hypergeometric draw. Past the library's range of 10^9, its normal limit inside the exact bounds."""
    if good < 10**9 and bad < 10**9:
        return int(rng.hypergeometric(good, bad, sample))
    whole = good + bad
    share = good / whole
    spread = (sample * share * (1 - share) * (whole - sample) / max(1, whole - 1)) ** 0.5
    return int(min(good, sample, max(0, sample - bad, round(rng.normal(sample * share, spread)))))


def dealing_matrix(partitions: list[int], shards: int, seed: int = 0) -> np.ndarray:
    """Rows per partition and shard: row sums are ``partitions``, column sums differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(partitions)
    left = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = np.zeros((len(partitions), shards), np.int64)
    for p, rows in enumerate(partitions):
        rest = sum(left)
        for k in range(shards):
            rest -= left[k]
            matrix[p, k] = taken = _drawn(rng, left[k], rest, rows) if rows else 0
            rows -= taken
            left[k] -= taken
    return matrix


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a keyed random permutation of ``0 .. size - 1`` puts each index.

    A Feistel network permutes the next power of four; an index that leaves the
    range goes through it again until it returns.
    """
    bits = np.uint64(1)
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask = (bits << half) - bits
    out, going = index.astype(np.uint64), np.ones(len(index), bool)
    while going.any():
        left, right = out[going] >> half[going], out[going] & mask[going]
        for turn in range(6):
            left, right = right, left ^ (mixed(right + key[going] + np.uint64(turn * 0x51ED27)) & mask[going])
        out[going] = (left << half[going]) | right
        going = out >= size.astype(np.uint64)
    return out.astype(np.int64)


def shard_documents(docs: DataFrame, shards: int, seed: int = 0, shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """``docs`` with a shard (from 0) and a slot in it (gapless from 0), both at random.

    Shard sizes differ by one row at most, whatever the rows hold: nulls, copies
    and long texts are rows like others. Columns of ``docs`` named like the two
    new ones are replaced. Fewer rows than shards leave shards empty. Rows
    leave in order of shard and slot, a run of slots to a partition.
    """
    docs = docs.drop(shard_col, slot_col)
    part, row = free_name(docs, "part"), free_name(docs, "row")
    kept = stored(
        docs.withColumn(part, F.spark_partition_id()).withColumn(row, F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION))), "dealt")
    counts = {r[0]: r[1] for r in kept.groupBy(part).count().collect()}  # a number per input partition
    together = max(1, -(-(max(counts, default=0) + 1) * shards // CELLS))
    groups = (max(counts, default=0) // together) + 1
    sizes, ahead = [0] * groups, {}
    for p in sorted(counts):
        ahead[p] = sizes[p // together]
        sizes[p // together] += counts[p]
    matrix = dealing_matrix(sizes, shards, seed)
    shared = docs.sparkSession.sparkContext.broadcast((together, ahead, matrix, np.cumsum(matrix, axis=0) - matrix, matrix.sum(axis=0)))

    @F.pandas_udf("shard int, slot long")
    def deal(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        together, ahead, matrix, start, totals = shared.value
        at, to, nth = None, None, None
        for parts, rows in batches:
            parts, rows = parts.to_numpy(), rows.to_numpy()
            shard, slot = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
            for p in np.unique(parts):
                group = p // together
                if group != at:
                    at = group
                    to = np.random.default_rng([seed, int(group)]).permutation(np.repeat(np.arange(matrix.shape[1]), matrix[group]))
                    order = np.argsort(to, kind="stable")
                    nth = np.empty(len(to), np.int64)
                    nth[order] = np.arange(len(to)) - np.repeat(np.cumsum(matrix[group]) - matrix[group], matrix[group])
                here = parts == p
                index = rows[here] + ahead[p]
                shard[here] = to[index]
                slot[here] = start[group][to[index]] + nth[index]
            key = mixed(shard.astype(np.uint64) + np.uint64(seed * 1_000_003 + 1))
            yield pd.DataFrame({"shard": shard, "slot": permuted(slot, totals[shard], key)})

    dealt = free_name(docs, "deal")
    return (
        kept.withColumn(dealt, deal(part, row))
        .select(*docs.columns, F.col(f"{dealt}.shard").alias(shard_col), F.col(f"{dealt}.slot").alias(slot_col))
        .repartition(shard_col, F.floor(F.col(slot_col) / RUN)).sortWithinPartitions(shard_col, slot_col))


def shard_sizes(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Where each document goes: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 16 for the record around it.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_documents(narrow, shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
