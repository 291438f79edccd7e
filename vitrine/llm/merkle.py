"""A Merkle manifest of a table: one root digest, and a proof for every row.

The rows of each group form a binary hash tree in order of their ids, and the
groups' roots form one more tree. Builders take aligned runs of leaves and
write all nodes over them in the order in which they are complete, so a log is
only ever appended to. How many nodes stand before one follows from the sizes
of the complete subtrees before it; a proof reads its siblings from these
places and needs no index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.positions import dense_positions
from vitrine.session import fresh_folder, ship_package
from vitrine.sources import files

#: Levels that one builder writes, over at most 4,096 leaves.
LEVELS = 12
_DIGEST = 64
_SEGMENT = ("tree string, rank long, segments long, leaves long, levels int, nodes string, "
            "digest string, names array<string>")
_PATH = "sides string, siblings string, subroot string, root string"


def row_digest(*columns: str) -> Column:
    """SHA-256 of the columns: ``-`` for a null, else the value's UTF-8 length, ``:`` and the value."""
    text = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]).cast("binary"), 256)


def joined(*digests: str) -> str:
    """The digest of a node over the digests of its children."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def place(level: int, index: int, leaves: int) -> int:
    """Where the node ``index`` of ``level`` stands in the log of a tree of ``leaves``.

    The leaf that completes a node comes after one node for each leaf before it
    and one for each pair, pair of pairs and so on among them; the node itself
    follows that leaf, a level at a time.
    """
    last = min(index + 1 << level, leaves) - 1
    return 2 * last - last.bit_count() + level


def append_nodes(leaves: list[str], levels: int) -> list[str]:
    """The log of a tree: each leaf, followed by the nodes that it completes."""
    log = []
    for k, leaf in enumerate(leaves):
        log.append(leaf)
        for level in range(levels):
            if k + 1 < len(leaves) and k + 1 & (2 << level) - 1:
                break
            child = k >> level
            left = [log[place(level, child - 1, len(leaves))]] if child & 1 else []
            log.append(joined(*left, log[-1]))
    return log


def path_of(leaf: int, leaves: int, levels: int) -> tuple[str, list[int]]:
    """``(sides, places)`` of a leaf's siblings, from below: ``l``, ``r``, or ``-`` for a level without one."""
    sides, places = "", []
    for level in range(levels):
        sibling = leaf >> level ^ 1
        if sibling << level < leaves:
            sides += "l" if leaf >> level & 1 else "r"
            places.append(place(level, sibling, leaves))
        else:
            sides += "-"
    return sides, places


def _builder(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function: rows in order of tree and rank to one row per tree and run of ``2 ** most`` leaves."""
    schema = pa.schema([
        ("tree", pa.string()), ("rank", pa.int64()), ("segments", pa.int64()), ("leaves", pa.int64()), ("levels", pa.int32()),
        ("nodes", pa.string()), ("digest", pa.string()), ("names", pa.list_(pa.string()))])

    def closed(at: tuple[str, int], size: int, leaves: list[str], names: list[str | None]) -> dict:
        levels = min(most, (size - 1).bit_length())
        log = append_nodes(leaves, levels)
        return {"tree": at[0], "rank": at[1], "segments": -(-size >> most), "leaves": len(leaves), "levels": levels,
                "nodes": "".join(log), "digest": log[-1], "names": names if names[0] is not None else None}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, total, leaves, names = None, 0, [], []
        for batch in batches:
            done = []
            for tree, rank, size, digest, name in zip(*(batch[c].to_pylist() for c in ("tree", "rank", "size", "digest", "name")), strict=True):
                if (tree, rank >> most) != at:
                    if leaves:
                        done.append(closed(at, total, leaves, names))
                    at, total, leaves, names = (tree, rank >> most), size, [], []
                leaves.append(digest)
                names.append(name)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if leaves:
            yield pa.RecordBatch.from_pylist([closed(at, total, leaves, names)], schema)

    return build


@dataclass
class Log:
    """The written nodes: ``groups`` are the tables over each group's rows, ``top`` those over the groups' roots.

    In both, each table's roots are the leaves of the next.
    """

    groups: list[DataFrame]
    top: list[DataFrame]
    levels: int

    def root(self) -> str | None:
        """The digest of the whole table; none if it has no rows."""
        last = self.top[-1].select("digest").first()
        return last and last[0]


def read_log(spark: SparkSession, path: str, levels: int = LEVELS) -> Log:
    """The log that ``write_log`` left in ``path``; ``levels`` as there."""
    found = {kind: [spark.read.schema(_SEGMENT).parquet(p) for p in sorted(files.list_folders(spark, f"{path}/{kind}"))] for kind in ("groups", "top")}
    return Log(**found, levels=levels)


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``rank`` in their tree and its ``size``."""
    ranked = dense_positions(rows, ["tree", *order], ["tree"], "rank")
    return ranked.join(ranked.groupBy("tree").agg(F.count("*").alias("size")), "tree")


def _grow(leaves: DataFrame, path: str, levels: int) -> DataFrame:
    """Write one table of nodes after another until each tree has a root; returns the last."""
    tier, most = 0, 2
    while most > 1:
        (leaves.repartition("tree", F.shiftright("rank", levels)).sortWithinPartitions("tree", "rank")
         .select("tree", "rank", "size", "digest", "name").mapInArrow(_builder(levels), _SEGMENT).write.parquet(f"{path}/{tier:02d}"))
        built = leaves.sparkSession.read.schema(_SEGMENT).parquet(f"{path}/{tier:02d}")
        most = built.agg(F.max("segments")).first()[0] or 1
        leaves = built.select("tree", "rank", F.col("segments").alias("size"), "digest", F.lit(None).cast("string").alias("name"))
        tier += 1
    return built


def write_log(leaves: DataFrame, path: str, levels: int = LEVELS) -> Log:
    """Build all trees over ``leaves`` (``tree, rank, size, digest``) and write their nodes under ``path``, ``levels`` to a builder."""
    roots = _grow(leaves.withColumn("name", F.lit(None).cast("string")), f"{path}/groups", levels)
    _grow(_ranked(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name"), f"{path}/top", levels)
    return read_log(leaves.sparkSession, path, levels)


def _follower(span: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function: rows that come after the segment that holds them get their path to the root."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = None
        for batch in batches:
            out, kept = [], []
            columns = (batch[c].to_pylist() for c in ("rank", "leaves", "levels", "nodes", "sides", "siblings", "subroot", "root"))
            for row, (rank, *held) in enumerate(zip(*columns, strict=True)):
                if rank < 0:
                    segment = held
                    continue
                leaves, levels, nodes, sides, siblings, subroot, root = segment
                mine, places = path_of(rank & span - 1, leaves, levels)
                below = "".join([nodes[_DIGEST * p:_DIGEST * (p + 1)] for p in places])
                out.append((mine + sides, below + siblings, subroot, root))
                kept.append(row)
            if kept:
                texts = [pa.array(x, pa.string()) for x in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays([batch["row"].take(pa.array(kept)), *texts], ["row", "sides", "siblings", "subroot", "root"])

    return follow


def _paths(segments: DataFrame, rows: DataFrame, levels: int) -> DataFrame:
    """The path of each of ``rows`` (``tree, rank, row``) from the segment that holds it."""
    held = segments.select("tree", F.col("rank").alias("segment"), F.lit(-1).cast("long").alias("rank"), "leaves", "levels", "nodes",
                           "sides", "siblings", "subroot", "root")
    asked = rows.select("tree", F.shiftright("rank", levels).alias("segment"), "rank", "row")
    kind = T.StructType([T.StructField("row", rows.schema["row"].dataType), *T.StructType.fromDDL(_PATH)])
    return (
        held.unionByName(asked, allowMissingColumns=True).repartition("tree", "segment").sortWithinPartitions("tree", "segment", "rank")
        .mapInArrow(_follower(1 << levels), kind))


def proofs(rows: DataFrame, log: Log) -> DataFrame:
    """The proof of each of ``rows`` (``tree, rank, row``): ``row, sides, siblings, subroot, root``."""
    blank = F.lit("")
    held = log.top[-1].withColumns({"sides": blank, "siblings": blank, "subroot": F.lit(None).cast("string"), "root": F.col("digest")})
    for lower in reversed([*log.groups, *log.top[:-1]]):
        # the leaves of the lowest table over groups are the groups' roots; elsewhere they are the segments of the table below
        crossing = lower is log.groups[-1]
        if crossing:
            named = held.select("tree", "rank", F.posexplode("names").alias("k", "name"))
            asked = named.select("tree", (F.shiftleft("rank", log.levels) + F.col("k")).alias("rank"), F.struct(F.col("name").alias("tree"), F.lit(0).cast("long").alias("rank")).alias("row"))
        else:
            asked = lower.select("tree", "rank", F.struct("tree", "rank").alias("row"))
        above = _paths(held, asked, log.levels).select("row.*", "sides", "siblings", "subroot", "root")
        held = lower.join(above, ["tree", "rank"])
        if crossing:
            held = held.withColumn("subroot", F.col("digest"))
    return _paths(held, rows, log.levels)


def row_proofs(rows: DataFrame, digest_col: str, id_col: str = "doc_id", group_col: str = "lang",
               path: str | None = None, levels: int = LEVELS) -> DataFrame:
    """``rows`` with the proof that each belongs to the manifest of them all.

    Adds ``subroot`` (the digest of its group), ``root`` (of the table),
    ``siblings`` (the digests beside its way up, joined) and ``sides`` (a
    character per level: the sibling stands left, right, or is absent). Columns
    of these names are replaced. The nodes are written to ``path``, else to the
    workspace.

    Rows are in order of id, nulls first, and of their digests where ids are
    equal, so the order of the input does not count. Groups are in order of
    their names' UTF-8 bytes, the rows without a group first. A node without a
    neighbour gets a parent of its own; a group of one row has that row's digest.
    An empty table gives no rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    rows = rows.drop("sides", "siblings", "subroot", "root")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))
    placed = _ranked(
        rows.select(tree.alias("tree"), F.col(id_col).alias("key"), F.col(digest_col).alias("digest"), F.struct(*rows.columns).alias("row")), "key", "digest")
    log = write_log(placed, path or fresh_folder(spark, "merkle-log"), levels)
    return proofs(placed, log).select("row.*", "sides", "siblings", "subroot", "root")


@F.pandas_udf(T.StringType())
def folded_root(digests: pd.Series, sides: pd.Series, siblings: pd.Series) -> pd.Series:
    """The root to which a row's digest and its siblings lead; it differs from the manifest's if the row was changed."""
    out = []
    for digest, way, beside in zip(digests, sides, siblings, strict=True):
        at = 0
        for side in way:
            other = beside[at:at + _DIGEST] if side != "-" else ""
            digest = joined(other, digest) if side == "l" else joined(digest, other)
            at += len(other)
        out.append(digest)
    return pd.Series(out, dtype=object)
