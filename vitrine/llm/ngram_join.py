"""Similarity join of texts on their word n-gram sets.

MinHash signatures are cut into bands; texts that agree on a whole band meet
in one bucket and are compared there on their full n-gram sets. Texts with
equal sets are one node from the start, so copies never meet each other. A
bucket is dealt out in square tiles of bounded size, and a tile returns link
counts and a spanning forest, a row per text, never a row per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.components import components
from vitrine.llm.tables import free_name, split_by_keys, stored
from vitrine.llm.words import hashed_words, shingle_hashes
from vitrine.session import ship_package

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
#: Most MinHash values of a signature.
SIGNATURE = 90
#: Texts and n-grams on one side of a tile.
TILE_TEXTS = 1024
TILE_GRAMS = 2_000_000


def banding(similarity: float, recall: float, most: int = SIGNATURE) -> tuple[int, int]:
    """``(bands, rows)``: the longest bands that still find a pair at ``similarity`` with ``recall``."""
    best = (most, 1)
    for rows in range(1, most + 1):
        agree = similarity ** rows
        bands = 1 if agree >= recall else math.ceil(math.log(1 - recall) / math.log(1 - agree))
        if bands * rows > most:
            break
        best = (bands, rows)
    return best


def gram_sets(texts: list[str | None], size: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted set of hashed word n-grams of each text."""
    for first in range(0, len(texts), 200):
        hashes, ends = hashed_words(texts[first:first + 200])
        for words in np.split(hashes, ends[:-1]):
            yield np.unique(shingle_hashes(words, size))


class Signer:
    """Band hashes of n-gram sets."""

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows = bands, rows
        draw = np.random.default_rng(20_011)
        self.factors = draw.integers(0, 2**63, (bands * rows, 1), np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(self, found: np.ndarray) -> np.ndarray:
        least = np.full(len(self.factors), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(found), 512):
            part = found[start:start + 512]
            np.minimum(least, (self.factors * part).min(axis=1), out=least)
        table = least.reshape(self.bands, self.rows)
        return np.fromiter((xxhash.xxh3_64_intdigest(row.tobytes()) for row in table), np.uint64, self.bands).view(np.int64)


def signatures(docs: DataFrame, id_col: str, text_col: str, size: int, bands: int, rows: int) -> DataFrame:
    """One row per document: its id, text hash, n-gram set digest, set size and band hashes."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        signer = Signer(bands, rows)
        for batch in batches:
            sizes, keys, signs = [], [], []
            for found in gram_sets(batch["text"].tolist(), size):
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_hexdigest(found.tobytes()) if len(found) else None)
                signs.append(signer.sign(found) if len(found) else None)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "grams": sizes, "key": keys, "bands": signs})

    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
        .mapInPandas(sign, f"doc_id {kind}, text_hash long, grams long, key string, bands array<long>"))


def tile_links(similarity: float):
    """A task function: reads rows sorted by tile and node, returns each node's links in the tile."""

    def compared(tile: list[tuple]) -> pd.DataFrame | None:
        nodes, part, copies, band, signs, sets = (list(x) for x in zip(*tile, strict=True))
        if len(nodes) < 2:
            return None
        signs = np.stack(signs)
        sizes = np.array([len(x) for x in sets], np.float32)
        owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
        _, gram, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = seen > 1
        place = np.cumsum(shared) - 1
        keep = shared[gram]
        owner, gram = owner[keep], place[gram[keep]]
        common = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(gram, kind="stable")
        owner, gram = owner[order], gram[order]
        several = int(shared.sum())
        width = min(max(256, 8_000_000 // len(sets)), several)
        for start in range(0, several, max(1, width)):
            low, high = np.searchsorted(gram, (start, start + width))
            block = np.zeros((len(sets), width), np.float32)
            block[owner[low:high], gram[low:high] - start] = 1
            common += block @ block.T
        linked = common >= np.float32(similarity) * (sizes[:, None] + sizes[None, :] - common) - np.float32(1e-3)
        # a pair that already met in an earlier band was counted there
        here = band[0]
        linked &= signs[:, None, here] == signs[None, :, here]
        for k in range(here):
            linked &= signs[:, None, k] != signs[None, :, k]
        part = np.array(part)
        if (part != part[0]).any():
            linked &= part[:, None] != part[None, :]
        np.fill_diagonal(linked, False)
        links = linked @ np.array(copies, np.int64)
        if not links.any():
            return None
        root = np.arange(len(nodes))
        while True:
            reach = np.where(linked, root[None, :], len(nodes)).min(axis=1)
            lower = np.minimum(root, reach)
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        some = links > 0
        return pd.DataFrame({"node": np.array(nodes)[some], "links": links[some], "root": np.array(nodes)[root[some]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile, at, last = [], None, None
        for batch in batches:
            for group, node, part, copies, band, signs, packed in zip(
                    batch["tile"], batch["node"], batch["part"], batch["copies"], batch["band"], batch["bands"], batch["packed"], strict=True):
                if group != at:
                    if tile and (found := compared(tile)) is not None:
                        yield found
                    tile, at, last = [], group, None
                if node != last:  # a repeated row brings the same text again
                    tile.append((node, part, copies, band, signs, np.frombuffer(packed, np.uint64)))
                    last = node
        if tile and (found := compared(tile)) is not None:
            yield found

    return run


def _packed(size: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "packed": [found.tobytes() for found in gram_sets(batch["text"].tolist(), size)]})

    return pack


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                  similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document with its class of similar texts.

    Two documents are linked when the Jaccard similarity of their word n-gram
    sets is at least ``similarity``; classes are the connected components.
    Returns ``doc_id``, ``text_hash``, ``class_id`` (string, the same on every
    run), ``links`` (other documents linked to this one), ``class_size`` and
    ``first_id`` (the smallest id in the class).

    Case and punctuation do not count. A text of fewer words than ``words`` is
    one n-gram. A null text, or one without any word, is like nothing else: no
    links, a class per document id. Repeated rows are linked as copies. Null
    ids are kept. Other columns are not read. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bands, rows = banding(similarity, recall)
    signed = stored(signatures(docs, id_col, text_col, words, bands, rows).withColumn("row", F.monotonically_increasing_id()), "signatures")
    sets = signed.where("key is not null").groupBy("key").agg(F.min("row").alias("node"), F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    nodes = stored(sets.join(signed.select(F.col("row").alias("node"), F.col("doc_id").alias("id"), "text_hash", "grams", "bands"), "node"), "nodes")

    banded = nodes.select("node", "grams", F.posexplode("bands").alias("band", "hash"))
    buckets = (
        banded.groupBy("band", "hash")
        .agg(F.count("*").alias("n"), F.sum("grams").alias("total"), F.bit_xor(F.xxhash64("node")).alias("who"))
        .where("n > 1")
        # the same texts often meet in several bands: their first bucket is enough
        .groupBy("n", "total", "who").agg(F.min(F.struct("band", "hash")).alias("first"))
        .select("first.band", "first.hash", F.greatest(F.ceil(F.col("n") / TILE_TEXTS), F.ceil(F.col("total") / TILE_GRAMS)).cast("int").alias("parts")))
    members = stored(
        banded.join(buckets, ["band", "hash"]).select("node", "band", "hash", "parts", F.pmod(F.xxhash64("node", F.lit(7)), "parts").cast("int").alias("part")),
        "members")

    needed = stored(members.select("node").distinct().join(nodes, "node").select("node", F.col("id"), F.col("text_hash").alias("hash")), "needed")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # most texts are like no other: they stay where they are
    texts = split_by_keys(texts, F.xxhash64("text"), needed.select("hash"))[1]
    packed = (
        texts.join(needed, (F.xxhash64("text") == F.col("hash")) & F.col("doc_id").eqNullSafe(F.col("id")))
        .select("node", "text").mapInPandas(_packed(words), "node long, packed binary"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tiles = (
        members.withColumn("other", other)
        .withColumn("tile", F.xxhash64("band", "hash", F.least("part", "other"), F.greatest("part", "other")))
        .join(nodes.select("node", "copies", "bands"), "node").join(packed, "node")
        .select("tile", "node", "part", "copies", "band", "bands", "packed"))
    linked = stored(
        tiles.repartition("tile").sortWithinPartitions("tile", "node")
        .mapInPandas(tile_links(similarity), "node long, links long, root long"), "linked")

    classes = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = linked.groupBy("node").agg(F.sum("links").alias("more"))
    placed = (
        nodes.select("node", "key", "copies", "first_id").join(classes, "node", "left").join(counts, "node", "left")
        .withColumn("component", F.coalesce("component", "node")))
    named = placed.groupBy("component").agg(
        F.min("key").alias("class_id"), F.sum("copies").alias("class_size"), F.min("first_id").alias("first_id"))
    placed = placed.drop("first_id").join(named, "component")
    return (
        signed.select("doc_id", "text_hash", "key").join(placed, "key", "left")
        .select("doc_id", "text_hash",
                F.coalesce("class_id", F.concat(F.lit("no words "), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))).alias("class_id"),
                F.coalesce(F.col("copies") - 1 + F.coalesce("more", F.lit(0)), F.lit(0)).alias("links"),
                F.coalesce("class_size", F.lit(1)).alias("class_size"),
                F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("first_id")).alias("first_id")))


def first_of_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class of similar texts, with the columns of ``docs``.

    The smallest id stays, of equal ids the text with the smallest hash; of rows
    equal in both, one. Null ids come last. Wordless texts stay, one per id.
    """
    classes = similar_texts(docs, id_col, text_col)
    best = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    firsts = classes.groupBy("class_id").agg(F.min(best).alias("first"))
    spare_id, spare_hash = free_name(docs, "spare_id"), free_name(docs, "spare_hash")
    spare = stored(
        classes.groupBy("class_id", "doc_id", "text_hash").agg(F.count("*").alias("rows")).join(firsts, "class_id")
        .withColumn("stays", F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & F.col("text_hash").eqNullSafe(F.col("first.text_hash")))
        .where("not stays or rows > 1").select(F.col("doc_id").alias(spare_id), F.col("text_hash").alias(spare_hash), "stays"), "spare")
    # documents without copies, the most of them, are not shuffled
    alone, others = split_by_keys(docs, F.xxhash64(text_col), spare.select(spare_hash))
    is_spare = F.col(id_col).eqNullSafe(F.col(spare_id)) & F.xxhash64(text_col).eqNullSafe(F.col(spare_hash))
    single = others.join(spare.drop("stays"), is_spare, "left_anti")
    # the few rows that occur more than once are the only ones compared as wholes
    repeated = others.join(spare.where("stays").drop("stays"), is_spare, "left_semi")
    hashed = free_name(docs, "text_hash")
    repeated = repeated.withColumn(hashed, F.xxhash64(text_col)).dropDuplicates([id_col, hashed]).drop(hashed)
    return alone.unionByName(single).unionByName(repeated)
