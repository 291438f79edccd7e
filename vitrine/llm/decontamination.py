"""Finding benchmark items in documents.

Items, and windows of an item's size in the documents, get a 64-bit SimHash of
their words. Only windows that hold enough n-grams of any items can be like
one, so few have to be fingerprinted. An index of fingerprint blocks returns
all items within a fixed Hamming radius of a window: of four blocks, one
differs in at most a quarter of the radius. Where a similar text still lies
beyond the radius, short windows from all over the item lead to it: they weigh
so much together that such a text must hold one of them unchanged. Each
candidate is then compared with the item as a whole, by the weighted Jaccard
similarity of word n-grams, in which n-grams that few items hold weigh more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import hashed_words, mixed, shingle_hashes, word_hashes
from vitrine.session import ship_package

WORDS = 5
SIMILARITY = 0.8
#: Bits that two fingerprints may differ in, and the number of their blocks of 16 bits.
RADIUS, BLOCKS = 16, 4
#: Characters of benchmark text in one index; a larger benchmark is searched in several passes.
INDEX_CHARACTERS = 20_000_000

_LOW = np.uint64((1 << 22) - 1)
#: All changes of a block by at most its share of the radius.
_FLIPS = np.array([sum(1 << bit for bit in some) for n in range(RADIUS // BLOCKS + 1) for some in combinations(range(16), n)], np.uint16)


def simhash(hashes: np.ndarray) -> int:
    """For each of 64 bits, what most of the words' hashes have there."""
    bits = np.unpackbits(mixed(hashes).view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).view(np.uint64)[0])


class HammingIndex:
    """All stored fingerprints within ``RADIUS`` bits of a query.

    It takes about 50 bytes a fingerprint: the changes that the radius allows are
    made to the queries, which are few.
    """

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        values = prints.view(np.uint16).reshape(-1, BLOCKS)
        self.orders = [np.argsort(values[:, k], kind="stable") for k in range(BLOCKS)]
        self.sorted = [values[order, k] for k, order in enumerate(self.orders)]
        self.held = np.zeros((BLOCKS, 1 << 16), bool)
        for held, mine in zip(self.held, values.T, strict=True):
            held[mine] = True

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and fingerprint positions; a pair may come up to four times."""
        pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for start in range(0, len(queries), 1000):
            part = queries[start:start + 1000]
            for block, order, values, held in zip(part.view(np.uint16).reshape(-1, BLOCKS).T, self.orders, self.sorted, self.held, strict=True):
                keys = block[:, None] ^ _FLIPS
                query, flip = np.nonzero(held[keys])
                keys = keys[query, flip]
                low = np.searchsorted(values, keys)
                count = np.searchsorted(values, keys, "right") - low
                query = np.repeat(query, count)
                found = order[np.arange(len(query)) + np.repeat(low - np.cumsum(count) + count, count)]
                close = np.bitwise_count(part[query] ^ self.prints[found]) <= RADIUS
                pairs.append((query[close] + start, found[close]))
        return np.concatenate([q for q, _ in pairs]), np.concatenate([f for _, f in pairs])


class Items:
    """The index of one set of benchmark items."""

    def __init__(self, ids: list, texts: list[str | None], similarity: float = SIMILARITY):
        self.similarity = similarity
        hashed = [(key, found) for key, text in zip(ids, texts, strict=True) if len(found := word_hashes(text)) >= WORDS]
        self.ids = [key for key, _ in hashed]
        self.sizes = [len(found) for _, found in hashed]
        self.grams = [np.unique(shingle_hashes(found, WORDS)) for _, found in hashed]
        known, held = np.unique(np.concatenate([*self.grams, np.zeros(0, np.uint64)]), return_counts=True)
        self.known, self.weights = known, np.log1p(len(hashed) / held)
        self.other = math.log1p(len(hashed))
        self.seen = np.zeros(1 << 22, bool)
        self.seen[known & _LOW] = True
        self.totals = np.array([self.weigh(grams) for grams in self.grams])
        chosen = [self._windows(k, found) for k, (_, found) in enumerate(hashed)]
        gram, self.shifts = np.concatenate([*chosen, np.zeros((2, 0), np.int64)], axis=1)
        order = np.argsort(gram, kind="stable")
        self.owners, self.shifts = np.repeat(np.arange(len(chosen)), [part.shape[1] for part in chosen])[order], self.shifts[order]
        # where the windows of each known n-gram begin
        self.starts = np.searchsorted(gram[order], np.arange(len(known) + 1))
        self.index = HammingIndex(np.array([simhash(found) for _, found in hashed], np.uint64))
        # the least weight that a window of each size needs
        self.enough: dict[int, float] = {}
        for size, total in zip(self.sizes, self.totals.tolist(), strict=True):
            self.enough[size] = min(self.enough.get(size, math.inf), similarity * total - 1e-6)

    def _windows(self, item: int, words: np.ndarray) -> np.ndarray:
        """N-grams that a similar text can't all lack, and where they are in the item.

        A similar text holds at least the part ``similarity`` of the item's
        weight, so they have to weigh more than the rest. Rare ones come first,
        and among equals those that adjoin one another.
        """
        grams, at = np.unique(shingle_hashes(words, WORDS), return_index=True)
        place = np.searchsorted(self.known, grams)
        order = np.lexsort((at, at % WORDS, -self.weights[place]))
        enough = np.searchsorted(np.cumsum(self.weights[place[order]]), (1 - self.similarity) * self.totals[item] + 1e-9, "right") + 1
        return np.stack([place, at])[:, order[:enough]]

    def _known(self, every: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where items' n-grams begin in a run of words, which they are, and their weight before each word."""
        grams = shingle_hashes(every, WORDS)
        at = np.flatnonzero(self.seen[grams & _LOW])
        place = np.minimum(np.searchsorted(self.known, grams[at]), len(self.known) - 1)
        same = self.known[place] == grams[at]
        at, place = at[same], place[same]
        worth = np.zeros(len(every) + 1)
        worth[at + 1] = self.weights[place]
        return at, place, np.cumsum(worth)

    def _held(self, at: np.ndarray, place: np.ndarray, worth: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(text, item, first word)`` wherever a text holds one of an item's windows and enough known n-grams around it."""
        count = self.starts[place + 1] - self.starts[place]
        entry = np.arange(count.sum()) + np.repeat(self.starts[place] - np.cumsum(count) + count, count)
        at, items = np.repeat(at, count), self.owners[entry]
        texts = np.searchsorted(ends, at, "right")
        begins = np.maximum(np.concatenate([[0], ends])[texts], at - self.shifts[entry])
        stops = np.minimum(ends[texts], begins + np.array(self.sizes)[items])
        full = worth[stops] - worth[begins] >= self.similarity * self.totals[items] - 1e-6
        yield from np.unique(np.stack([texts, items, begins], axis=1)[full], axis=0).tolist()

    def weigh(self, grams: np.ndarray) -> float:
        at = np.minimum(np.searchsorted(self.known, grams), len(self.known) - 1)
        return float(np.where(self.known[at] == grams, self.weights[at], self.other).sum())

    def compare(self, item: int, words: np.ndarray) -> float:
        """Weighted Jaccard similarity of an item and a run of words."""
        mine, theirs = self.grams[item], np.unique(shingle_hashes(words, WORDS))
        both = self.weigh(np.intersect1d(mine, theirs, assume_unique=True))
        return both / (self.weigh(mine) + self.weigh(theirs) - both)

    def _near_windows(self, every: np.ndarray, worth: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(text, item, first word)`` wherever a window of an item's size has a fingerprint near the item's."""
        least = min(self.enough.values())
        begins = np.concatenate([[0], ends[:-1]])
        for text in np.flatnonzero((worth[ends] - worth[begins] >= least) & (ends - begins >= WORDS)).tolist():
            begin, end = int(begins[text]), int(ends[text])
            windows = []
            for size, enough in self.enough.items():
                width = min(size, end - begin)
                inside = worth[begin + width - WORDS + 1:end - WORDS + 2] - worth[begin:end - width + 1]
                # of windows that overlap, those that hold more of the items than their neighbours
                fullest = inside >= enough
                if fullest.any():
                    fullest[1:] &= inside[1:] > inside[:-1]
                    fullest[:-1] &= inside[:-1] >= inside[1:]
                    windows += [(size, begin + at, begin + at + width) for at in np.flatnonzero(fullest).tolist()]
            prints = np.array([simhash(every[first:last]) for _, first, last in windows], np.uint64)
            for window, item in zip(*(found.tolist() for found in self.index.near(prints)), strict=True):
                if self.sizes[item] == windows[window][0]:
                    yield text, item, windows[window][1]

    def find(self, texts: list[str | None]) -> list[tuple[int, int, float, int]]:
        """``(text, item, similarity, first word)``, the best place of each item in each text that holds it."""
        if not self.ids:
            return []
        every, ends = hashed_words(texts)
        if len(every) < WORDS:
            return []
        best, tried = {}, set()
        at, place, worth = self._known(every)
        for text, item, begin in chain(self._held(at, place, worth, ends), self._near_windows(every, worth, ends)):
            if (text, item, begin) in tried:
                continue
            tried.add((text, item, begin))
            alike = self.compare(item, every[begin:min(int(ends[text]), begin + self.sizes[item])])
            if alike >= self.similarity and alike > best.get((text, item), (0.0, 0))[0]:
                best[text, item] = alike, begin - (int(ends[text - 1]) if text else 0)
        return [(text, item, *found) for (text, item), found in best.items()]


def _indexes(benchmark: DataFrame, id_col: str, text_col: str, similarity: float) -> Iterator[Items]:
    total = benchmark.agg(F.sum(F.length(text_col))).first()[0] or 0
    parts = total // INDEX_CHARACTERS + 1
    for k in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64(text_col), F.lit(parts)) == k).select(id_col, text_col).collect()
        yield Items([r[0] for r in rows], [r[1] for r in rows], similarity)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document and benchmark item that it holds: ``doc_id, item_id, similarity, first_word``.

    Documents without a match have no row, nor have null and empty texts. Case
    and punctuation do not count. Items of fewer than five words would match
    ordinary prose and are not searched for. Items of equal text are all named.
    An empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind, item_kind = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_id_col].dataType.simpleString()
    schema = f"doc_id {kind}, item_id {item_kind}, similarity double, first_word long"
    found = None
    for items in _indexes(benchmark, item_id_col, item_text_col, similarity):
        shared = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            items = shared.value
            for batch in batches:
                for start in range(0, len(batch), 500):
                    part = batch.iloc[start:start + 500]
                    keys = part["doc_id"].tolist()
                    rows = [(keys[t], items.ids[k], alike, at) for t, k, alike, at in items.find(part["text"].tolist())]
                    if rows:
                        yield pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity", "first_word"]).convert_dtypes()

        part = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(search, schema)
        found = part if found is None else found.unionAll(part)
    return found


def holds_benchmark(text: Column, benchmark: DataFrame, item_id_col: str = "item_id", item_text_col: str = "text",
                    similarity: float = SIMILARITY) -> Column:
    """Whether a text holds any benchmark item; false for null and empty texts."""
    spark = benchmark.sparkSession
    ship_package(spark)
    held = F.lit(False)
    for items in _indexes(benchmark, item_id_col, item_text_col, similarity):
        shared = spark.sparkContext.broadcast(items)
        held = held | _searcher(shared)(text)
    return held


def _searcher(shared: Broadcast):
    @F.pandas_udf("boolean")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = np.zeros(len(texts), bool)
            for start in range(0, len(texts), 500):
                out[[start + t for t, *_ in shared.value.find(texts.iloc[start:start + 500].tolist())]] = True
            yield pd.Series(out)

    return search
