"""Ranked search by words: the best documents for each query.

Tasks hold blocks of documents as inverted lists and answer all queries from
each block. Besides the greatest impact of a term, a block knows that of term
pairs: what both add where they stand together is less than what each adds at
its own best. A query orders its pairs by these bounds. Those that can't lift a
document among the best so far are not searched, only looked up for documents
that other terms have found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import stored
from vitrine.session import ship_package

BEST = 20
#: Characters of query text answered in one pass; more queries take several passes.
QUERY_CHARACTERS = 2_000_000
#: Documents and entries of the lists in one block.
BLOCK_DOCUMENTS = 65_536
BLOCK_ENTRIES = 2_000_000

#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest parts words.
_BYTE = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of letters, digits and non-ASCII characters. Only A to Z are lower-cased."""
    return text.translate(_BYTE).split() if text else []


class Queries:
    """The terms of a set of queries, with how often each query holds them, in pairs of like frequency."""

    def __init__(self, texts: list[bytes | None]):
        held = [Counter(terms(text)) for text in texts]
        self.vocabulary = {term: k for k, term in enumerate(sorted(set().union(*held)))}
        self.terms = [{self.vocabulary[t]: n for t, n in found.items()} for found in held]
        self.weights = np.zeros(len(self.vocabulary), np.int64)
        self.pairs: list[list[tuple[int, ...]]] = []
        self.documents = self.length = 0

    def weigh(self, documents: int, length: int, held: dict[int, int]) -> None:
        """Set the weights from the number of documents, of all their terms, and of the documents that hold each term."""
        self.documents, self.length = documents, length
        for term, n in held.items():
            self.weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
        for found in self.terms:
            order = sorted((t for t in found if self.weights[t] > 0), key=lambda t: (self.weights[t], t))
            self.pairs.append([tuple(order[k:k + 2]) for k in range(0, len(order), 2)])


class Block:
    """Inverted lists of some documents, with the greatest impact of each term and of each pair in the queries."""

    def __init__(self, queries: Queries, lengths: np.ndarray, sizes: np.ndarray, entries: np.ndarray, counts: np.ndarray):
        self.size = len(lengths)
        order = np.argsort(entries, kind="stable")
        self.documents = np.repeat(np.arange(self.size), sizes)[order]
        entries, counts = entries[order], counts[order].astype(np.int64)
        norm = 12 * (75 + 25 * lengths * queries.documents // queries.length)
        self.impacts = queries.weights[entries] * (1_000_000_000 * counts // (1000 * counts + norm[self.documents]))
        self.starts = np.searchsorted(entries, np.arange(len(queries.weights) + 1))
        self.most = [int(self.list(t)[1].max(initial=0)) for t in range(len(queries.weights))]
        self.joint = self._joint({pair for pairs in queries.pairs for pair in pairs if len(pair) == 2})

    def list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """``(documents, impacts)`` of a term."""
        here = slice(self.starts[term], self.starts[term + 1])
        return self.documents[here], self.impacts[here]

    def _joint(self, pairs: set[tuple[int, int]]) -> dict[tuple[int, int], int]:
        found, at, whole = {}, None, np.zeros(self.size, np.int64)
        for pair in sorted(pairs):
            if pair[0] != at:
                whole[:] = 0
                documents, impacts = self.list(at := pair[0])
                whole[documents] = impacts
            documents, impacts = self.list(pair[1])
            first = whole[documents]
            found[pair] = int((first + impacts)[first > 0].max(initial=0))
        return found

    def bound(self, pair: tuple[int, ...], times: dict[int, int]) -> int:
        """The most that the terms of a pair add to any document."""
        alone = [times[t] * self.most[t] for t in pair]
        if len(pair) == 1:
            return alone[0]
        more = sum((times[t] - 1) * self.most[t] for t in pair)
        return min(sum(alone), max(*alone, self.joint[pair] + more))

    def search(self, pairs: list[tuple[int, ...]], times: dict[int, int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """``(documents, scores)`` of all that score at least ``least``, which is above 0."""
        bounds = sorted((self.bound(pair, times), pair) for pair in pairs)
        rest, looked_up = 0, 0
        while looked_up < len(bounds) and rest + bounds[looked_up][0] < least:
            rest += bounds[looked_up][0]
            looked_up += 1
        scores = np.zeros(self.size, np.int64)
        for _, pair in bounds[looked_up:]:
            for term in pair:
                documents, impacts = self.list(term)
                scores[documents] += times[term] * impacts
        found = np.flatnonzero((scores > 0) & (scores + rest >= least))
        scores = scores[found]
        for bound, pair in reversed(bounds[:looked_up]):
            for term in pair:
                documents, impacts = self.list(term)
                if len(documents):
                    at = np.minimum(np.searchsorted(documents, found), len(documents) - 1)
                    scores += np.where(documents[at] == found, times[term] * impacts[at], 0)
            rest -= bound
            still = scores + rest >= least
            found, scores = found[still], scores[still]
        return found, scores


def _count(vocabulary: dict[bytes, int]):
    """A task function: documents to their length and the query terms in them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            lengths, held, times = [], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                found = Counter(words)
                mine = found.keys() & known.keys()
                lengths.append(len(words))
                held.append([known[t] for t in mine])
                times.append([found[t] for t in mine])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))],
                ["doc_id", "length", "terms", "counts"])

    return count


def _rank(shared, best: int):
    """A task function: counted documents to the ``best`` of them for each query."""

    def ordered(rows: list[tuple]) -> list[tuple]:
        return sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1]))[:best]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        top: list[list[tuple]] = [[] for _ in queries.terms]
        waiting, kind = [], None

        def answer() -> None:
            table = pa.Table.from_batches(waiting).combine_chunks()
            ids = table["doc_id"]
            place = pd.Series(ids.to_pandas(types_mapper=pd.ArrowDtype)).rank(method="first", na_option="bottom").to_numpy(np.int64)
            held, times = (table[c].combine_chunks() for c in ("terms", "counts"))
            sizes = held.value_lengths().to_numpy()
            block = Block(queries, table["length"].to_numpy(), sizes, held.flatten().to_numpy(), times.flatten().to_numpy())
            for k, pairs in enumerate(queries.pairs):
                least = top[k][-1][0] if len(top[k]) == best else 1
                found, scores = block.search(pairs, queries.terms[k], least)
                first = np.lexsort((place[found], -scores))[:best]
                new = zip(scores[first].tolist(), ids.take(pa.array(found[first])).to_pylist(), strict=True)
                top[k] = ordered([*top[k], *new])

        documents = entries = 0
        for batch in batches:
            kind = batch["doc_id"].type
            waiting.append(batch)
            documents += batch.num_rows
            entries += len(batch["terms"].flatten())
            if documents >= BLOCK_DOCUMENTS or entries >= BLOCK_ENTRIES:
                answer()
                waiting, documents, entries = [], 0, 0
        if documents:
            answer()
        rows = [(k, key, score) for k, found in enumerate(top) for score, key in found]
        if rows:
            query, keys, scores = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(keys, kind), pa.array(scores, pa.int64())], ["query", "doc_id", "score"])

    return rank


def best_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text", best: int = BEST) -> DataFrame:
    """The ``best`` documents for each query: ``item_id, rank, doc_id, score``.

    A term weighs the more, the fewer documents hold it; its share grows with
    its number in the document and falls with the document's length. A term
    counts as often as the query holds it. Ranks start at 1; of equal scores the
    smaller id comes first, null ids last.

    Documents and queries without a common term give no row, nor do null and
    empty texts. A document that occurs twice is ranked twice. A repeated query
    row is answered once; an id with several texts has a ranking for each. An
    empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind, query_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, id_col), (queries, query_id_col)))
    asked = queries.select(F.col(query_id_col).alias("item_id"), F.col(query_text_col).cast("binary").alias("text")).where("text is not null").distinct()
    passes = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARACTERS + 1
    found = None
    for k in range(passes):
        part = asked.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        answers = _answers(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")), [r.text for r in part], kind, best)
        names = spark.createDataFrame([(n, r.item_id) for n, r in enumerate(part)], f"query int, item_id {query_kind}")
        named = answers.join(names, "query").select("item_id", "rank", "doc_id", "score")
        found = named if found is None else found.unionAll(named)
    return found


def _answers(docs: DataFrame, texts: list[bytes], kind: str, best: int) -> DataFrame:
    spark = docs.sparkSession
    queries = Queries([bytes(text) for text in texts])
    vocabulary = spark.sparkContext.broadcast(queries.vocabulary)
    counted = stored(docs.mapInArrow(_count(vocabulary), f"doc_id {kind}, length long, terms array<int>, counts array<int>"), "counted")
    documents, length = counted.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
    queries.weigh(documents, length, dict(map(tuple, held.collect())))  # a number per term of the queries
    shared = spark.sparkContext.broadcast(queries)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    some = Window.partitionBy("query", "part").orderBy(*order)
    every = Window.partitionBy("query").orderBy(*order)
    return (
        counted.where("length > 0").mapInArrow(_rank(shared, best), f"query int, doc_id {kind}, score long")
        # the best of many tasks are cut to the best of a thousand groups first
        .withColumn("part", F.pmod(F.spark_partition_id(), F.lit(1000))).withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= best)
        .withColumn("rank", F.row_number().over(every)).where(F.col("rank") <= best))
