"""Toxicity of texts, by their nearest labelled examples.

A document is a TF-IDF vector over the words, and beginnings of words, that
mark toxic examples. Its nearest examples by cosine come from an
inverted index whose posting lists carry, per block of examples, the largest
weight: blocks that cannot beat the neighbours found so far are never read, and
the result is exact. Near neighbours vote with more weight, and the votes are
calibrated on the examples themselves, each scored by the others. A text
without any such word is compared by all its words with the examples that have
none either, so what is like a toxic text of rare words is found too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import stored
from vitrine.llm.words import hashed_words
from vitrine.session import ship_package

#: Most labelled rows that serve as examples, drawn by a hash of their id, and most terms told apart.
EXAMPLES, TERMS = 20_000, 4096
#: Bytes of the word beginnings that are terms too.
PREFIXES = (4, 5, 6)
NEIGHBOURS = 15
BLOCK = 64
#: The least cosine over all words at which an example without telling terms speaks for a text, and the weight of their usual share beside it.
NEAR, PRIOR = 0.5, 2.0


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, from which no label is learned; null ids are not in it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _terms(texts: list[str | None]) -> Iterator[np.ndarray]:
    hashes, ends = hashed_words(texts, PREFIXES)
    for part in np.split(hashes, ends[:-1], axis=1):
        yield part[part != 0]


class TermVectors:
    """Counts of the known terms in texts."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.terms & np.uint64((1 << 20) - 1)] = True

    def counts(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for first in range(0, len(texts), 200):
            hashes, ends = hashed_words(texts[first:first + 200], PREFIXES)
            rows, columns = np.nonzero(self.maybe[hashes & np.uint64((1 << 20) - 1)])
            found = hashes[rows, columns]
            place = np.minimum(np.searchsorted(self.terms, found), max(0, len(self.terms) - 1))
            same = self.terms[place] == found if len(self.terms) else np.zeros(0, bool)
            place, owner = place[same], np.searchsorted(ends, columns[same], "right")
            order = np.argsort(owner, kind="stable")
            for part in np.split(place[order], np.searchsorted(owner[order], np.arange(1, len(ends)))):
                yield np.unique(part, return_counts=True)


class ExampleIndex:
    """Exact nearest examples by cosine, through posting lists with a maximum per block."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, weights: np.ndarray):
        self.idf = weights
        units = [self.unit(*vector) for vector in vectors]
        filled = [k for k, (terms, _) in enumerate(units) if len(terms)]
        # examples with the same leading term share blocks, which keeps the maxima low elsewhere
        filled.sort(key=lambda k: (int(units[k][0][np.argmax(units[k][1])]), k))
        self.toxic = toxic[filled].astype(float)
        self.blocks = -(-len(filled) // BLOCK)
        self.most = np.zeros((len(weights), self.blocks), np.float32)
        sizes = [len(units[k][0]) for k in filled]
        terms = np.concatenate([units[k][0] for k in filled] or [np.zeros(0, np.int64)])
        values = np.concatenate([units[k][1] for k in filled] or [np.zeros(0)])
        owner = np.repeat(np.arange(len(filled)), sizes)
        np.maximum.at(self.most, (terms, owner // BLOCK), np.nextafter(values.astype(np.float32), np.float32(2)))
        order = np.lexsort((owner, terms))
        self.owner, self.value = owner[order], values[order]
        # where each term's postings of each block begin
        self.starts = np.searchsorted(terms[order] * (self.blocks + 1) + self.owner // BLOCK, np.arange(len(weights) * (self.blocks + 1) + 1))
        clean = np.delete(toxic, filled)
        self.empty = (clean.sum() + 0.5) / (len(clean) + 1)
        votes = [self.vote(*units[k], leave=n)[0] for n, k in enumerate(filled)]
        self.levels, self.shares = _rising(np.array(votes), self.toxic)

    def unit(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = (1 + np.log(counts)) * self.idf[terms]
        norm = np.sqrt((values**2).sum())
        return terms, values / norm if len(terms) else values

    def nearest(self, terms: np.ndarray, values: np.ndarray, leave: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples and their cosines; equal cosines go to the earlier example."""
        bounds = values @ self.most[terms]
        order = np.argsort(-bounds, kind="stable")
        found, cosines, step, at = np.zeros(0, np.int64), np.zeros(0), 4, 0
        while at < len(order) and bounds[order[at]] > 0:
            least = cosines[-1] if len(cosines) == NEIGHBOURS else 0.0
            blocks = order[at:at + step]
            blocks = blocks[bounds[blocks] >= least]
            if not len(blocks):
                break
            sums = np.zeros((len(blocks), BLOCK))
            cells = terms[:, None] * (self.blocks + 1) + blocks
            low, high = self.starts[cells], self.starts[cells + 1]
            for t, b in zip(*np.nonzero(high > low), strict=True):
                span = slice(low[t, b], high[t, b])
                sums[b, self.owner[span] - blocks[b] * BLOCK] += values[t] * self.value[span]
            row, column = np.nonzero(sums)
            seen = blocks[row] * BLOCK + column
            more = seen != leave
            found, cosines = np.concatenate([found, seen[more]]), np.concatenate([cosines, sums[row, column][more]])
            best = np.lexsort((found, -cosines))[:NEIGHBOURS]
            found, cosines = found[best], cosines[best]
            at, step = at + step, step * 4
        return found, cosines

    def vote(self, terms: np.ndarray, values: np.ndarray, leave: int = -1) -> tuple[float, int]:
        """The neighbours' weighted share of toxic labels, and how many there are."""
        found, cosines = self.nearest(terms, values, leave)
        if not len(found):
            return self.empty, 0
        weights = 1 / (1.05 - np.minimum(1, cosines))
        return float(weights @ self.toxic[found] / weights.sum()), len(found)

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, int]:
        """The calibrated probability of a toxic text, and how many examples speak for it."""
        if not len(terms) or not self.blocks:
            return float(self.empty), 0
        share, neighbours = self.vote(*self.unit(terms, counts))
        return float(np.interp(share, self.levels, self.shares)), neighbours


class WholeTexts:
    """Examples that no telling term describes, as TF-IDF vectors over all their words."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray):
        self.toxic = toxic.astype(float)
        sizes = [len(terms) for terms, _ in vectors]
        owner = np.repeat(np.arange(len(vectors)), sizes)
        self.terms, place, held = np.unique(np.concatenate([t for t, _ in vectors]), return_inverse=True, return_counts=True)
        self.idf = np.log((1 + len(vectors)) / (1 + np.append(held, 0))) + 1  # the last is that of unknown words
        value = (1 + np.log(np.concatenate([n for _, n in vectors]))) * self.idf[place]
        value /= np.sqrt(np.bincount(owner, value**2, len(vectors)))[owner]
        order = np.argsort(place, kind="stable")
        self.owner, self.value, self.starts = owner[order], value[order], np.concatenate([[0], np.cumsum(held)])

    def _sums(self, places: np.ndarray, values: np.ndarray) -> np.ndarray:
        spans = [slice(self.starts[p], self.starts[p + 1]) for p in places]
        if not spans:
            return np.zeros(len(self.toxic))
        found = np.concatenate([value * self.value[span] for value, span in zip(values, spans, strict=True)])
        return np.bincount(np.concatenate([self.owner[span] for span in spans]), found, len(self.toxic))

    def cosines(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All examples whose cosine is at least ``NEAR``, and their cosines."""
        place = np.searchsorted(self.terms, terms)
        place[self.terms[np.minimum(place, len(self.terms) - 1)] != terms] = len(self.terms)
        values = (1 + np.log(counts)) * self.idf[place]
        values /= np.sqrt((values**2).sum())
        order = np.argsort(-self.idf[place], kind="stable")
        place, values = place[order], values[order]
        # what shares only the commonest words, those of the rest, can't be near
        rest = np.cumsum(values[::-1] ** 2)[::-1]
        first = int((rest >= NEAR**2).sum())
        known = place < len(self.terms)
        rare = known[:first]
        sums = self._sums(place[:first][rare], values[:first][rare])
        if sums.max(initial=0) + np.sqrt(rest[first] if first < len(rest) else 0.0) < NEAR:
            return np.zeros(0, np.int64), np.zeros(0)
        sums += self._sums(place[first:][known[first:]], values[first:][known[first:]])
        near = np.flatnonzero(sums >= NEAR)
        return near, sums[near]

    def score(self, text: np.ndarray, usual: float) -> tuple[float, int]:
        """The smoothed share of toxic examples near a text's words, and how many are near."""
        if not len(text):
            return usual, 0
        near, cosines = self.cosines(*np.unique(text, return_counts=True))
        weights = 1 / (1.05 - np.minimum(1, cosines))
        return float((weights @ self.toxic[near] + PRIOR * usual) / (weights.sum() + PRIOR)), len(near)


def _rising(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best rising step function from votes to shares of toxic labels, each share smoothed."""
    order = np.argsort(votes, kind="stable")
    steps: list[list[float]] = []
    for vote, label in zip(votes[order], labels[order], strict=True):
        steps.append([vote, vote, label, 1.0])
        while len(steps) > 1 and (steps[-2][2] / steps[-2][3] >= steps[-1][2] / steps[-1][3] or steps[-2][1] == steps[-1][0]):
            _, last, bad, n = steps.pop()
            steps[-1] = [steps[-1][0], last, steps[-1][2] + bad, steps[-1][3] + n]
    levels = [end for step in steps for end in step[:2]]
    shares = [(step[2] + 0.5) / (step[3] + 1) for step in steps for _ in range(2)]
    return np.array(levels), np.maximum.accumulate(np.array(shares)) if shares else np.zeros(0)


def _evidence(share: float) -> Column:
    """How far the toxic part of a term's holders is from ``share``, in nats."""
    part = F.col("bad") / F.col("n")
    clean = F.when(part < 1, (1 - part) * F.log((1 - part) / (1 - share))).otherwise(0.0)
    return F.col("n") * (part * F.log(part / share) + clean)


def _chance(terms: DataFrame, share: float) -> float:
    """The evidence that less than one term is expected to reach by chance.

    Terms too rare to reach it at all are not among the tries.
    """
    sizes = dict(terms.groupBy(F.least("n", F.lit(100)).alias("n")).count().collect())
    for least in range(1, 101):
        tries = sum(count for n, count in sizes.items() if n >= least)
        if least * -np.log(share) > np.log(max(1, tries)):
            break
    return float(np.log(max(1, tries)))


Model = tuple[TermVectors, ExampleIndex, WholeTexts | None]


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Terms with their document frequencies over all of ``docs``, the example index, and the examples without such terms.

    Labels count only for documents that are not held out; null labels are
    skipped, an id labelled twice gives two examples. At most ``EXAMPLES`` rows
    and ``TERMS`` terms come to the driver.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = (
        labels.where(F.col(label_col).isNotNull() & ~is_held_out(F.col(id_col)))
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id", "toxic").limit(EXAMPLES))
    examples = stored(texts.join(F.broadcast(chosen), "id").select("toxic", "text"), "toxicity-examples")

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.iloc[first:first + 1000]
                terms = [np.unique(found) for found in _terms(part["text"].tolist())]
                toxic = np.repeat(part["toxic"].to_numpy(), [len(found) for found in terms])
                known, place = np.unique(np.concatenate(terms), return_inverse=True)
                yield pd.DataFrame({"term": known.view(np.int64), "n": np.bincount(place), "bad": np.bincount(place, toxic).astype(np.int64)})

    totals = examples.agg(F.count("*"), F.sum("toxic")).first()
    n, bad = float(totals[0]), float(totals[1] or 0)
    share = (bad + 0.5) / (n + 1)
    tallied = stored(
        examples.mapInPandas(tally, "term long, n long, bad long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")), "toxicity-terms")
    telling = (
        tallied.where("bad * 2 > n").withColumn("evidence", _evidence(share)).where(F.col("evidence") > _chance(tallied, share))
        .orderBy(F.desc("evidence"), "term").limit(TERMS).collect())
    vectors = TermVectors(np.array([row["term"] for row in telling], np.int64).view(np.uint64))

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = np.zeros(len(vectors.terms) + 1, np.int64), 0
        for batch in batches:
            for terms, _ in vectors.counts(batch["text"].tolist()):
                held[terms] += 1
            count += len(batch)
        held[-1] = count  # the last place counts documents
        yield pd.DataFrame({"term": np.flatnonzero(held), "n": held[held > 0]})

    counts = np.zeros(len(vectors.terms) + 1)
    for term, total in texts.select("text").mapInPandas(frequencies, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = total
    idf = np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1

    def vectorise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms, tf = zip(*vectors.counts(batch["text"].tolist()), strict=True) if len(batch) else ((), ())
            yield pd.DataFrame({"toxic": batch["toxic"], "terms": terms, "tf": tf})

    rows = examples.mapInPandas(vectorise, "toxic int, terms array<long>, tf array<long>").collect()
    rows.sort(key=lambda row: (row["terms"], row["tf"], row["toxic"]))
    found = [(np.array(row["terms"], np.int64), np.array(row["tf"], np.int64)) for row in rows]
    index = ExampleIndex(found, np.array([row["toxic"] for row in rows], np.int64), idf)
    return vectors, index, _whole_texts(examples, vectors) if any(row["toxic"] and not row["terms"] for row in rows) else None


def _whole_texts(examples: DataFrame, vectors: TermVectors) -> WholeTexts | None:
    """All examples without a telling term; without a toxic one among them there is nothing to compare with."""

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            untold = [k for k, (terms, _) in enumerate(vectors.counts(texts)) if not len(terms)]
            found = [np.unique(part, return_counts=True) for part in _all_words([texts[k] for k in untold])]
            yield pd.DataFrame({"toxic": batch["toxic"].iloc[untold].to_numpy(), "terms": [t.tobytes() for t, _ in found], "tf": [n.tobytes() for _, n in found]})

    rows = [row for row in examples.mapInPandas(words, "toxic int, terms binary, tf binary").collect() if row["terms"]]
    if not any(row["toxic"] for row in rows):
        return None
    rows.sort(key=lambda row: (row["terms"], row["tf"], row["toxic"]))
    return WholeTexts([(np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["tf"], np.int64)) for row in rows], np.array([row["toxic"] for row in rows]))


def _all_words(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text."""
    for first in range(0, len(texts), 200):
        hashes, ends = hashed_words(texts[first:first + 200])
        yield from np.split(hashes, ends[:-1])


def toxicity(text: Column, model: Model, docs: DataFrame) -> Column:
    """``score`` (0 to 1) and ``neighbours``, the number of examples that it rests on."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, neighbours int")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vectors, index, whole = shared.value
        for texts in batches:
            texts = texts.tolist()
            found = list(vectors.counts(texts))
            scores = [index.score(*vector) for vector in found]
            if whole:
                untold = [k for k, (terms, _) in enumerate(found) if not len(terms)]
                for k, words in zip(untold, _all_words([texts[k] for k in untold]), strict=True):
                    scores[k] = whole.score(words, float(index.empty))
            yield pd.DataFrame(scores, columns=["score", "neighbours"])

    return judge(text)


def toxicity_scores(docs: DataFrame, labels: DataFrame, reject: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted, neighbours`` for every document.

    ``predicted`` is 1 from a score of ``reject``. Texts without a telling term
    or a near example, empty and null texts among them, get the share of toxic
    labels among examples without such terms. Without any label every score is one half.
    """
    model = learn(docs, labels)
    verdict = toxicity(F.col("text"), model, docs)
    return (
        docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), verdict.alias("verdict"))
        .select("doc_id", "held_out", "verdict.score", (F.col("verdict.score") >= reject).cast("int").alias("predicted"), "verdict.neighbours"))
