"""Ranked search against a plain computation of all scores."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from vitrine.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in WORD.findall(text or "")]


def _ranked(docs, items, best):
    counts = [(key, Counter(_terms(text))) for key, text in docs]
    lengths = [c.total() for _, c in counts]
    count, total = sum(n > 0 for n in lengths), sum(lengths)
    held = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scored = []
        for (key, c), n in zip(counts, lengths, strict=True):
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * (75 + 25 * n * count // total)))
                for t in _terms(text) if c[t])
            if score > 0:
                scored.append((-score, key is None, key or 0, key))
        found += [(item, rank, key, -score) for rank, (score, *_, key) in enumerate(sorted(scored)[:best], 1)]
    return found


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(4)
    words = [f"w{k}" for k in range(300)] + ["Été", "ÉTÉ", "İx", "日本", "x_y", "don't", "A1"]
    some = lambda n: draw.choice([" ", ", ", "\n", "_"]).join(words[min(306, int(draw.paretovariate(0.4)))] for _ in range(n))
    docs = [(k * 13 % 401, some(draw.randrange(1, 90))) for k in range(401)]
    docs += [(1000 + k, docs[5][1]) for k in range(30)]
    docs += [(2000, None), (2001, ""), (2002, "--- !"), (None, docs[5][1]), (2003, "w1 " * 5000), docs[7]]
    return docs, [(k, some(12)) for k in range(25)] + [(30, docs[5][1]), (31, "w1 w1 W1"), (32, None), (33, ""), (34, "nowhere"), (35, "ÉTÉ été İX 日本")]


def test_ranks_equal_all_scores(spark, tables):
    docs, items = tables
    got = lexical_search.best_documents(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, rank string").repartition(5),
        spark.createDataFrame([*items, items[0]], "item_id long, text string"), best=7)
    assert sorted(map(tuple, got.collect())) == sorted(_ranked(docs, items, 7))


def test_empty_tables_give_no_rows(spark, tables):
    docs, items = (spark.createDataFrame(rows, f"{key} long, text string") for rows, key in zip(tables, ("doc_id", "item_id"), strict=True))
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0


def test_skipping_loses_no_document_above_the_bound(tables):
    docs, items = tables
    queries = lexical_search.Queries([text and text.encode() for _, text in items])
    counts = [Counter(lexical_search.terms((text or "").encode())) for _, text in docs]
    known = [{queries.vocabulary[t]: n for t, n in c.items() if t in queries.vocabulary} for c in counts]
    lengths = np.array([c.total() for c in counts])
    queries.weigh(int((lengths > 0).sum()), int(lengths.sum()), Counter(t for c in known for t in c))
    entries = np.array([(t, n) for c in known for t, n in c.items()])
    block = lexical_search.Block(queries, lengths, np.array(list(map(len, known))), *entries.T)
    skipped = 0
    for pairs, times in zip(queries.pairs, queries.terms, strict=True):
        scores = dict(zip(*(x.tolist() for x in block.search(pairs, times, 1)), strict=True))
        for share in (0.3, 0.6, 0.9, 1):
            least = max(1, int(share * max(scores.values(), default=0)))
            assert dict(zip(*(x.tolist() for x in block.search(pairs, times, least)), strict=True)) == {d: s for d, s in scores.items() if s >= least}
        bounds = [(block.bound(p, times), sum(times[t] * block.most[t] for t in p)) for p in pairs]
        assert all(joint <= alone for joint, alone in bounds)
        skipped += sum(joint < alone for joint, alone in bounds)
    assert skipped
