"""The similarity join, benchmark search and components against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import decontamination, ngram_join, tables
from vitrine.llm.components import components
from vitrine.llm.words import hashed_words, word_hashes

SCHEMA = "doc_id long, text string, score double, row string"


def _sentences(count, words, seed=1):
    draw = random.Random(seed)
    return [" ".join(draw.choice("lorem ipsum dolor sit amet elit sed do magna aliqua".split()) + str(draw.randrange(90)) for _ in range(words)) for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    texts = _sentences(12, 80)
    near = [" ".join([*texts[0].split()[:k], "changed", *texts[0].split()[k + 1:]]) for k in range(3, 78, 6)]
    texts += [texts[1], texts[1].upper() + "!", None, None, "", "--- ...", "three little words", "Three, little words", *near]
    rows = [(k, text, 0.5, "x") for k, text in enumerate(texts)]
    return [*rows, rows[3], (None, texts[2], 0.1, None)]


def _sets(texts):
    return list(ngram_join.gram_sets(texts))


def test_links_and_classes_equal_brute_force(spark, rows):
    got = ngram_join.similar_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    sets = [set(s.tolist()) for s in _sets([r[1] for r in rows])]
    alike = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    links = sorted((str(rows[k][0]), sum(alike(a, b) for j, b in enumerate(sets) if j != k)) for k, a in enumerate(sets))
    assert sorted((str(r.doc_id), r.links) for r in got) == links
    group = {}
    for r in got:
        group.setdefault(r.class_id, []).append(r.doc_id)
    assert sorted([1, 12, 13]) in [sorted(g) for g in group.values() if None not in g]
    assert all(r.class_size == len(group[r.class_id]) for r in got if r.links)


def test_tiles_of_any_size_agree(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA)
    whole = {(r.doc_id, r.links, r.class_size) for r in ngram_join.similar_texts(docs).collect()}
    monkeypatch.setattr(ngram_join, "TILE_TEXTS", 3)
    assert {(r.doc_id, r.links, r.class_size) for r in ngram_join.similar_texts(docs).collect()} == whole


def test_first_of_class_keeps_one_row_and_all_columns(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = ngram_join.first_of_class(docs)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.collect())
    classes = {r.class_id: r.first_id for r in ngram_join.similar_texts(docs).collect()}
    assert ids == sorted(classes.values())
    assert ngram_join.first_of_class(docs.limit(0)).count() == 0


def test_clashing_column_names_do_not_matter(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    clashing = docs.select("*", *[F.lit("x").alias(c) for c in ("_id", "_hash", "stays", "spare_id", "word", "mask", "place", "text_hash")])
    kept = ngram_join.first_of_class(clashing)
    assert kept.columns == clashing.columns
    assert sorted(map(str, kept.select(docs.columns).collect())) == sorted(map(str, ngram_join.first_of_class(docs).collect()))


def test_key_filter_loses_no_key(spark, monkeypatch):
    table, keys = spark.range(5000), spark.range(0, 5000, 7).select(F.col("id") * 3)
    wanted = {k * 3 for k in range(0, 5000, 7)} & set(range(5000))
    for bits in (1 << 25, 128):
        monkeypatch.setattr(tables, "FILTER_BITS", bits)
        without, maybe = ({r[0] for r in part.collect()} for part in tables.split_by_keys(table, F.col("id"), keys))
        assert wanted <= maybe and not without & maybe and len(without) + len(maybe) == 5000
        assert bits == 128 or len(maybe) < len(wanted) + 200
    assert tables.split_by_keys(table, F.col("id"), keys.limit(0))[1].count() == 0


def test_components_of_chain_star_and_loop(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 200), (300, 301), (301, 300)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for node, component in found:
        groups.setdefault(component, set()).add(node)
    assert sorted(map(len, groups.values())) == [2, 30, 41]
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_hamming_index_finds_all_within_radius():
    draw = np.random.default_rng(3)
    prints = draw.integers(0, 2**63, 50, np.uint64)
    queries = np.array([int(p) ^ sum(1 << int(b) for b in draw.choice(64, n, replace=False)) for p in prints for n in (0, 4, 15, 16, 17)], np.uint64)
    found = {(int(q), int(s)) for q, s in zip(*decontamination.HammingIndex(prints).near(queries), strict=True)}
    assert found == {(q, s) for q, a in enumerate(queries) for s, b in enumerate(prints) if int(a ^ b).bit_count() <= 16}


def test_fingerprints_alone_find_most_that_the_exact_windows_find(monkeypatch):
    draw = random.Random(12)
    items, prose = [t.split() for n in (20, 45, 200, 900) for t in _sentences(25, n, n)], _sentences(100, 60, 13)
    texts = []
    for item, around in zip(items, prose, strict=True):
        cut = len(item) // 40
        kept = item[cut:len(item) - cut]
        for _ in range(len(item) // 200):
            kept[draw.randrange(len(kept))] = "other"
        texts.append(f"{around} {' '.join(kept)} {around}")
    index = decontamination.Items(list(range(100)), [" ".join(item) for item in items])
    both = {found[:2] for found in index.find(texts)}
    monkeypatch.setattr(decontamination.Items, "_held", lambda *_: iter(()))
    alone = {found[:2] for found in index.find(texts)}
    assert len(both) > 90 and alone <= both and len(alone) >= 0.95 * len(both)


def test_benchmark_items_are_found_where_they_are(spark):
    items = _sentences(20, 60, 7) + ["too short", None, ""]
    prose = _sentences(10, 120, 8)
    edited = items[3].split()
    edited[30] = "other"
    texts = [*prose, f"{prose[0]} {items[0].upper()} {prose[1]}", items[1], f"{prose[2]} {' '.join(edited)}", None, "", "too short", items[4][:150]]
    docs = spark.createDataFrame([(k, t, 1.0, "x") for k, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(k, t) for k, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert set(found) == {(10, 0), (11, 1), (12, 3)}
    assert found[10, 0].first_word == 120 and found[10, 0].similarity == pytest.approx(1)
    assert {r.doc_id for r in docs.where(decontamination.holds_benchmark(F.col("text"), benchmark)).collect()} == {10, 11, 12}
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_long_items_are_found_without_their_ends():
    items, prose = _sentences(6, 1000, 9), _sentences(6, 100, 10)
    cut = [f"{before} {' '.join(item.split()[50:-50])} {before}" for item, before in zip(items, prose, strict=True)]
    changed = items[0].split()
    for k in range(9, 1000, 60):
        changed[k] = "other"
    changed[0] = changed[-1] = "other"
    index = decontamination.Items(list(range(6)), items)
    found = index.find([*cut, None, "", " ".join(changed), *prose])
    assert sorted((text, item) for text, item, *_ in found) == [*((k, k) for k in range(6)), (8, 0)]
    assert all(alike == pytest.approx(896 / 1096, abs=0.01) and first == 50 for text, _, alike, first in found if text < 6)


def test_words_ignore_case_and_punctuation_in_pieces_of_any_size(monkeypatch):
    texts = ["The, cat!  sat", None, "", "the CAT sat on été", "--- ***", "ÉTÉ"]
    whole, ends = hashed_words(texts)
    assert ends.tolist() == [3, 3, 3, 8, 8, 9] and (whole[:3] == whole[3:6]).all() and whole[7] == whole[8]
    monkeypatch.setattr("vitrine.llm.words.PIECE", 8)
    assert (hashed_words(texts)[0] == whole).all()
