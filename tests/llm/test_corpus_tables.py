"""Mixing, sharding, URL filters, secret scans and toxicity on small rows made for the tests."""

import math

import numpy as np
from pyspark.sql import functions as F

from vitrine.llm import mixing, secret_findings, sharding, toxicity, url_filters


def _docs(spark, count=600):
    rows = [(k, " ".join(["word"] * (1 + k * 7 % 50)), None if k % 10 == 0 else f"s{k % 3}" if k % 2 else "hot") for k in range(count)]
    return spark.createDataFrame([*rows, (count, None, "s1"), (count + 1, "", None), rows[5]], "doc_id long, text string, source string")


def test_targets_fill_up_to_twice_the_source(spark):
    sizes = {"a": 100, "b": 1000, "c": 10, None: 300}
    weights = dict(zip(["a", "b", "c", None], [3, 1, 2, 3], strict=True))
    got = {r.source: r.target for r in mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    left, want = 1.5 * sum(sizes.values()), {}
    while True:
        open_ = [s for s in sizes if s not in want]
        level = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if level * weights[s] > 2 * sizes[s]]
        if not full:
            want |= {s: level * weights[s] for s in open_}
            break
        for s in full:
            want[s] = 2.0 * sizes[s]
            left -= want[s]
    assert all(math.isclose(got[s], want[s]) for s in sizes)


def test_mix_comes_near_targets_and_repeats(spark):
    docs = _docs(spark)
    got = mixing.mix_table(docs).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_table(docs.repartition(5)).collect()))
    sizes = {}
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size)
        sizes.setdefault((r.source_size, r.target), []).append(r.taken)
    assert all(abs(sum(taken) - target) <= 50 for (_, target), taken in sizes.items())
    rows = mixing.mix_documents(docs)
    assert rows.columns == docs.columns
    assert rows.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r.taken for r in got)
    assert mixing.mix_table(docs.limit(0)).count() == 0


def test_word_count_splits_at_ascii_space_only(spark):
    texts = [("a b\u00a0c\x0bd",), ("  ",), (None,), ("\x1cx",)]
    assert [r[0] for r in spark.createDataFrame(texts, "t string").select(mixing.word_count(F.col("t"))).collect()] == [3, 0, 0, 1]


def test_shards_are_even_gapless_and_random(spark):
    docs = spark.range(0, 5003, 1, 7).withColumn("shard", F.lit("old")).withColumn("part", F.lit(None).cast("string"))
    rows = sharding.shard_documents(docs, 40, seed=3).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 5003 and sorted({len(s) for s in slots.values()}) == [125, 126]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert abs(np.corrcoef([r.id for r in rows], [r.shard for r in rows])[0, 1]) < 0.06
    assert abs(np.corrcoef([r.id for r in rows], [r.slot for r in rows])[0, 1]) < 0.06
    assert sharding.shard_documents(docs.limit(0), 4).count() == 0
    assert sharding.shard_documents(docs.limit(2), 4).count() == 2


def test_small_matrix_deals_neighbouring_partitions_together(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CELLS", 12)
    rows = sharding.shard_documents(spark.range(0, 100, 1, 9), 4).collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(s, k) for s in range(4) for k in range(25)]


def test_dealing_matrix_keeps_both_sums():
    matrix = sharding.dealing_matrix([10, 0, 3 * 10**9, 7], 3)
    assert matrix.sum(axis=1).tolist() == [10, 0, 3 * 10**9, 7] and np.ptp(matrix.sum(axis=0)) <= 1 and matrix.min() >= 0


RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "com", "/de/")]


def test_urls_are_parsed_and_judged(spark):
    urls = [("HTTP://A.Example.ORG/es/1?x#y", "a.example.org", "/es/1", "example.org/es/", "block"), ("http://x.org/a", "x.org", "/a", "org/", "allow"),
            ("http://xorg", "xorg", "", None, None), ("x.org/a", "", "", None, None), (None, "", "", None, None),
            ("a://b://c", "b:", "//c", None, None), ("http://com/de/x", "com", "/de/x", "com/de/", "block"), ("http://É.org?q", "É.org", "", None, None)]
    pages = [(k, u[0], "x") for k, u in enumerate(urls)]
    sections = (("a.com", "de"), ("b.com", "de"), ("a.net", "de"), ("x.org", "en"), ("a.net", "en"))
    pages += [(100 + k, "http://{}/{}/{}".format(*sections[k % 5], k), "x") for k in range(300)]
    got = url_filters.url_verdicts(spark.createDataFrame(pages, "page_id long, url string, verdict string"), RULES).collect()
    first = {r.page_id: r for r in got if r.page_id < 100}
    for k, (_, host, path, rule, verdict) in enumerate(urls):
        assert (first[k].host, first[k].path, first[k].rule) == (host, path, rule) and verdict in (None, first[k].verdict)
    learned = {(r.template, r.verdict) for r in got if r.host == "a.net"}
    assert len(got) == len(pages) and learned == {("/de/*", "block"), ("/en/*", "allow")}
    assert url_filters.url_verdicts(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def test_templates_without_rules_go_by_other_hosts(spark):
    # a.com has more blocked than allowed pages, and none of its /en/ pages has a rule
    sizes = {("a.com", "de"): 60, ("a.com", "fr"): 30, ("a.com", "en"): 40, ("x.org", "en"): 50, ("x.org", "de"): 30}
    urls = [f"http://{host}/{section}/{k}" for (host, section), n in sizes.items() for k in range(n)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filters.url_verdicts(pages, [*RULES, ("allow", "com", "/fr/")]).where("host = 'a.com'").collect()
    assert len(got) == 130 and {(r.template, r.verdict) for r in got} == {("/de/*", "block"), ("/fr/*", "allow"), ("/en/*", "allow")}


def test_alike_branches_are_merged_at_every_level(spark):
    counts = [("/a/x", 30, 30), ("/a/y", 30, 0), ("/a/z", 5, 5), ("/b/x", 40, 20), ("/b/y", 40, 22), ("", 0, 0)]
    rows = spark.createDataFrame([("h", t, n + 1, n, float(bad)) for t, n, bad in counts], "host string, template string, n long, judged long, bad double")
    got = {r.template: (r.judged, r.bad) for r in url_filters._merged(rows).collect()}
    assert got == {"/a/x": (30, 30), "/a/y": (30, 0), "/a/z": (5, 5), "/b/x": (145, 77), "/b/y": (145, 77), "": (0, 0)}


def test_forest_removes_false_positives(spark):
    # credentials and card numbers made up for this test
    draw = np.random.default_rng(0)
    key = lambda: "".join(draw.choice(list("0123456789abcdef"), 24))
    card = lambda: "".join(draw.choice(list("0123456789"), 16))
    rows = [(k, f"the password={key()}x1 and paid with {card()} for it", "a") for k in range(120)] + [(200, None, "a"), (201, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secret_findings.candidates(docs)
    assert {(r.before, r.after) for r in found.select("before", "after").distinct().collect()} == {("password", "and"), ("with", "for")}
    labels = found.where("doc_id < 60").select("doc_id", "finding", (F.col("before") == "password").cast("int").alias("label"))
    held = secret_findings.secret_findings(docs, labels).where("doc_id >= 60").collect()
    assert len(held) == 120 and all(r.secret == (r.before == "password") for r in held)
    assert secret_findings.secret_findings(docs, labels.limit(0)).where("not secret").count() == 0


def test_short_and_broken_up_secrets_are_candidates(spark):
    # credentials made up for this test
    texts = {
        "password=hunter2": ["hunter2"], "my password is correct!horse.battery$, ok": ["correct!horse.battery$"],
        '{"password":"p@ss.w0rd!","api_key":"abcdefghijklmnop"}': ["p@ss.w0rd!", "abcdefghijklmnop"],
        "see https://a.example/x?token=qwerty!uiop&key=zxcvbnm.": ["qwerty!uiop", "zxcvbnm"],
        "the token Zebra-Crossing and 0123456789abcdef0123": ["Zebra-Crossing", "0123456789abcdef0123"],
        "a keyboard with plain words": [], "token=" + "x!" * 50_000: ["x!" * 50_000],
    }
    docs = spark.createDataFrame([(k, text, "a") for k, text in enumerate(texts)], "doc_id long, text string, source string")
    found = {k: [] for k in range(len(texts))}
    for row in secret_findings.candidates(docs).collect():
        found[row.doc_id].append(row.finding)
    assert list(found.values()) == list(texts.values())


def test_toxicity_on_held_out_rows(spark):
    draw = np.random.default_rng(1)
    # the harmful words are invented for this test
    rows, labels = [], []
    for k in range(900):
        words = [f"w{n}" for n in draw.integers(0, 400, 60)]
        if k % 8 == 0:
            words[5:9] = [["grubble", "snarfed", "blorpish", "vexling"][n] for n in draw.integers(0, 4, 4)]
        rows.append((k, " ".join(words), 0.1))
        labels.append((k, None if k == 3 else int(k % 8 == 0)))
    docs = spark.createDataFrame([*rows, (1000, None, 0.0), (1001, "", 0.0), (None, "grubble snarfed", 0.0)], "doc_id long, text string, score double")
    got = toxicity.toxicity_scores(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(got) == 903 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.predicted != (r.doc_id % 8 == 0) for r in got if r.held_out and r.doc_id < 900) <= 3
    none = toxicity.toxicity_scores(docs, spark.createDataFrame([], "doc_id long, toxic int")).select("score").distinct().collect()
    assert [r.score for r in none] == [0.5]


def test_nearest_examples_equal_brute_force():
    draw = np.random.default_rng(2)
    vectors = []
    for _ in range(700):
        terms = np.unique(draw.integers(0, 40, draw.integers(0, 6)))
        vectors.append((terms, draw.integers(1, 4, len(terms))))
    index = toxicity.ExampleIndex(vectors, draw.integers(0, 2, 700), draw.random(40) + 0.5)
    dense = np.zeros((700, 40))
    for row, vector in zip(dense, vectors, strict=True):
        terms, values = index.unit(*vector)
        row[terms] = values
    for vector in vectors[:60]:
        if len(vector[0]):
            terms, values = index.unit(*vector)
            exact = np.sort(dense[:, terms] @ values)[::-1][:toxicity.NEIGHBOURS]
            assert np.allclose(index.nearest(terms, values)[1], exact[exact > 0])


def test_a_copy_of_a_toxic_text_of_rare_words_is_found(spark):
    draw = np.random.default_rng(7)
    # the harmful words are invented for this test
    texts = [" ".join(f"w{n}" for n in draw.integers(0, 400, 60)) for _ in range(400)]
    texts = [f"{text} grubble snarfed" if k % 8 == 0 else text for k, text in enumerate(texts)]
    rare = " ".join(f"r{n}x" for n in range(50))
    held = {r.id for r in spark.range(1000, 1040).where(toxicity.is_held_out(F.col("id"))).collect()}
    odd = min({*range(1000, 1040)} - held)
    copies = {min(held): rare, max(held): rare.replace("r7x", "w1").replace("r9x", "w2")}
    docs = spark.createDataFrame([*enumerate(texts), (odd, rare), *copies.items()], "doc_id long, text string")
    labels = spark.createDataFrame([*((k, int(k % 8 == 0)) for k in range(400)), (odd, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert all(got[k].predicted == 1 and got[k].neighbours == 1 for k in copies)
    assert not any(got[k].predicted for k in range(400) if k % 8)


def test_near_whole_texts_equal_brute_force():
    draw = np.random.default_rng(4)
    texts = [draw.zipf(1.3, 60).astype(np.uint64) % 5000 for _ in range(300)]
    texts += [np.concatenate([t[:k], t[:60 - k]]) for t, k in zip(texts[:60], range(60), strict=True)]
    index = toxicity.WholeTexts([np.unique(t, return_counts=True) for t in texts[:300]], np.zeros(300))
    dense = np.zeros((len(texts), 5001))
    for row, text in zip(dense, texts, strict=True):
        terms, counts = np.unique(text, return_counts=True)
        held = np.array([sum(t in other for other in texts[:300]) for t in terms])
        row[terms.astype(int)] = (1 + np.log(counts)) * (np.log(301 / (1 + held)) + 1)
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    for text, row in zip(texts, dense, strict=True):
        near, cosines = index.cosines(*np.unique(text, return_counts=True))
        exact = dense[:300] @ row
        assert near.tolist() == np.flatnonzero(exact >= toxicity.NEAR).tolist() and np.allclose(cosines, exact[near])
