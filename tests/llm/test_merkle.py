"""The Merkle manifest against a plain tree built level by level."""

import hashlib

import pytest
from pyspark.sql import functions as F

from vitrine.llm import merkle


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hash(*below[k:k + 2]) for k in range(0, len(below), 2)])
    return levels


def _siblings(levels, leaf):
    found = ""
    for level in levels[:-1]:
        found += "".join(level[k] for k in [leaf ^ 1] if k < len(level))
        leaf //= 2
    return found


def _leaf(row):
    return _hash(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in row])


def _expected(rows):
    """Root, and per leaf digest the digests beside its way up."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_levels([leaf for *_, leaf in sorted((r[0] is not None, r[0] or 0, _leaf(r)) for r in groups[g])]) for g in names]
    top = _levels([tree[-1][0] for tree in trees])
    beside = {leaf: _siblings(tree, k) + _siblings(top, g) for g, tree in enumerate(trees) for k, leaf in enumerate(tree[0])}
    return top[-1][0], beside


@pytest.mark.parametrize("levels", [12, 2])
def test_proofs_equal_a_plain_tree(spark, levels):
    rows = [(k * 7 % 101, "hot" if k % 3 else f"g{k % 21}", "é" * (k % 5)) for k in range(101)]
    rows += [(500, None, None), (None, "hot", ""), (501, "", "alone"), rows[4]]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", merkle.row_digest("doc_id", "lang", "text"))
    got = merkle.row_proofs(table.withColumns({"root": F.lit(1), "rank": F.lit(2)}), "leaf", levels=levels).withColumn("folded", merkle.folded_root("leaf", "sides", "siblings")).collect()
    root, beside = _expected(rows)
    assert len(got) == len(rows)
    assert {r.root for r in got} == {r.folded for r in got} == {root}
    assert {r.leaf for r in got} == set(map(_leaf, rows)) and all(r["rank"] == 2 for r in got)
    once = [r for r in got if rows.count((r.doc_id, r.lang, r.text)) == 1]
    assert len(once) == len(rows) - 2 and all(r.siblings == beside[r.leaf] for r in once)


def test_a_changed_row_leads_to_another_root(spark):
    table = spark.range(9).select(F.col("id").alias("doc_id"), F.lit("x").alias("lang")).withColumn("leaf", merkle.row_digest("doc_id", "lang"))
    changed = merkle.row_proofs(table, "leaf").withColumn("folded", merkle.folded_root(F.sha2(F.col("leaf").cast("binary"), 256), "sides", "siblings"))
    assert changed.where("folded = root").count() == 0


def test_places_are_gapless_and_empty_tables_have_no_root(spark, tmp_path):
    for leaves in (1, 2, 5, 8, 13):
        levels = (leaves - 1).bit_length()
        places = [merkle.place(h, k, leaves) for h in range(levels + 1) for k in range(-(-leaves // 2**h))]
        assert sorted(places) == list(range(len(merkle.append_nodes(["x"] * leaves, levels))))
    empty = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert merkle.row_proofs(empty, "leaf", path=str(tmp_path / "log")).count() == 0
    assert merkle.read_log(spark, str(tmp_path / "log")).root() is None
