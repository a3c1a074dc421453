"""Merkle manifests and proofs against trees built plainly in memory."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import merkle

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The levels of a tree from its leaves up to the root."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([H(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def plain_proof(levels, place):
    found = []
    for level in levels[:-1]:
        beside = level[place ^ 1] if place ^ 1 < len(level) else ""
        found.append((beside, "") if place % 2 else ("", beside))
        place //= 2
    return found


@pytest.fixture
def short_bands(monkeypatch):
    """Stretches of eight leaves, so that small trees have several bands."""
    monkeypatch.setattr(merkle, "LEVELS", 3)


def rows_of(sizes):
    return [(group, 7 * i, H(str(group), str(i)), "x") for group, n in sizes.items() for i in range(n)]


def test_proofs_equal_those_of_plain_trees(spark, short_bands):
    sizes = {None: 5, "": 1, "b": 150, "a": 64, "ä": 9, "Z": 8}
    leaves = spark.createDataFrame(rows_of(sizes)[::-1], "lang string, key long, leaf string, note string")
    got = {(r.lang, r.key): r for r in merkle.manifest(leaves, "lang").withColumn(
        "folded", merkle.fold(F.col("leaf"), F.col("before"), F.col("after"))).collect()}
    trees = {g: plain_tree([H(str(g), str(i)) for i in range(n)]) for g, n in sizes.items()}
    names = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    top = plain_tree([trees[g][-1][0] for g in names])
    assert len(got) == sum(sizes.values())
    for (group, key), row in got.items():
        want = plain_proof(trees[group], key // 7) + plain_proof(top, names.index(group))
        assert list(zip(row.before, row.after)) == want and row.note == "x"
        assert (row.subroot, row.root, row.folded) == (trees[group][-1][0], top[-1][0], top[-1][0])


def test_proofs_of_some_leaves_fetch_the_fewest_nodes(spark, short_bands):
    leaves = spark.createDataFrame(rows_of({"a": 77}), "tree string, key long, leaf string, note string")
    forest, tree = merkle.build(leaves), plain_tree([H("a", str(i)) for i in range(77)])
    wanted = [0, 1, 5, 40, 76]
    got = {r.key // 7: r for r in merkle.prove(forest, F.col("key").isin([7 * i for i in wanted])).collect()}
    assert sorted(got) == wanted
    assert all(list(zip(r.before, r.after)) == plain_proof(tree, i) for i, r in got.items())


def test_missing_nodes_are_those_that_no_wanted_leaf_leads_to():
    assert merkle.missing_nodes(np.array([0, 1, 2, 3]), 8) == [(2, 1)]
    assert merkle.missing_nodes(np.array([2, 5]), 7) == [(0, 3), (0, 4), (1, 0), (1, 3)]
    assert merkle.missing_nodes(np.array([6]), 7) == [(1, 2), (2, 0)] and merkle.missing_nodes(np.array([0]), 1) == []


def test_odd_tables(spark):
    schema = "lang string, key long, leaf string"
    assert merkle.manifest(spark.createDataFrame([], schema), "lang").count() == 0
    (one,) = merkle.manifest(spark.createDataFrame([(None, None, "f")], schema), "lang").collect()
    assert (one.subroot, one.root, one.before) == ("f", "f", [])
    twice = merkle.manifest(spark.createDataFrame([("a", 1, "f")] * 3, schema), "lang").collect()
    assert [r.root for r in twice] == [H(H("f", "f"), H("f"))] * 3


def test_leaf_digests_tell_null_from_empty(spark):
    rows = spark.createDataFrame([(1, "é"), (None, ""), (2, None)], "a int, b string")
    got = [r[0] for r in rows.select(merkle.leaf_digest([F.col("a"), F.col("b")])).collect()]
    assert got == [H("1:12:é"), H("-0:"), H("1:2-")]
