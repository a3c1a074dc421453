"""A Merkle manifest of a dataset, and proofs that rows belong to it.

Every row is a leaf: a SHA-256 over its values. The leaves of a group form a tree in key
order: every two neighbours become the digest of both, a last single one the digest of
itself, until one is left. The groups' roots form the top tree in the same way. So one
digest stands for the dataset, and a row with its proof can be checked without the others.

Proofs are made for many leaves at once. A leaf partition is a stretch of up to
2^``LEVELS`` places of a tree. For all wanted leaves in it together it names the fewest
nodes that they can't derive themselves, fetches those once, derives the nodes shared by
several proofs, and writes out each proof.

Trees are built in bands of ``LEVELS`` levels, each band from small stretches, so no task
or driver holds a tree.

Defined results: NULL values have a sign of their own. NULL keys and the NULL group come
first. Rows with equal keys are ordered by their leaves; repeated rows are leaves of their
own. An empty table has no rows. A single leaf is its tree's root.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ledgerlens.llm.storage import stored

LEVELS = 12
NODE = "tree string, level int, place long, width long, digest string"


def leaf_digest(values: Iterable[Column]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes before it; NULL is ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(F.arrays_zip(before.alias("before"), after.alias("after")), leaf, lambda node, step: F.sha2(
        F.concat(step["before"], node, step["after"]), 256))


@dataclass(frozen=True)
class Forest:
    """The leaves with their places, the nodes above them by band, and each tree's root."""

    leaves: DataFrame
    bands: list[DataFrame]
    roots: DataFrame


def _placed(leaves: DataFrame) -> DataFrame:
    """``place`` of each leaf in its tree and the tree's ``width``, without one task seeing a tree."""
    order = ["tree", "key", "leaf", "tie"]  # the tie spreads repeated rows
    rows = stored(leaves.withColumn("tie", F.monotonically_increasing_id()), "leaves")
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie")
                  .withColumn("at", F.monotonically_increasing_id()), "sorted-leaves")
    part = F.shiftright("at", 33)  # the partition's number
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # A row for each tree of each partition.
    slices = stored(rows.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
                    .select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                            F.sum("n").over(whole).alias("width")), "slices")
    return (rows.withColumn("part", part).join(slices, ["tree", "part"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift"))


def _parents(digests: list[str]) -> list[str]:
    return [sha256("".join(digests[i:i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]


def _band(nodes: DataFrame) -> DataFrame:
    """The next ``LEVELS`` levels above ``nodes``, from stretches that share the band's top node."""

    def climb(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        first, width, level = int(rows["place"].iloc[0]), int(rows["width"].iloc[0]), int(rows["level"].iloc[0])
        digests, found = rows["digest"].tolist(), []
        for step in range(1, LEVELS + 1):
            if width == 1:
                break
            digests, first, width = _parents(digests), first >> 1, (width + 1) >> 1
            found.append(pd.DataFrame({"tree": rows["tree"].iloc[0], "level": level + step, "place": np.arange(
                first, first + len(digests)), "width": width, "digest": digests}))
        return pd.concat(found)

    return nodes.where("width > 1").groupBy("tree", F.shiftright("place", LEVELS)).applyInPandas(climb, NODE)


def build(leaves: DataFrame) -> Forest:
    """Trees over ``leaves`` with columns tree (not NULL), key and leaf; other columns are kept."""
    placed = stored(_placed(leaves), "placed-leaves")
    nodes = placed.select("tree", F.lit(0).alias("level"), "place", "width", F.col("leaf").alias("digest"))
    width, bands, roots = placed.agg(F.max("width")).first()[0] or 0, [], nodes.where("width = 1")
    while width > 1:
        bands.append(stored(_band(nodes), "nodes"))
        roots = roots.union(bands[-1].where("width = 1"))
        nodes = bands[-1].where(F.col("level") == LEVELS * len(bands))
        width = -(-width >> LEVELS)
    return Forest(placed, bands, roots.select("tree", F.col("digest").alias("root")))


def missing_nodes(places: np.ndarray, width: int) -> list[tuple[int, int]]:
    """(level, place) of the fewest nodes that lead from the leaves at ``places`` to the root."""
    places, found, level = np.unique(places), [], 0
    while width > 1:
        beside = places ^ 1
        found += [(level, int(p)) for p in beside[(beside < width) & ~np.isin(beside, places)]]
        places, width, level = np.unique(places >> 1), (width + 1) >> 1, level + 1
    return found


def expand(places: np.ndarray, leaves: list[str], width: int, fetched: dict[tuple[int, int], str]) -> tuple[list, list]:
    """For each leaf the digests before and after it on every level ('' for none)."""
    before, after = [], []
    own, first = np.unique(places, return_index=True)
    known, level = dict(zip(own.tolist(), (leaves[i] for i in first))), 0
    way = np.searchsorted(own, places)  # each leaf's node among those of the level
    while width > 1:
        known |= {p: digest for (at, p), digest in fetched.items() if at == level}
        beside = np.array([known.get(p ^ 1, "") for p in own.tolist()], object)
        odd = (own & 1).astype(bool)
        before.append(np.where(odd, beside, "")[way])
        after.append(np.where(odd, "", beside)[way])
        above, up = np.unique(own >> 1, return_inverse=True)
        known = {p: sha256((known[2 * p] + known.get(2 * p + 1, "")).encode()).hexdigest() for p in above.tolist()}
        own, way, width, level = above, up[way], (width + 1) >> 1, level + 1
    if not before:
        return [[]] * len(places), [[]] * len(places)
    return list(np.stack(before, 1)), list(np.stack(after, 1))


def prove(forest: Forest, wanted: Column | None = None) -> DataFrame:
    """The wanted leaves (default: all) with their proofs: ``before`` and ``after`` on every level."""
    leaves = forest.leaves if wanted is None else forest.leaves.where(wanted)
    leaves = leaves.withColumn("part", F.shiftright("place", LEVELS))

    def name(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        nodes = missing_nodes(rows["place"].to_numpy(), int(rows["width"].iloc[0]))
        return pd.DataFrame(nodes, columns=["level", "place"]).assign(tree=key[0], part=key[1])

    needed = stored(leaves.select("tree", "part", "place", "width").groupBy("tree", "part").applyInPandas(
        name, "tree string, part long, level int, place long"), "missing-nodes")
    least = needed.agg(F.min("level")).first()[0]
    columns = ["tree", "level", "place", "digest"]
    nodes = forest.leaves.select("tree", F.lit(0).alias("level"), "place", F.col("leaf").alias("digest")).where(
        F.lit(least == 0))
    for i, band in enumerate(forest.bands):
        if least is not None and least <= LEVELS * (i + 1):  # lower bands aren't read
            nodes = nodes.union(band.select(*columns))
    fetched = needed.join(nodes, ["tree", "level", "place"])

    def write(rows: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
        if len(rows):
            nodes = dict(zip(zip(fetched["level"], fetched["place"]), fetched["digest"]))
            proofs = expand(rows["place"].to_numpy(), rows["leaf"].tolist(), int(rows["width"].iloc[0]), nodes)
            rows = rows.assign(before=proofs[0], after=proofs[1])
        return rows.reindex(columns=names)

    proof = ArrayType(StringType())
    schema = leaves.drop("part", "place", "width").schema.add("before", proof).add("after", proof)
    names = schema.names
    return leaves.groupBy("tree", "part").cogroup(fetched.groupBy("tree", "part")).applyInPandas(write, schema)


def manifest(leaves: DataFrame, group: str) -> DataFrame:
    """``leaves`` (with columns key, leaf and ``group``) with ``subroot``, ``root`` and the whole proof.

    ``before`` and ``after`` lead from the leaf through its group's tree and the top tree.
    """
    # '' sorts before every name, so the NULL group comes first.
    forest = build(leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))))
    top = build(forest.roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf")))
    groups = stored(prove(top).join(top.roots, "tree").select(
        F.col("key").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("before").alias("top_before"),
        F.col("after").alias("top_after")), "groups")
    return (prove(forest).join(groups, "tree")
            .withColumn("before", F.concat("before", "top_before")).withColumn("after", F.concat("after", "top_after"))
            .drop("tree", "top_before", "top_after"))
