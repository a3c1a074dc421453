"""Near-duplicate join on word n-grams with Bayesian pruning of candidates.

Two texts are linked when the Jaccard similarity of their sets of five-word runs
is at least 0.8.

1. Every text gets ``BANDS`` x ``ROWS`` MinHash values. Texts with equal sets form one
   class, and from then on its least id stands for all copies.
2. Classes that agree in a whole band share a bucket. Buckets with the same members
   are checked once. A large bucket is dealt into tiles, each pairing two of its
   parts, so no task holds more than ``2 x TILE`` classes however large a group is.
3. In a tile the MinHash values of each pair are compared a few at a time. A pair is
   dropped as soon as the posterior probability of reaching the threshold falls below
   ``tolerance``.
4. What is left is verified on the texts. A tile returns a count of links for each
   class and its local groups, never the pairs.

A pair with a similarity of exactly 0.8 is missed by all bands with a probability of
about 3 in 100,000, a closer pair far less often.

Defined results: texts without words (NULL too) have no links and are each a group of
their own. A text of fewer than five words is one run. Links count documents, so
every copy counts. Rows that repeat an id count as documents too. Other columns are
not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bloom import may_be_in
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.storage import stored
from ledgerlens.llm.texts import WordValues, gram_hashes, in_chunks, sorted_groups, text_slices, word_hashes

BANDS, ROWS = 20, 4
TILE = 512
FILTER_BLOCKS = 1 << 16  # half a megabyte
STEP = 16  # MinHash values compared at a time
TILE_KEY = ["band", "bucket", "part_a", "part_b"]


def _grams(texts: list[str], table: WordValues, size: int) -> Iterator[np.ndarray]:
    """The sorted set of hashed word runs of each text."""
    indexes, values = table.lookup([t.split() for t in texts])
    for index in indexes:
        yield np.unique(gram_hashes(values[index], size))


def _min_hashes(grams: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """16 bits of the least value under each hash function."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 2048):
        least = np.minimum(least, (factors[:, None] * short[None, at:at + 2048] + shifts[:, None]).min(1))
    return ((least * np.uint32(0x85EBCA6B)) >> np.uint32(16)).astype(np.uint16)


def _sketches(texts: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """id, a hash of the set of runs, and the bands of MinHash values of every text with words."""
    draw = np.random.default_rng(7)
    factors = draw.integers(0, 2 ** 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(0, 2 ** 32, BANDS * ROWS, np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordValues(word_hashes, limit=100_000)
        for batch in text_slices(batches, "text"):
            hashes, bands = [], []
            for grams in _grams([t or "" for t in batch.column("text").to_pylist()], table, size):
                mixed = grams * np.uint64(0xD6E8FEB86659FD93)
                mixed ^= mixed >> np.uint64(29)
                total = (mixed * np.uint64(0xC2B2AE3D27D4EB4F)).sum(dtype=np.uint64) + np.uint64(len(grams))
                hashes.append(int(total.astype(np.int64)) if len(grams) else None)
                bands.append(_min_hashes(grams, factors, shifts).view(np.int64) if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(hashes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "set_hash", "bands"])

    return texts.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        run, "id long, set_hash long, bands array<long>")


def least_matches(threshold: float, tolerance: float) -> np.ndarray:
    """For each number of compared values the fewest matches that keep a pair.

    With m of n values equal and no prior knowledge, the similarity follows a Beta
    distribution with m + 1 and n - m + 1; a pair stays while the chance of reaching
    the threshold is at least ``tolerance``.
    """
    s = (np.arange(2000) + 0.5) / 2000
    out = np.zeros(BANDS * ROWS + 1, np.int64)
    for n in range(1, BANDS * ROWS + 1):
        for m in range(n + 1):
            density = np.exp(m * np.log(s) + (n - m) * np.log(1 - s) - n * np.log(n + 1))
            if density[s >= threshold].sum() >= tolerance * density.sum():
                break
        out[n] = m
    return out


def _tiles(classes: DataFrame) -> DataFrame:
    """A row for each class in each tile that it takes part in."""
    entries = classes.select("id", F.posexplode("bands").alias("band", "bucket"))
    members = [F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"members_{i}") for i in (1, 2)]
    buckets = (entries.groupBy("band", "bucket").agg(F.count("*").alias("size"), *members).where("size > 1")
               .groupBy("size", "members_1", "members_2")
               .agg(F.min("band").alias("band"), F.min_by("bucket", "band").alias("bucket"))
               .select("band", "bucket", F.ceil(F.col("size") / TILE).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("id", F.lit(3)), F.col("parts")).cast("int")
    return (entries.join(buckets, ["band", "bucket"]).withColumn("part", part)
            .select("id", "band", "bucket", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
            .select("id", "band", "bucket", "part", F.least("part", "other").alias("part_a"),
                    F.greatest("part", "other").alias("part_b")))


def _dealt(rows: DataFrame) -> DataFrame:
    return rows.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY)


def _pruned(tiles: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """The classes of each tile that still have possible partners, with the greater ones of these."""
    needed = least_matches(threshold, tolerance)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple] = []
        for tile in sorted_groups(batches, TILE_KEY):
            if len(tile) < 2:
                continue
            key = tuple(tile[c].iloc[0] for c in TILE_KEY)
            ids, parts = tile["id"].to_numpy(), tile["part"].to_numpy()
            bands = np.stack(tile["bands"].to_numpy())
            a, b = np.nonzero(ids[:, None] < ids[None, :])
            if key[2] != key[3]:  # pairs within a part belong to the part's own tile
                across = parts[a] != parts[b]
                a, b = a[across], b[across]
            for band in range(key[0]):  # a pair belongs to the first band in which it agrees
                apart = bands[a, band] != bands[b, band]
                a, b = a[apart], b[apart]
            values, matches = bands.view(np.uint16), np.zeros(len(a), np.int64)
            for at in range(0, BANDS * ROWS, STEP):
                matches += (values[a, at:at + STEP] == values[b, at:at + STEP]).sum(1)
                stay = matches >= needed[at + STEP]
                a, b, matches = a[stay], b[stay], matches[stay]
            order = np.argsort(a, kind="stable")
            a, b = a[order], b[order]
            for i in np.union1d(a, b):
                partners = ids[b[np.searchsorted(a, i):np.searchsorted(a, i, "right")]]
                found.append((*key, ids[i], partners.astype(np.int64).tobytes()))
            if len(found) > 20_000:
                yield pd.DataFrame(found, columns=[*TILE_KEY, "id", "partners"])
                found = []
        yield pd.DataFrame(found, columns=[*TILE_KEY, "id", "partners"])

    return _dealt(tiles).mapInPandas(
        run, "band int, bucket long, part_a int, part_b int, id long, partners binary")


def _similar(grams: list[np.ndarray]) -> np.ndarray:
    """Jaccard similarity of every two sets."""
    sizes = np.array([len(g) for g in grams])
    every, column = np.unique(np.concatenate(grams), return_inverse=True)
    row = np.repeat(np.arange(len(grams)), sizes)
    shared = np.bincount(column)[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    row, order = row[shared], np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(grams), len(grams)), np.float32)
    for at in range(0, int(column.max(initial=-1)) + 1, 4096):
        low, high = np.searchsorted(column, [at, at + 4096])
        block = np.zeros((len(grams), 4096), np.float32)
        block[row[low:high], column[low:high] - at] = 1
        both += block @ block.T
    return both / np.maximum(sizes[:, None] + sizes[None, :] - both, 1)


def _verified(candidates: DataFrame, size: int, threshold: float) -> DataFrame:
    """For each class of a tile the documents it links to there and the least class of its local group."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = WordValues(word_hashes, limit=100_000)
        for tile in sorted_groups(batches, TILE_KEY):
            tile = tile.sort_values("id")
            ids, copies = tile["id"].to_numpy(), tile["copies"].to_numpy()
            grams = [g for chunk in in_chunks(tile["text"]) for g in _grams(chunk, table, size)]
            partners = [np.searchsorted(ids, np.frombuffer(p, np.int64)) for p in tile["partners"]]
            wanted = np.zeros((len(ids), len(ids)), bool)
            wanted[np.repeat(np.arange(len(ids)), [len(p) for p in partners]), np.concatenate(partners)] = True
            linked = (wanted | wanted.T) & (_similar(grams) >= threshold - 1e-6)
            group = np.arange(len(ids))
            while True:
                least = np.minimum(group, np.where(linked, group[None, :], len(ids)).min(1))
                if (least == group).all():
                    break
                group = least
            yield pd.DataFrame({"id": ids, "links": linked @ copies, "root": ids[group]})

    return _dealt(candidates).mapInPandas(run, "id long, links long, root long")


def join_near_duplicates(texts: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                         threshold: float = 0.8, tolerance: float = 1e-5) -> DataFrame:
    """``key``, ``class_id`` (the least id of its group) and ``links`` (documents it is similar to)."""
    sketches = stored(_sketches(texts, key, text, size), "sketches")
    copies = sketches.where("set_hash is not null").groupBy("set_hash").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"))
    classes = stored(sketches.join(copies, ["set_hash", "id"]).dropDuplicates(["id"]), "classes")
    tiles = _tiles(classes).join(classes.select("id", "bands"), "id")
    candidates = stored(_pruned(tiles, threshold, tolerance), "candidates")
    # The filter keeps most other texts out of the shuffle that the join needs.
    wanted = candidates.select("id").distinct()
    words = (texts.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
             .where(may_be_in(["id"], wanted, ["id"], FILTER_BLOCKS))
             .join(wanted, "id").dropDuplicates(["id"]))
    links = stored(_verified(candidates.join(words, "id").join(classes.select("id", "copies"), "id"),
                             size, threshold), "links")
    roots = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = (classes.select("set_hash", "id", "copies")
             .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(roots.withColumnRenamed("node", "id"), "id", "left")
             .select("set_hash", F.coalesce("root", "id").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (sketches.select(F.col("id").alias(key), "set_hash").join(found, "set_hash", "left")
            .select(key, F.coalesce("class_id", key).alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")))
