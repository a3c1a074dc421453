"""Exact top-k inner products, a block of vectors at a time.

Vectors lie in blocks, each a small forward index: its vectors as one matrix with
the greatest and least value of every dimension. For a query the sum over the
dimensions of the larger of query x greatest and query x least is a bound that no
vector of the block exceeds. Every query first scores the block with the greatest
bound, which gives it a k-th score; of the other blocks only those whose bound reaches
that score can hold a better vector, and only they are scored.

Queries travel in groups to the blocks they need, so neither side is broadcast or
gathered as a whole. Scores are whole numbers and exact.

Defined results: vectors that are NULL, empty or hold NULL or non-finite components
take no part. Vectors are compared only with those of equal length. Equal scores rank
by the smaller id. A query without other vectors has no rows. A row is never compared
with rows of its own id; of queries with the same id one is kept, and repeated rows count
once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

EXACT = 2.0 ** 53


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale x component) of a usable vector, NULL for others."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x.cast("double")) < F.lit(float("inf"))))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long")))


def _packed(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Blocks of about ``size`` vectors with like signs: number, dims, ids, matrix, greatest and least values."""
    signs = max(0, min(12, math.ceil(math.log2(max(vectors.count(), 1) / size))))
    like = F.aggregate(F.slice("v", 1, signs), F.lit(0), lambda code, x: code * 2 + (x >= 0).cast("int"))
    vectors = vectors.select("id", "v", F.size("v").alias("dims"), like.alias("code"))
    parts = vectors.groupBy("dims", "code").agg(F.ceil(F.count("*") / size).alias("parts"))
    dealt = vectors.join(F.broadcast(parts), ["dims", "code"]).withColumn(  # at most 4096 rows for each length
        "part", F.pmod(F.xxhash64("id"), F.col("parts")))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        ids, matrix = rows["id"].to_numpy(np.int64), np.stack(rows["v"].to_numpy()).astype(np.int64)
        if (np.diff(ids) == 0).any():  # repeated rows always meet in one block
            kept = np.unique(np.column_stack([ids, matrix]), axis=0, return_index=True)[1]
            ids, matrix = ids[kept], matrix[kept]
        return pd.DataFrame({
            "dims": [matrix.shape[1]], "ids": [ids.tobytes()], "matrix": [matrix.tobytes()],
            "most": [matrix.max(0).tobytes()], "least": [matrix.min(0).tobytes()],
            "number": [(int(rows["code"].iloc[0]) << 40) + int(rows["part"].iloc[0])]})

    return stored(dealt.groupBy("dims", "code", "part").applyInPandas(
        pack, "dims int, ids binary, matrix binary, most binary, least binary, number long"), name)


def _matrix(data: bytes, dims: int) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(-1, dims)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a x b^T, exact: in floating point while every sum stays a whole number there."""
    reach = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if reach < EXACT else a @ b.T


def _bounds(queries: np.ndarray, most: np.ndarray, least: np.ndarray) -> np.ndarray:
    """No vector of a block scores above its bound (queries x blocks)."""
    q = queries.astype(np.float64)
    return np.maximum(q, 0) @ most.T.astype(np.float64) + np.minimum(q, 0) @ least.T.astype(np.float64)


def _candidates(groups: DataFrame, summaries: DataFrame, known: DataFrame | None) -> DataFrame:
    """(dims, query group, block, queries): without ``known`` scores each query's best block of each
    shard, else every other block that may reach the query's k-th score."""
    pairs, first_pass = groups.join(summaries, "dims"), known is None
    if not first_pass:
        pairs = pairs.join(known, ["dims", "query_group"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                numbers = np.frombuffer(row.numbers, np.int64)
                bound = _bounds(_matrix(row.queries, row.dims), _matrix(row.mosts, row.dims),
                                _matrix(row.leasts, row.dims))
                if first_pass:
                    best = bound.argmax(1)
                    chosen = np.zeros(bound.shape, bool)
                    chosen[np.arange(len(best)), best] = True
                else:
                    first, reached = np.frombuffer(row.first, np.int64), np.frombuffer(row.reached, np.float64)
                    # The slack covers rounding of very large bounds.
                    chosen = (bound * (1 + 1e-12 * np.sign(bound)) + 1e-6 >= reached[:, None]) & (
                        numbers[None, :] != first[:, None])
                used = np.flatnonzero(chosen.any(0))
                yield pd.DataFrame({
                    "dims": row.dims, "query_group": row.query_group, "number": numbers[used],
                    "places": [np.flatnonzero(chosen[:, b]).astype(np.int32).tobytes() for b in used],
                    "bounds": [bound[chosen[:, b], b].tobytes() for b in used]})

    return pairs.mapInPandas(run, "dims int, query_group long, number long, places binary, bounds binary")


def _scored(wanted: DataFrame, groups: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """The k best vectors of each wanted block for each of its queries."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                places, ids = np.frombuffer(row.places, np.int32), np.frombuffer(row.ids, np.int64)
                query_ids = np.frombuffer(row.query_ids, np.int64)[places]
                scores = _product(_matrix(row.queries, row.dims)[places], _matrix(row.matrix, row.dims))
                best = []
                for query, own in zip(query_ids, scores):
                    others = np.flatnonzero(ids != query)
                    if len(others) > k:  # all that tie with the k-th stay until the ids decide
                        kth = np.partition(own[others], len(others) - k)[len(others) - k]
                        others = others[own[others] >= kth]
                    best.append(others[np.lexsort((ids[others], -own[others]))][:k])
                found, at = [len(b) for b in best], np.concatenate(best)
                yield pd.DataFrame({
                    "dims": row.dims, "query_group": row.query_group, "place": np.repeat(places, found),
                    "number": row.number, "query_id": np.repeat(query_ids, found), "vec_id": ids[at],
                    "score": scores[np.repeat(np.arange(len(best)), found), at]})

    return (wanted.drop("bounds").join(groups, ["dims", "query_group"])
            .join(blocks.select("dims", "number", "ids", "matrix"), ["dims", "number"])
            .mapInPandas(run, "dims int, query_group long, place int, number long, query_id long, vec_id long, score long"))


def search(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding",
           scale: int = 1024, block: int = 4096, group: int = 1024, shard: int = 1024) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's k best vectors among all others."""
    numbers = (vectors.withColumn("_query", is_query)
               .select(F.col(key).cast("long").alias("id"), whole_numbers(F.col(vector), scale).alias("v"), "_query")
               .where("id is not null and v is not null"))
    blocks = _packed(numbers.select("id", "v"), block, "vector-blocks")
    queries = numbers.where("_query").groupBy("id").agg(F.max("v").alias("v"))
    groups = _packed(queries, group, "query-groups").select(
        "dims", F.col("number").alias("query_group"), F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"))

    def join_summaries(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        return pd.DataFrame({"dims": [int(rows["dims"].iloc[0])], "numbers": [rows["number"].to_numpy(np.int64).tobytes()],
                             "mosts": [b"".join(rows["most"])], "leasts": [b"".join(rows["least"])]})

    shards = blocks.groupBy("dims").agg(F.ceil(F.count("*") / shard).alias("shards"))
    summaries = (blocks.select("dims", "number", "most", "least").join(shards, "dims")
                 .withColumn("shard", F.pmod(F.xxhash64("number"), F.col("shards")))
                 .groupBy("dims", "shard").applyInPandas(
                     join_summaries, "dims int, numbers binary, mosts binary, leasts binary"))

    first = stored(_scored(_candidates(groups, summaries, None), groups, blocks, k), "first-scores")

    def reached(rows: pd.DataFrame) -> pd.DataFrame:
        """Each query's k-th score so far, and one block it has scored, in the order of the group."""
        places = int(rows["size"].iloc[0])
        kth, done = np.full(places, -np.inf), np.full(places, -1, np.int64)
        for place, own in rows.dropna(subset=["score"]).groupby("place"):
            best = own[own["number"] == own["number"].iloc[own["score"].argmax()]]
            done[int(place)] = int(best["number"].iloc[0])
            if len(best) >= k:
                kth[int(place)] = best["score"].min()
        return pd.DataFrame({"dims": [int(rows["dims"].iloc[0])], "query_group": [int(rows["query_group"].iloc[0])],
                             "first": [done.tobytes()], "reached": [kth.tobytes()]})

    sizes = groups.select("dims", "query_group", (F.octet_length("query_ids") / 8).cast("int").alias("size"))
    known = (sizes.join(first.select("dims", "query_group", "place", "number", "score"), ["dims", "query_group"], "left")
             .groupBy("dims", "query_group").applyInPandas(
                 reached, "dims int, query_group long, first binary, reached binary"))
    rest = _scored(_candidates(groups, summaries, known), groups, blocks, k)
    columns = ["query_id", "vec_id", "score", "number"]
    # A block scored in both steps gives the same rows twice.
    both = first.select(*columns).union(rest.select(*columns)).distinct()
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (both.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
