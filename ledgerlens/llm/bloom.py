"""A blocked Bloom filter in DataFrame operations.

The blocks are 64-bit words; a key sets ``BITS`` bits in one of them. The number of
blocks is fixed, so the filter's size has a bound however many keys it holds; more
keys only let more strangers pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 5


def _block(keys: list[str], blocks: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(blocks)).cast("int")


def _mask(keys: list[str]) -> Column:
    """The key's bits within its block."""
    draw = F.xxhash64(F.lit(1), *keys)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(draw, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
            for i in range(BITS)]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return mask


def may_be_in(keys: list[str], rows: DataFrame, row_keys: list[str], blocks: int) -> Column:
    """True for every key found in ``rows``, and for a few others."""
    marked = rows.groupBy(_block(row_keys, blocks).cast("long").alias("block")).agg(
        F.bit_or(_mask(row_keys)).alias("bits"))
    every = rows.sparkSession.range(blocks).withColumnRenamed("id", "block").join(marked, "block", "left")
    words = every.agg(F.transform(
        F.array_sort(F.collect_list(F.struct("block", F.coalesce("bits", F.lit(0)).alias("bits")))),
        lambda word: word["bits"]))
    mask = _mask(keys)
    return F.get(words.scalar(), _block(keys, blocks)).bitwiseAND(mask) == mask
