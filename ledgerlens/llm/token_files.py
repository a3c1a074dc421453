"""Token ids in entropy-coded files that many tasks can decode at once.

``tokenize`` turns texts into ids. ``write_ids`` counts every id of the dataset once and
writes the frequencies beside the files, for all of them to share. The files hold the
documents in key order, in blocks that don't depend on each other.

A block is coded with a static range asymmetric numeral system. ``LANES`` coder states take
the ids in turn, so one array operation moves all of them a step. A state is a whole number
below 2^63; an id of frequency f out of 2^BITS makes it about 2^BITS / f times as large, and
a state that would grow too large first puts out 32 bits. Every ``STRIDE`` steps the block
keeps a checkpoint: the states, where their bits go on, and a CRC-32 of the ids up to the
next one. Decoding can begin at any of them, and damage is told where it is.

Layout of a block (little-endian): ``HEAD``; key (8 bytes) and number of ids (8) of each
document; place in the bits (4) and CRC-32 (4) of each checkpoint; the states of each
checkpoint (8 for each lane); the bits in 4-byte words; a line feed.

The blocks are written by Spark's text writer, which puts bytes down unchanged. So they
commit like any table and reach every file system.

Defined results: NULL texts are empty; every document ends with ``end_id``, so an empty one has one
id. Rows without a key have no place in the order and take no part. Rows that repeat a key
are documents of their own, next to each other. An empty table gives no blocks. A document is never split, so a very long one makes a long
block.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.texts import text_slices

LANES, STRIDE = 2048, 256
BLOCK_IDS = 1 << 20
BITS = 20
LOW = np.uint64(1 << 31)  # states stay at or above this
#: Mark, version, partition, ids before the block in its partition, documents, ids, checkpoints, words.
HEAD = "<4sIQQQQQQ"
HEAD_SIZE = struct.calcsize(HEAD)
MARK, VERSION = b"TIDS", 1
#: A run of white space with the word after it. No id of a byte-level vocabulary reaches across its beginning.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: A space after other white space; texts without one can be split at every space.
RUNS = [chr(code) + " " for code in range(0x3001) if chr(code).isspace()]

#: How byte-level vocabularies cut texts: contractions, letters, numbers, other signs and white space.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: They write bytes that aren't visible characters of Latin-1 as the characters from 256 on, in order.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTES = dict(zip(sorted(set(range(256)) - VISIBLE), range(256, 512)))


def words_of(text: str) -> list[str]:
    """Parts that can be turned into ids on their own, most often a space and a word."""
    if "\0" in text or any(run in text for run in RUNS):
        return WORD.findall(text)
    return text.replace(" ", "\0 ").split("\0")


class Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class KnownIds:
    """The ids of each string, computed once. Emptied when it passes ``limit`` strings, which changes no result."""

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int) -> None:
        self._compute, self._limit = compute, limit
        self._clear()

    def _clear(self) -> None:
        self._index = Numbers()
        self._ids, self._starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def lookup(self, strings: Iterable[str], count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all strings in a row, and how many each has."""
        if len(self._index) > self._limit:
            self._clear()
        known = len(self._index)
        at = np.fromiter(map(self._index.__getitem__, strings), np.int64, count)
        if len(self._index) > known:
            ids, sizes = self._compute(list(islice(self._index, known, None)))
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(sizes)])
            self._ids = np.concatenate([self._ids, ids])
        starts, sizes = self._starts[at], np.diff(self._starts)[at]
        ends = np.cumsum(sizes)
        return self._ids[np.arange(ends[-1] if count else 0) + np.repeat(starts - ends + sizes, sizes)], sizes


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of runs of ``counts`` values."""
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, np.cumsum(counts))])


class WordIds:
    """Ids of texts, equal to the library's.

    Byte-level vocabularies cut texts into pieces that don't affect each other, so each
    distinct word is cut once and each distinct piece goes through the merges once.
    """

    def __init__(self, tokenizer: str, limit: int = 500_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps the cores busy
        from tokenizers import Tokenizer
        self._tokenizer, self._parts = Tokenizer.from_str(tokenizer), json.loads(tokenizer)
        kind = self._parts.get("pre_tokenizer") or {}
        #: Other kinds may look across words, so they get whole texts.
        self._by_word = (self._parts.get("normalizer") is None and kind.get("type") == "ByteLevel"
                         and not kind.get("add_prefix_space") and kind.get("use_regex", True))
        self._marks = [token["content"] for token in self._parts["added_tokens"]]
        self._model = self._tokenizer.model
        self._words, self._pieces = KnownIds(self._cut, limit), KnownIds(self._merge, limit)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def _cut(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new words. Words between a space and the next keep their pieces when joined."""
        text = "".join(words)
        if any(mark in text for mark in self._marks):
            return self._encode(words)
        apart = [PIECE.findall(word) if word[:1] != " " or word[-1].isspace() else None for word in words]
        joined = PIECE.findall("".join(word for word, own in zip(words, apart) if own is None))
        ends = np.cumsum([len(word) if own is None else 0 for word, own in zip(words, apart)])
        counts = np.diff(np.searchsorted(np.cumsum([len(piece) for piece in joined]), ends, "right"), prepend=0)
        rest = iter(joined)
        pieces = [list(islice(rest, n)) if own is None else own for n, own in zip(counts.tolist(), apart)]
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids, sizes = self._pieces.lookup(chain.from_iterable(pieces), int(counts.sum()))
        return ids, _sums(sizes, counts)

    def _merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [[token.id for token in self._model.tokenize(piece.encode().decode("latin-1").translate(BYTES))]
                 for piece in pieces]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def lookup(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has."""
        if not self._by_word:
            return self._encode(texts)
        words = [words_of(text) for text in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        ids, sizes = self._words.lookup(chain.from_iterable(words), int(counts.sum()))
        return ids, _sums(sizes, counts)


def tokenize(texts: DataFrame, tokenizer: str, end_id: int = 0, key: str = "doc_id", text: str = "text",
             id_bytes: int = 4) -> DataFrame:
    """``key`` and ``ids`` (``id_bytes`` little-endian bytes each, the last one ``end_id``) of every text.

    ``tokenizer`` is the JSON text of a tokenizer of the ``tokenizers`` library. Two bytes
    hold the ids of vocabularies of up to 65,536 pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer)
        for batch in text_slices(batches, "text"):
            ids, sizes = words.lookup([t or "" for t in batch.column("text").to_pylist()])
            ends = np.cumsum(sizes)
            ids = np.insert(ids, ends, end_id)
            if ids.max(initial=0) >> 8 * id_bytes:
                raise ValueError(f"id {ids.max()} needs more than {id_bytes} bytes")
            ids, offsets = ids.astype(f"<u{id_bytes}"), np.append(0, ends + np.arange(1, len(ends) + 1)) * id_bytes
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.Array.from_buffers(
                pa.binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)])], ["key", "ids"])

    return texts.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
        run, "key long, ids binary").withColumnRenamed("key", key)


class Frequencies:
    """The share of each id in 2^BITS, at least 1 for every id that occurs."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(ids)
        ids, counts = ids[order], counts[order].astype(object)  # whole numbers of any size
        self.bits = max(BITS, len(ids).bit_length() + 2)
        share = np.ones(len(ids), np.int64)
        if len(ids):
            share += (counts * ((1 << self.bits) - len(ids)) // counts.sum()).astype(np.int64)
            share[np.argmax(counts)] += (1 << self.bits) - share.sum()
        size = int(ids[-1]) + 1 if len(ids) else 0
        self.share, self.start = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self.share[ids], self.start[ids] = share, np.cumsum(share) - share
        self.ids = np.repeat(ids.astype(np.uint32), share)


def encode_block(ids: np.ndarray, table: Frequencies) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, and for each checkpoint its place in them and its states."""
    bits, full = np.uint64(table.bits), np.uint64(63 - table.bits)
    share, start = table.share[ids], table.start[ids]
    states, words, places, kept, n = np.full(LANES, LOW), [], [], [], 0
    for step in range(-(-len(ids) // LANES) - 1, -1, -1):  # the decoder goes the other way
        own, first = share[step * LANES:(step + 1) * LANES], start[step * LANES:(step + 1) * LANES]
        now = states[:len(own)]
        over = now >= own << full
        words.append(now[over].astype(np.uint32))
        n += len(words[-1])
        now = np.where(over, now >> np.uint64(32), now)
        whole = now // own
        states[:len(own)] = (whole << bits) + (now - whole * own) + first
        if step % STRIDE == 0:
            places.append(n)
            kept.append(states.copy())
    return (np.concatenate(words[::-1]), n - np.array(places[::-1], np.int64), np.stack(kept[::-1]))


def decode_stretch(words: np.ndarray, place: int, states: np.ndarray, count: int, table: Frequencies) -> np.ndarray:
    """``count`` ids from a checkpoint on."""
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    states, out = states.copy(), np.empty(count, np.uint32)
    for at in range(0, count, LANES):
        now = states[:min(LANES, count - at)]
        slot = now & mask
        ids = table.ids[slot]
        out[at:at + len(now)] = ids
        now = table.share[ids] * (now >> bits) + slot - table.start[ids]
        low = now < LOW
        more = int(np.count_nonzero(low))
        now[low] = now[low] << np.uint64(32) | words[place:place + more]
        states[:len(now)] = now
        place += more
    return out


def pack(part: int, first: int, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray, table: Frequencies) -> bytes:
    words, places, states = encode_block(ids, table)
    checks = [zlib.crc32(ids[at:at + LANES * STRIDE]) for at in range(0, len(ids), LANES * STRIDE)]
    return b"".join([struct.pack(HEAD, MARK, VERSION, part, first, len(keys), len(ids), len(places), len(words)),
                     keys.astype("<i8").tobytes(), sizes.astype("<i8").tobytes(), places.astype("<u4").tobytes(),
                     np.array(checks, "<u4").tobytes(), states.astype("<u8").tobytes(), words.astype("<u4").tobytes()])


def _heads(data: bytes) -> Iterator[tuple[int, tuple[int, ...]]]:
    """Where each block's content begins, and its numbers."""
    at = 0
    while at < len(data):
        mark, version, *numbers = struct.unpack_from(HEAD, data, at)
        if mark != MARK or version != VERSION:
            raise ValueError(f"no block at byte {at}")
        yield at + HEAD_SIZE, tuple(numbers)
        _, _, documents, _, checkpoints, words = numbers
        at += HEAD_SIZE + 16 * documents + (8 + 8 * LANES) * checkpoints + 4 * words + 1


def unpack(data: bytes, at: int, numbers: tuple[int, ...], table: Frequencies) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, numbers of ids and all ids of a block."""
    _, _, documents, count, checkpoints, n = numbers

    def take(kind: str, size: int) -> np.ndarray:
        nonlocal at
        at += size * np.dtype(kind).itemsize
        return np.frombuffer(data, kind, size, at - size * np.dtype(kind).itemsize)

    keys, sizes, places, checks = take("<i8", documents), take("<i8", documents), take("<u4", checkpoints), take("<u4", checkpoints)
    states, words, ids = take("<u8", checkpoints * LANES).reshape(-1, LANES), take("<u4", n), np.empty(count, "<u4")
    for i, start in enumerate(range(0, count, LANES * STRIDE)):
        own = ids[start:start + LANES * STRIDE]
        try:
            own[:] = decode_stretch(words, int(places[i]), states[i], len(own), table)
        except ValueError:  # damaged bits can ask for more than there are
            own[:] = 0
        if zlib.crc32(own) != checks[i]:
            raise ValueError(f"ids {start} to {start + len(own)} of the block of document {keys[0]} are damaged")
    return keys, sizes, ids


def write_ids(documents: DataFrame, folder: str, key: str = "doc_id", ids: str = "ids", id_bytes: int = 4,
              blocks_per_file: int = 16) -> None:
    """Write the documents' ids (``id_bytes`` little-endian bytes each) in key order to new files in ``folder``."""
    rows = stored(documents.select(F.col(key).cast("long").alias("key"), F.col(ids).alias("ids"),
                                   F.monotonically_increasing_id().alias("tie")).where("key is not null"), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), f"<u{id_bytes}"),
                              minlength=len(counts))
            own[:len(counts)] += counts
            counts = own
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"id": used, "n": counts[used]})

    frequencies = rows.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    frequencies.coalesce(1).write.parquet(f"{folder}/frequencies")  # a row for each id of the vocabulary
    table = read_frequencies(rows.sparkSession, folder)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, first, keys, waiting, size = TaskContext.get().partitionId(), 0, [], [], 0
        coder = Frequencies(*table)

        def block() -> pd.DataFrame:
            data = pack(part, first, np.array(keys, np.int64), np.array([len(w) // id_bytes for w in waiting]),
                        np.frombuffer(b"".join(waiting), f"<u{id_bytes}").astype("<u4"), coder)
            return pd.DataFrame({"block": [data]})

        for batch in batches:
            for own_key, own in zip(batch["key"], batch["ids"]):
                keys.append(own_key)
                waiting.append(own)
                size += len(own) // id_bytes
                if size >= BLOCK_IDS:
                    yield block()
                    first, keys, waiting, size = first + size, [], [], 0
        if keys:
            yield block()

    (rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "ids")
     .mapInPandas(run, "block binary").select(F.col("block").cast("string"))
     .write.option("lineSep", "\n").option("maxRecordsPerFile", blocks_per_file).text(f"{folder}/blocks"))


def read_frequencies(spark: SparkSession, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur and how often; never more than the vocabulary has."""
    rows = spark.read.schema("id long, n long").parquet(f"{folder}/frequencies").toPandas()
    return rows["id"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)


def read_ids(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``start`` (ids of all documents before it) and ``ids`` (4 little-endian bytes each) of every document."""
    files = spark.read.format("binaryFile").load(f"{folder}/blocks").select("content")
    table = read_frequencies(spark, folder)

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                yield pd.DataFrame([(n[0], n[3]) for _, n in _heads(data)], columns=["part", "n"])

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # A row for each partition that was written.
    parts = stored(files.mapInPandas(sizes, "part long, n long").groupBy("part").agg(F.sum("n").alias("n"))
                   .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "id-counts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Frequencies(*table)
        for batch in batches:
            for value in batch.column("content"):
                data = value.as_buffer()
                for at, numbers in _heads(data):
                    keys, counts, ids = unpack(data, at, numbers, coder)
                    ends = np.cumsum(counts)
                    for low in range(0, len(keys), 10_000):
                        own = slice(low, low + 10_000)
                        offsets = np.append(ends[own][0] - counts[own][0], ends[own])
                        values = ids[offsets[0]:offsets[-1]]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(keys[own]), pa.array(np.full(len(offsets) - 1, numbers[0])),
                            pa.array(numbers[1] + offsets[:-1]), pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
                                None, pa.py_buffer(((offsets - offsets[0]) * 4).astype(np.int32)), pa.py_buffer(values)])],
                            ["key", "part", "at", "ids"])

    return (files.mapInArrow(run, "key long, part long, at long, ids binary").join(F.broadcast(parts), "part")
            .select(F.col("key").alias(key), (F.col("at") + F.col("before")).alias("start"), "ids"))
