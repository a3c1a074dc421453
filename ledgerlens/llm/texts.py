"""Shared helpers of the text operators: labelled samples and cached word values."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label value, the same ones on every run.

    A row is kept when the hash of its key falls below the label's share, so no
    sort is needed. Labels with fewer rows are kept whole; NULL labels go.
    """
    rows = rows.where(F.col(label).isNotNull())
    shares = rows.groupBy(label).agg((F.lit(float(per_label)) / F.count("*")).alias("_share"))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # One short row for each label value, so the rows themselves are never shuffled.
    return rows.join(F.broadcast(shares), label).where(draw < F.col("_share")).drop("_share")


def labelled_texts(texts: DataFrame, labels: DataFrame, key: str, text: str, label: str,
                   per_label: int) -> DataFrame:
    """(text, label) of a bounded sample of the labelled keys.

    Only keys and labels are sampled and broadcast (about ``per_label`` short
    rows for each label value), so the texts are scanned once and not shuffled.
    """
    chosen = sample_per_label(labels.select(key, label).dropDuplicates([key]), key, label, per_label)
    return (texts.select(key, text).where(F.col(text).isNotNull())
            .join(F.broadcast(chosen), key)
            .select(F.col(text).alias("text"), F.col(label).alias("label")))


def in_chunks(texts: Sequence[str | None], chars: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive runs of whole texts holding about ``chars`` characters each (NULL as '')."""
    run: list[str] = []
    size = 0
    for text in texts:
        run.append(text if isinstance(text, str) else "")
        size += len(run[-1])
        if size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run


def text_slices(batches: Iterator[pa.RecordBatch], text: str, size: int = 500_000) -> Iterator[pa.RecordBatch]:
    """The same rows in runs of whole rows with about ``size`` bytes of text each.

    Python objects are made of one run at a time, which bounds a worker's memory
    whatever the length of the texts in a batch.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
        run = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64)) // size
        starts = np.flatnonzero(np.diff(run, prepend=-1))
        for start, end in zip(starts, np.append(starts[1:], len(batch))):
            yield batch.slice(start, end - start)


class WordValues:
    """A row of numbers for every word, computed once per worker for each distinct word.

    Running text repeats its words, so a vectorised function over the new words
    of a chunk and a lookup for the rest replaces work on every occurrence. The
    table is emptied when it passes ``limit`` words, which bounds its memory and
    changes no value.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], limit: int = 600_000) -> None:
        self._compute = compute
        self._limit = limit
        self._index: dict[str, int] = {}
        self._values: np.ndarray | None = None

    def lookup(self, words_of_texts: list[list[str]]) -> tuple[list[np.ndarray], np.ndarray]:
        """For each text the row index of each of its words, and the table of rows."""
        if len(self._index) > self._limit:
            self._index, self._values = {}, None
        new = list(set().union(*words_of_texts).difference(self._index))
        if new or self._values is None:
            start = len(self._index)
            self._index.update(zip(new, range(start, start + len(new))))
            values = self._compute(new)
            if self._values is None or start + len(new) > len(self._values):
                grown = np.zeros((2 * (start + len(new)) + 16, *values.shape[1:]), values.dtype)
                if self._values is not None:
                    grown[:start] = self._values[:start]
                self._values = grown
            self._values[start:start + len(new)] = values
        find = self._index.__getitem__
        return [np.fromiter(map(find, words), np.int32, len(words)) for words in words_of_texts], self._values


def word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word in lower case."""
    return np.fromiter((xxhash.xxh3_64_intdigest(w.lower()) for w in words), np.uint64, len(words))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; of all words together if there are fewer."""
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    n = len(words) - size + 1
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = (out ^ words[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def sorted_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of rows with equal ``keys`` of a partition sorted by them, one at a time.

    Cheaper than a grouped function where most groups have a few rows.
    """
    rest: list[pd.DataFrame] = []  # the last group so far, which may go on in the next batch
    for batch in batches:
        if not len(batch):
            continue
        differs = np.zeros(len(batch), bool)
        for key in keys:
            column = batch[key].to_numpy()
            differs[1:] |= column[1:] != column[:-1]
            differs[0] |= bool(rest) and rest[-1][key].iloc[-1] != column[0]
        starts = np.flatnonzero(differs)
        for start, end in zip([0, *starts], [*starts, len(batch)]):
            if start == end:  # the batch begins with a new group
                yield _joined(rest)
                rest = []
                continue
            if start and rest:
                yield _joined(rest)
                rest = []
            rest.append(batch.iloc[start:end])
    if rest:
        yield _joined(rest)


def _joined(parts: list[pd.DataFrame]) -> pd.DataFrame:
    return parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
