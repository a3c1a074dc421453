"""Text quality by the vote of the nearest labelled texts.

A text's terms are the shapes of its words (letters by case, digits, and the
marks between them) and whether a word repeats the one before it or starts a line
seen before in the text. Their shares, weighted by rarity, are projected on the
main axes of the labelled sample (latent semantic analysis). Every text is then
compared with every labelled vector, block by block, and its nearest neighbours
vote with the weight of their cosine.

Labels are sampled evenly, so ``score`` is the chance of label 1 if both labels
were as frequent.

Defined results: NULL and empty texts have no terms and score 0. Without labels
of both kinds every text scores the one seen (0 if there is none). Equal cosines
go to the vector that comes first. Repeated rows each get their score; other
columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType
import xxhash

from ledgerlens.llm.texts import WordValues, in_chunks

TERMS = 2048
LONGEST = 64
REPEATED_WORD, REPEATED_LINE = 0, 1
_RUNS = ((re.compile(r"[^\W\d_]*[A-ZÀ-ÖØ-Þ][^\W\d_]*[A-ZÀ-ÖØ-Þ][^\W\d_]*"), "AA"),
         (re.compile(r"[^\W\dA_]+"), "a"), (re.compile(r"\d+"), "0"))


@dataclass(frozen=True)
class QualityVotes:
    """Term weights, the projection, and the labelled unit vectors with their labels."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int


def _terms(words: list[str]) -> np.ndarray:
    """The term of each word: a hash of its shape."""
    out = np.zeros(len(words), np.int64)
    for i, word in enumerate(words):
        shape = word
        for pattern, mark in _RUNS:
            shape = pattern.sub(mark, shape)
        out[i] = 2 + xxhash.xxh32_intdigest(shape) % (TERMS - 2)
    return out


def words_of(text: str) -> list[str]:
    """The words of a text; longer ones, as in scripts without spaces, in pieces of ``LONGEST`` characters."""
    words = text.split()
    if max(map(len, words), default=0) <= LONGEST:
        return words
    return [word[at:at + LONGEST] for word in words for at in range(0, len(word), LONGEST)]


def _profiles(texts: list[str], table: WordValues) -> np.ndarray:
    """Square root of each term's share in each text (rows of zeros for texts without words)."""
    indexes, values = table.lookup([words_of(t) for t in texts])
    out = np.zeros((len(texts), TERMS), np.float32)
    for row, (text, index) in enumerate(zip(texts, indexes)):
        if len(index):
            out[row] = np.bincount(values[index], minlength=TERMS)
            out[row, REPEATED_WORD] = (index[1:] == index[:-1]).sum()
            lines = text.split("\n")
            out[row, REPEATED_LINE] = len(index) * (1 - len(set(lines)) / len(lines))
            out[row] /= len(index)
    return np.sqrt(out)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit(sample: DataFrame, dimensions: int = 48, neighbours: int = 15) -> QualityVotes:
    """Learn from a bounded sample with columns text and label (0 or 1)."""
    rows = (sample.select("text", F.col("label").cast("int").alias("label")).distinct().toPandas()
            .sort_values(["label", "text"]))
    table = WordValues(_terms)
    profiles = np.concatenate([np.zeros((0, TERMS), np.float32),
                               *(_profiles(chunk, table) for chunk in in_chunks(list(rows["text"])))])
    rarity = np.log((1 + len(rows)) / (1 + (profiles > 0).sum(0))).astype(np.float32) + 1
    weighted = profiles * rarity
    values, axes = np.linalg.eigh(weighted.T @ weighted)
    axes = axes[:, -dimensions:] * (values[-dimensions:] > 1e-6)
    return QualityVotes(rarity, axes.astype(np.float32), _unit(weighted @ axes).astype(np.float32),
                        rows["label"].to_numpy(np.float32), neighbours)


def votes(vectors: np.ndarray, model: QualityVotes, block: int = 512) -> np.ndarray:
    """Similarity-weighted share of label 1 among each vector's nearest labelled vectors."""
    k = min(model.neighbours, len(model.labels))
    out = np.zeros(len(vectors))
    for at in range(0, len(vectors) if k else 0, block):
        cosines = vectors[at:at + block] @ model.vectors.T
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, nearest, 1), 0) ** 4
        out[at:at + block] = (weight * model.labels[nearest]).sum(1) / np.maximum(weight.sum(1), 1e-9)
    return out


def score_texts(texts: DataFrame, model: QualityVotes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher: label 1 likelier) of every text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = WordValues(_terms)
        for batch in batches:
            scores = [np.zeros(0)]
            for chunk in in_chunks(batch[text]):
                profiles = _profiles(chunk, table)
                voted = votes(_unit((profiles * model.rarity) @ model.axes), model)
                scores.append(np.where(profiles.any(1), voted, 0.0))
            yield pd.DataFrame({key: batch[key], "score": np.clip(np.concatenate(scores), 0, 1)})

    schema = StructType([texts.schema[key], StructField("score", DoubleType())])
    return texts.select(key, text).mapInPandas(run, schema)
