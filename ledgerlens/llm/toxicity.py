"""Toxicity scores from a subsequence string kernel.

Two words are alike when they share letter triples in order, also with letters
between them: each triple counts ``DECAY`` to the power of the letters it skips.
So ``idxiot`` and ``i-d-i-o-t`` stay close to ``idiot``, and an insulting stem is
found under endings that training never saw. A linear support vector machine
works on the Nystrom features of that kernel, its similarities to a few hundred
landmark words. Because the kernel is a sum over triples, the trained machine
equals one weight for each triple, which is what scoring reads.

A text is judged by how many of its words insult, and by their share. Labels belong to
texts, so training first looks for parts of words that set toxic texts apart.

Defined results: NULL and empty texts, and texts without letters, score as a
text without any insult. Without toxic or without harmless examples every text
scores 0. Repeated rows each get their score; the input's other columns are not
read. Words over ``WIDTH`` letters are scored in overlapping pieces.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerlens.llm.texts import WordValues, in_chunks, text_slices

WIDTH = 24
SYMBOLS = 64
DECAY = 0.6
#: Distances from a triple's first letter to its second and from there to its third.
STEPS = [(a, b) for a in range(1, 5) for b in range(1, 5) if a + b <= 5]
#: A part of a word marks insults if at least so many toxic texts hold it and by so many standard errors more.
LEAST, SURE = 3, 6.0
PARTS = 1 << 23  # codes of parts
#: Letters spelled out one by one: at least four single characters in a row.
SPELLED = re.compile(r"(?<!\S)\w(?:[ \t]\w(?!\S)){3,}")


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each letter triple, an offset, and the slopes and offset of the probability."""

    triples: np.ndarray
    offset: float
    slopes: tuple[float, ...]
    shift: float


def words_of(text: str) -> list[str]:
    """The distinct lower-case words of a text, with letters spelled out one by one joined."""
    text = text.lower()
    words = set(text.split())
    words.update("".join(m.group().split()) for m in SPELLED.finditer(text))
    return list(words)


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols (pieces x WIDTH, 0 where empty) of the words' letters, and the word of each piece."""
    pieces, owner = [], []
    for i, word in enumerate(words):
        if not word.isalpha():
            word = "".join(filter(str.isalpha, word))
        for at in range(0, max(1, len(word) - WIDTH // 2), WIDTH // 2):
            pieces.append(word[at:at + WIDTH].ljust(WIDTH, "\0"))
            owner.append(i)
    codes = np.frombuffer("".join(pieces).encode("utf-32-le", "replace"), np.uint32).reshape(-1, WIDTH)
    latin = (codes >= 97) & (codes <= 122)
    other = 27 + (codes * np.uint32(2654435761) >> np.uint32(8)) % np.uint32(SYMBOLS - 27)
    return np.where(latin, codes - 96, np.where(codes == 0, 0, other)).astype(np.int32), np.array(owner, np.int64)


def _triples(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each pair of steps the triple codes at every position (0 where one is empty) and their weight."""
    for a, b in STEPS:
        n = WIDTH - a - b
        x, y, z = symbols[:, :n], symbols[:, a:a + n], symbols[:, a + b:]
        yield np.where(z > 0, (x * SYMBOLS + y) * SYMBOLS + z, 0), DECAY ** (a + b - 2)


def _norm(symbols: np.ndarray) -> np.ndarray:
    """The kernel's scale for each word, from its length alone."""
    length = (symbols > 0).sum(1)
    total = sum(DECAY ** (2 * (a + b - 2)) * np.maximum(length - a - b, 0) for a, b in STEPS)
    return np.sqrt(np.maximum(total, 1.0))


def margins(words: list[str], triples: np.ndarray, offset: float) -> np.ndarray:
    """The support vector machine's value for each word (above 0: insulting)."""
    if not words:
        return np.zeros(0, np.float32)
    symbols, owner = _letters(words)
    total = np.zeros(len(symbols), np.float32)
    for codes, weight in _triples(symbols):
        total += np.float32(weight) * triples[codes].sum(1)
    out = np.full(len(words), -np.inf, np.float32)
    np.maximum.at(out, owner, (total / _norm(symbols) + offset).astype(np.float32))
    return out


def _fit_machine(words: list[str], toxic: np.ndarray, weights: np.ndarray, landmarks: list[str]) -> tuple[np.ndarray, float]:
    """Weights of all triples and the offset, learned from labelled words."""
    marks, _ = _letters([w[:WIDTH] for w in landmarks])
    features = np.unique(np.concatenate([c.ravel() for c, _ in _triples(marks)]))
    features = features[features > 0]
    of_marks = np.zeros((len(marks), len(features) + 1), np.float32)
    for codes, weight in _triples(marks):
        at = np.searchsorted(features, codes)
        np.add.at(of_marks, (np.arange(len(marks))[:, None], np.where(codes > 0, at, len(features))), weight)
    of_marks[:, -1] = 0
    of_marks /= _norm(marks)[:, None]

    symbols, _ = _letters([w[:WIDTH] for w in words])
    kernel = np.zeros((len(words), len(marks)), np.float32)
    by_feature = np.ascontiguousarray(of_marks.T)
    for codes, weight in _triples(symbols):
        at = np.minimum(np.searchsorted(features, codes), len(features) - 1)
        at = np.where(features[at] == codes, at, len(features))
        for column in at.T:
            kernel += np.float32(weight) * by_feature[column]
    kernel /= _norm(symbols)[:, None]

    values, vectors = np.linalg.eigh((of_marks @ of_marks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    to_features = vectors[:, kept] / np.sqrt(values[kept])
    x = np.hstack([kernel @ to_features, np.ones((len(words), 1))])
    y = np.where(toxic, 1.0, -1.0)
    cost = weights * np.where(toxic, 0.5 / weights[toxic].sum(), 0.5 / max(weights[~toxic].sum(), 1)) * len(words)
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    machine, active = np.zeros(x.shape[1]), np.ones(len(words), bool)
    for _ in range(25):  # Newton steps of the squared hinge loss
        xa = x[active] * cost[active, None]
        machine = np.linalg.solve(x[active].T @ xa + ridge, xa.T @ y[active])
        now = y * (x @ machine) < 1
        if (now == active).all():
            break
        active = now
    triples = np.zeros(SYMBOLS ** 3, np.float32)
    triples[features] = (of_marks.T @ (to_features @ machine[:-1]))[:-1]
    return triples, float(machine[-1])


def _part_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all parts of four to seven letters, word ends included, and the word of each."""
    marked = ["\1" + (word if word.isalpha() else "".join(filter(str.isalpha, word))) + "\2" for word in words]
    letters = np.frombuffer("".join(marked).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words), dtype=np.int32), [len(word) for word in marked])
    codes, owners = [], []
    for size in range(4, 8):
        n = max(len(letters) - size + 1, 0)
        code = np.full(n, size, np.uint64)
        for i in range(size):
            code = (code ^ letters[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
        whole = owner[:n] == owner[size - 1:size - 1 + n]
        codes.append((code[whole] % np.uint64(PARTS)).astype(np.int32))
        owners.append(owner[:n][whole])
    return np.concatenate(codes), np.concatenate(owners)


def _strongest(words: list[str], strength: np.ndarray) -> np.ndarray:
    """The greatest strength among each word's parts."""
    out = np.zeros(len(words), np.float32)
    for at in range(0, len(words), 10_000):
        codes, owner = _part_codes(words[at:at + 10_000])
        np.maximum.at(out, at + owner, strength[codes])
    return out


def _first_guess(bags: list[list[str]], toxic: np.ndarray) -> tuple[set[str], set[str]]:
    """Likely insults, and all words that share a part with them and aren't usual in harmless texts.

    A part of a word counts if toxic texts hold it more often than harmless ones by far more
    than chance (``SURE`` standard errors). Texts that have such a part are explained; the
    rest is searched again by itself, so a rare insult needn't compete with frequent ones.
    """
    clean, parts = np.zeros(PARTS, np.int32), {}
    for i, (bag, bad) in enumerate(zip(bags, toxic)):
        own = np.unique(_part_codes(bag)[0])
        if bad:
            parts[i] = own
        else:
            clean[own] += 1
    n_clean, open_, strong = int((~toxic).sum()), list(parts), np.zeros(PARTS, np.float32)
    insults: set[str] = set()
    while len(open_) >= LEAST:
        held = np.zeros(PARTS, np.int32)
        for i in open_:
            held[parts[i]] += 1
        seen, sure = np.flatnonzero(held >= LEAST), np.zeros(PARTS, np.float32)
        rate = (held[seen] + clean[seen]) / (len(open_) + n_clean)
        error = np.sqrt(np.maximum(rate * (1 - rate), 1e-9) * (1 / len(open_) + 1 / n_clean))
        sure[seen] = (held[seen] / len(open_) - clean[seen] / n_clean) / error
        best = {i: sure[parts[i]].max(initial=0) for i in open_}
        explained = [i for i in open_ if best[i] >= SURE]
        if not explained:
            break
        for i in explained:
            values = _strongest(bags[i], sure)
            insults |= {w for w, value in zip(bags[i], values) if value >= max(SURE, 0.8 * best[i])}
        strong = np.maximum(strong, sure)
        open_ = [i for i in open_ if best[i] < SURE]
    held_by = [Counter(w for bag, bad in zip(bags, toxic) if bad == side for w in bag) for side in (True, False)]
    words = list(held_by[0] | held_by[1])
    usual = {w for w in words if held_by[1][w] * toxic.sum() >= held_by[0][w] * n_clean}
    alike = {w for w, value in zip(words, _strongest(words, strong)) if value >= SURE}
    return insults - usual, alike - usual


def fit(sample: DataFrame, landmarks: int = 300) -> ToxicityModel:
    """Learn from a bounded sample with columns text and label (1: toxic)."""
    rows = sample.select("text", F.col("label").cast("int").alias("label")).distinct().toPandas()
    return fit_texts(rows["text"].tolist(), rows["label"].to_numpy() == 1, landmarks)


def fit_texts(texts: list[str], toxic: np.ndarray, landmarks: int = 300) -> ToxicityModel:
    bags = [words_of(t) for t in texts]
    nothing = ToxicityModel(np.zeros(SYMBOLS ** 3, np.float32), 0.0, (0.0, 0.0), -np.inf)
    if not len(texts) or toxic.all() or not toxic.any():
        return nothing
    insults, alike = _first_guess(bags, toxic)
    if not insults:
        return nothing
    harmless = Counter(word for bag, bad in zip(bags, toxic) if not bad for word in bag if word not in alike)
    common = sorted(harmless, key=lambda w: (-harmless[w], w))
    marked, plain = sorted(insults), common[:2500] + common[2500::max(1, len(common) // 2500)]
    marked = marked[::max(1, len(marked) // 2500)]
    hard: list[str] = []
    for _ in range(3):
        words = marked + plain
        marks = hard + marked[::max(1, 2 * len(marked) // landmarks)] + plain[::max(1, 2 * len(plain) // landmarks)]
        # A mistake on a word costs more the more texts hold it.
        weights = np.sqrt([1.0] * len(marked) + [harmless[w] for w in plain])
        triples, offset = _fit_machine(words, np.arange(len(words)) < len(marked), weights, marks)
        table = WordValues(lambda new: margins(new, triples, offset), limit=10 ** 9)
        indexes, values = table.lookup(bags)
        # The harmless words that look most like insults join the examples.
        confusing = {max(own, key=own.get) for bag, i, bad in zip(bags, indexes, toxic) if not bad
                     and (own := {w: v for w, v in zip(bag, values[i]) if w not in alike})}
        plain = sorted({*plain, *confusing})
        # Those that most texts hold become landmarks, or the machine couldn't tell them apart.
        lost = dict(zip(plain, np.sqrt([harmless[w] for w in plain]) * (margins(plain, triples, offset) + 1)))
        hard = sorted({*hard, *sorted(lost, key=lost.get)[-landmarks // 4:]})
    slopes, shift = _probability(np.array([_evidence(values[i]) for i in indexes]), toxic)
    return ToxicityModel(triples, offset, slopes, shift)


def _evidence(values: np.ndarray) -> tuple[float, float]:
    """How many of a text's words insult, and their share.

    In some languages harmless words are built like insults, so one of them in a long text
    says little and many say much.
    """
    insulting = np.clip(2 * values, 0, 1).sum()  # words near the border count in part
    return float(np.log1p(insulting)), float(np.log1p(100 * insulting / max(len(values), 1)))


def _probability(evidence: np.ndarray, toxic: np.ndarray) -> tuple[tuple[float, ...], float]:
    """Slopes and offset of the logistic curve from a text's evidence to its label."""
    x = np.column_stack([evidence, np.ones(len(evidence))])
    target = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        grad = x.T @ (p - target) + 1e-2 * w
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w)), grad)
    return tuple(map(float, w[:-1])), float(w[-1])


def _scores(texts: Sequence[str | None], model: ToxicityModel, table: WordValues) -> np.ndarray:
    evidence = []
    for chunk in in_chunks(texts):
        indexes, values = table.lookup([words_of(t) for t in chunk])
        evidence += [_evidence(values[i]) for i in indexes]
    return 1 / (1 + np.exp(-(np.array(evidence, np.float64).reshape(-1, 2) @ model.slopes + model.shift)))


def _word_margins(model: ToxicityModel) -> WordValues:
    return WordValues(lambda new: margins(new, model.triples, model.offset))


def score_texts(texts: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher: more likely toxic) of every text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _word_margins(model)
        for batch in batches:
            yield pd.DataFrame({key: batch[key], "score": _scores(batch[text], model, table)})

    schema = StructType([texts.schema[key], StructField("score", DoubleType())])
    return texts.select(key, text).mapInPandas(run, schema)


def drop_toxic(texts: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows that score below ``threshold``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _word_margins(model)
        for batch in text_slices(batches, text):
            column = batch.column(batch.schema.get_field_index(text))
            yield batch.filter(pa.array(_scores(column.to_pylist(), model, table) < threshold))

    return texts.mapInArrow(run, texts.schema)
