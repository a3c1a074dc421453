"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over the characters of its
words, with a boundary mark before and after each word. The language whose model
gives a text the lowest cross-entropy per character wins. N-gram hashes lie in
sorted arrays, one for each order, beside a column of discounted probabilities
and one of back-off weights for each language, so one binary search serves all
languages.

``score`` is the winner's share of exp(-sharpness x cross-entropy), and
``accepted`` says whether it reaches the level at which the model was right on
the share ``precision`` of texts kept from training.

Defined results: a NULL text, or one without any letter, is ``und`` with score 0
and not accepted; so is every text when there was nothing to learn from. Equal
cross-entropies go to the first language in alphabetical order. Repeated rows
each get their result; other columns are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from ledgerlens.llm.texts import WordValues, in_chunks

ORDER = 5
DISCOUNT = 0.75
UNDETERMINED = "und"
_PRIME = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModels:
    """Sorted n-gram hashes by order, with a column of values for each language."""

    languages: list[str]
    grams: list[np.ndarray]  # by order: sorted hashes
    direct: list[np.ndarray]  # by order: discounted probability of the gram's last character
    backoff: list[np.ndarray]  # by order: weight left to the next shorter context, for the gram as context
    floor: float
    sharpness: float = 1.0
    least_score: float = 0.0


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _hashes(words: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each order the hash of the n-gram ending at each character, 0 where it would leave the
    word; the word of each character; and where a character is predicted (all but the first mark)."""
    joined = "".join(f" {w} " for w in words)
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64) + np.uint64(1)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    by_order = [codes * _PRIME]
    for n in range(2, ORDER + 1):
        h = np.zeros_like(codes)
        h[1:] = (by_order[-1][:-1] ^ (by_order[-1][:-1] >> np.uint64(29))) * _PRIME + codes[1:]
        h[place < n - 1] = 0
        by_order.append(h)
    return by_order, owner, place > 0


def _find(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions in the sorted array; its length where absent."""
    if not len(sorted_hashes):
        return np.zeros(len(hashes), np.int64)
    at = np.searchsorted(sorted_hashes, hashes)
    at[at == len(sorted_hashes)] = 0
    return np.where(sorted_hashes[at] == hashes, at, len(sorted_hashes))


def log_probabilities(words: list[str], models: LanguageModels) -> np.ndarray:
    """For each word its log probability in every language, then the characters it counts for."""
    if not words:
        return np.zeros((0, len(models.languages) + 1))
    by_order, owner, predicted = _hashes(words)
    p = np.full((len(owner), len(models.languages)), models.floor)
    for n in range(1, ORDER + 1):
        at = _find(models.grams[n - 1], by_order[n - 1])
        if n > 1:
            context = np.full(len(owner), len(models.grams[n - 2]))
            context[1:] = _find(models.grams[n - 2], by_order[n - 2][:-1])
            inside = by_order[n - 1] != 0
            context[~inside] = len(models.grams[n - 2])
            p = p * models.backoff[n - 2][context]
        p += models.direct[n - 1][at]
    logs = np.log(np.maximum(p, 1e-12)) * predicted[:, None]
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    return np.hstack([np.add.reduceat(logs, starts), np.add.reduceat(predicted, starts, dtype=np.int64)[:, None]])


def _train(counts: dict[str, Counter]) -> LanguageModels:
    """Interpolated Kneser-Ney models from the word counts of each language."""
    languages = sorted(counts)
    grams: list[dict] = [{} for _ in range(ORDER)]
    tables = []
    for language in languages:
        words = list(counts[language])
        weight = np.fromiter(counts[language].values(), np.float64, len(words))
        by_order, owner, predicted = _hashes(words)
        seen: list = [None] * ORDER
        for n in range(ORDER, 0, -1):
            use = predicted & (by_order[n - 1] != 0)
            context = np.zeros_like(by_order[0])
            if n > 1:
                context[1:] = by_order[n - 2][:-1]
            h, first, inverse = np.unique(by_order[n - 1][use], return_index=True, return_inverse=True)
            if n == ORDER:
                count = np.bincount(inverse, weight[owner[use]], len(h))
            else:
                # How many different characters precede the gram; at a word's start nothing can, so it counts as seen.
                longer = use & (by_order[n] != 0)
                pairs = np.unique(by_order[n][longer], return_index=True)[1]
                lower = by_order[n - 1][longer][pairs]
                count = np.bincount(np.searchsorted(h, lower), minlength=len(h)).astype(np.float64)
                start = use & (by_order[n] == 0)
                starts = np.searchsorted(h, by_order[n - 1][start])
                count += np.bincount(starts, weight[owner[start]], len(h))
            seen[n - 1] = (h, context[use][first], count)
        tables.append(seen)
    sizes = []
    for n in range(1, ORDER + 1):
        contexts = [t[n][1] for t in tables] if n < ORDER else []
        grams[n - 1] = np.unique(np.concatenate([t[n - 1][0] for t in tables] + contexts))
        sizes.append(len(grams[n - 1]))
    direct = [np.zeros((s + 1, len(languages))) for s in sizes]
    backoff = [np.ones((s + 1, len(languages))) for s in sizes]
    alphabet = sizes[0] + 1
    for column, seen in enumerate(tables):
        for n in range(1, ORDER + 1):
            h, context, count = seen[n - 1]
            _, group = np.unique(context, return_inverse=True)
            total = np.bincount(group, count)
            kinds = np.bincount(group)
            cut = np.minimum(count, DISCOUNT)
            direct[n - 1][_find(grams[n - 1], h), column] = (count - cut) / np.maximum(total[group], 1e-9)
            left = np.bincount(group, cut) / np.maximum(total, 1e-9)
            if n > 1:
                keys = np.unique(context)
                backoff[n - 2][_find(grams[n - 2], keys), column] = np.where(kinds > 0, left, 1.0)
    return LanguageModels(languages, grams, direct, backoff, floor=0.05 / alphabet)


def entropies(texts: list[str], table: WordValues, n_languages: int) -> np.ndarray:
    """Cross-entropy per character of each text in each language."""
    indexes, values = table.lookup([t.lower().split() for t in texts])
    out = np.zeros((len(texts), n_languages))
    for row, index in enumerate(indexes):
        total = values[index].sum(0)
        out[row] = -total[:-1] / max(total[-1], 1)
    return out


def _word_table(models: LanguageModels) -> WordValues:
    return WordValues(lambda words: log_probabilities(words, models))


def _shares(entropy: np.ndarray, sharpness: float) -> np.ndarray:
    z = -sharpness * (entropy - entropy.min(1, keepdims=True))
    e = np.exp(z)
    return e / e.sum(1, keepdims=True)


def fit(sample: DataFrame, precision: float = 0.99) -> LanguageModels:
    """Learn from a bounded sample with columns text and label (the language).

    Every fifth text is kept from training and sets the score's sharpness and
    the level of acceptance.
    """
    rows = sample.select("text", "label").distinct().toPandas().sort_values(["label", "text"])
    rows = rows[[has_letter(t) for t in rows["text"]]].reset_index(drop=True)
    if not len(rows):
        return LanguageModels([], [], [], [], 0.0)
    kept = (rows.index % 5 == 4) & rows["label"].isin(rows["label"][rows.index % 5 != 4])
    counts: dict[str, Counter] = {}
    for text, label in rows[~kept][["text", "label"]].itertuples(index=False):
        counts.setdefault(label, Counter()).update(text.lower().split())
    models = _train(counts)
    if not kept.any():
        return models
    entropy = entropies(list(rows["text"][kept]), _word_table(models), len(models.languages))
    truth = np.searchsorted(models.languages, rows["label"][kept].to_numpy())
    sharpness = min((0.5 * 1.5 ** k for k in range(15)), key=lambda s: -np.log(
        np.maximum(_shares(entropy, s)[np.arange(len(truth)), truth], 1e-6)).sum())
    shares = _shares(entropy, sharpness)
    order = np.argsort(-shares.max(1), kind="stable")
    right = np.cumsum(shares.argmax(1)[order] == truth[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(right >= precision)
    least = shares.max(1)[order[enough[-1]]] if len(enough) else 1.0
    return LanguageModels(models.languages, models.grams, models.direct, models.backoff, models.floor,
                          float(sharpness), float(least))


def identify(texts: DataFrame, models: LanguageModels, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` and ``accepted`` for every text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, names = _word_table(models), np.array([*models.languages, UNDETERMINED], object)
        for batch in batches:
            best, score = [np.zeros(0, int)], [np.zeros(0)]
            for chunk in in_chunks(batch[text]):
                known = np.array([names.size > 1 and has_letter(t) for t in chunk])
                if names.size > 1:
                    shares = _shares(entropies(chunk, table, len(models.languages)), models.sharpness)
                    best.append(np.where(known, shares.argmax(1), len(models.languages)))
                    score.append(np.where(known, shares.max(1), 0.0))
                else:
                    best.append(np.zeros(len(chunk), int))
                    score.append(np.zeros(len(chunk)))
            best, score = np.concatenate(best), np.concatenate(score)
            yield pd.DataFrame({key: batch[key], "lang_pred": names[best], "score": score,
                                "accepted": (best < len(models.languages)) & (score >= models.least_score)})

    schema = StructType([texts.schema[key], StructField("lang_pred", StringType()),
                         StructField("score", DoubleType()), StructField("accepted", BooleanType())])
    return texts.select(key, text).mapInPandas(run, schema)
