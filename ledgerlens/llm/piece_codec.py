"""SentencePiece encoding and decoding with a streaming lattice search.

The search walks over a text's characters and keeps, for every boundary, the last
piece of the best path that ends there. A piece spans at most ``longest``
characters, so only that many boundaries can still start a piece. Whenever the
paths of all of them pass through one common boundary, the pieces before it are
final: they are committed and their boundaries forgotten. Memory is bounded by the
longest piece, not by the text.

Which path is best depends on the vocabulary. A unigram vocabulary takes the
highest sum of scores. A vocabulary of merges (BPE) allows one path: a piece may
follow another only if merging the two texts together leaves exactly these two,
so the ids equal those of applying all merges to the whole text.

No piece holds a space mark after another character, hence every path has a
boundary before each word, and a worker searches each distinct word once.

Defined results: NULL gives NULL ids and an empty text none. Characters outside
the vocabulary become byte pieces, or the unknown piece where there are none (only
these texts decode to another text). Ties go to the longer last piece. Repeated
rows each get their ids; other columns are not read.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

MARK = "▁"
WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


#: A piece, its length and what is known about the pieces before it.
Ending = tuple[str, int, dict[str, bool]]


@dataclass
class Vocabulary:
    """Pieces with their ids and scores; ``merges`` tells a vocabulary of merges from a unigram one."""

    ids: dict[str, int]
    scores: dict[str, float]
    merges: bool
    byte_ids: list[int]
    unknown: int
    longest: int = 0
    #: All pieces and their beginnings.
    _beginnings: set[str] = field(default_factory=set)
    _steps: dict[str, tuple[str, list[Ending]]] = field(default_factory=dict)
    #: For each piece, which pieces before it merging leaves as they are. Every piece fits the text's beginning.
    _fits: dict[str, dict[str, bool]] = field(default_factory=dict)
    _known: int = 0

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.ids), default=1)
        self._beginnings = {p[:n] for p in self.ids for n in range(1, len(p) + 1)}

    def step(self, read: str) -> tuple[str, list[Ending]]:
        """The longest end of ``read`` that begins a piece, and the pieces of several characters that end here."""
        if len(self._steps) > 1_000_000:
            self._steps.clear()
        ends = [read[i:] for i in range(len(read))]
        begun = next((end for end in ends if end in self._beginnings), "")
        self._steps[read] = answer = begun, [(end, len(end), self._fits.setdefault(end, {"": True}))
                                             for end in ends[:-1] if end in self.ids]
        return answer

    def merged(self, text: str) -> list[str]:
        """All merges applied to a short text, best score first and leftmost among equals."""
        parts, never = list(text), float("-inf")
        scores = [self.scores.get(a + b, never) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > never:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            for i in (at - 1, at):
                if 0 <= i < len(scores):
                    scores[i] = self.scores.get(parts[i] + parts[i + 1], never)
        return parts

    def fits(self, before: str, piece: str) -> bool:
        """Whether merging leaves the two pieces side by side."""
        if self._known > 1_000_000:
            for known in self._fits.values():
                known.clear()
                known[""] = True
            self._known = 0
        self._known += 1
        self._fits[piece][before] = answer = self.merged(before + piece) == [before, piece]
        return answer

    def _short(self, text: str) -> list[str]:
        """The pieces of a text of merges that is too short to commit any before its end."""
        steps, last, begun = self._steps, [""], ""
        for end, char in enumerate(text, 1):
            read = begun + char
            begun, endings = steps.get(read) or self.step(read)
            best = char
            for piece, size, known in endings:
                before = last[end - size]
                fit = known.get(before)
                if self.fits(before, piece) if fit is None else fit:
                    best = piece
                    break
            last.append(best)
        return self._path(last, len(text))

    def pieces(self, text: str) -> Iterator[str]:
        """The pieces of the best path through ``text``, committed as soon as they are final."""
        steps, scores, merges = self._steps, self.scores, self.merges
        if merges and len(text) < 4 * self.longest:
            yield from self._short(text)
            return
        # For each boundary from ``done`` on: the last piece of its best path, and the path's score.
        last, total, done, begun = [""], [0.0], 0, ""
        for end, char in enumerate(text, 1):
            read = begun + char
            begun, endings = steps.get(read) or self.step(read)
            best, size = char, end - done  # a character can always stand alone, also outside the vocabulary
            if merges:
                for piece, length, known in endings:
                    before = last[size - length]
                    fit = known.get(before)
                    if self.fits(before, piece) if fit is None else fit:
                        best = piece
                        break
            else:
                score = -1e300
                for piece in (*(ending[0] for ending in endings), char):
                    new = total[size - len(piece)] + scores.get(piece, -1e6)
                    if new > score:
                        best, score = piece, new
                total.append(score)
            last.append(best)
            if size >= 4 * self.longest:
                common = self._common(last, size - len(begun))
                if common:
                    yield from self._path(last, common)
                    last, total, done = last[common:], total[common:], done + common
        yield from self._path(last, len(last) - 1)

    @staticmethod
    def _common(last: list[str], start: int) -> int:
        """The latest boundary that the best paths to all boundaries from ``start`` on pass through."""
        alive = set(range(start, len(last)))
        while len(alive) > 1 and 0 not in alive:
            latest = max(alive)
            alive.remove(latest)
            alive.add(latest - len(last[latest]))
        return min(alive)

    @staticmethod
    def _path(last: list[str], end: int) -> list[str]:
        path = []
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def encode_word(self, word: str) -> list[int]:
        ids: list[int] = []
        for piece in self.pieces(word):
            known = self.ids.get(piece)
            if known is not None:
                ids.append(known)
            elif self.byte_ids:
                ids.extend(self.byte_ids[b] for b in piece.encode("utf-8", "replace"))
            else:
                ids.append(self.unknown)
        return ids


class PieceCodec:
    """Encodes and decodes texts with the vocabulary of a SentencePiece model file's content."""

    def __init__(self, model: bytes, words: int = 600_000) -> None:
        # The library parses the model file and normalises texts; the search is this module's.
        self._library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self._library.vocab_size()
        names = [self._library.id_to_piece(i) for i in range(size)]
        special = [self._library.is_control(i) or self._library.is_unknown(i) or self._library.is_byte(i)
                   or self._library.is_unused(i) for i in range(size)]
        ids = {names[i]: i for i in range(size) if not special[i]}
        scores = {p: self._library.get_score(i) for p, i in ids.items()}
        byte_ids = [i for i in range(size) if self._library.is_byte(i)]
        # Scores of merges are whole ranks (0, -1, -2 ...), those of a unigram vocabulary log probabilities.
        merges = all(float(s).is_integer() for s in scores.values())
        self.vocabulary = Vocabulary(ids, scores, merges, byte_ids, self._library.unk_id())
        self._bytes = [b"" if s else n.replace(MARK, " ").encode() for n, s in zip(names, special)]
        for value, i in enumerate(byte_ids):
            self._bytes[i] = bytes([value])
        self._bytes[self._library.unk_id()] = " ⁇ ".encode()
        self._prefix = self._library.Normalize("a").startswith(MARK)
        self._words: dict[str, bytes] = {}  # the ids of each word as 32-bit integers
        self._limit = words

    def encode(self, text: str) -> np.ndarray:
        if len(self._words) > self._limit:
            self._words.clear()
        words = self._words
        found = WORDS.findall(self._library.Normalize(text)) if text else []
        for word in set(found).difference(words):
            words[word] = array("i", self.vocabulary.encode_word(word)).tobytes()
        return np.frombuffer(b"".join(map(words.__getitem__, found)), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self._prefix and text.startswith(" ") else text


def read_model(path: str) -> bytes:
    """The content of a model file on the driver; tasks get it with the job."""
    with open(os.path.expanduser(path), "rb") as file:
        return file.read()


def encode_texts(texts: DataFrame, model: bytes, key: str = "doc_id", text: str = "text",
                 check: bool = False) -> DataFrame:
    """``key`` and ``piece_ids`` of every text; with ``check`` also whether the ids decode to the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = part.column(1).to_pylist()
                ids = [None if t is None else codec.encode(t) for t in rows]
                columns = [part.column(0), pa.array(ids, pa.list_(pa.int32()))]
                if check:
                    columns.append(pa.array([None if t is None else codec.decode(i.tolist()) == t
                                             for t, i in zip(rows, ids)], pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, names)

    fields = [texts.schema[key], StructField("piece_ids", ArrayType(IntegerType()))]
    fields += [StructField("restored", BooleanType())] * check
    names = [f.name for f in fields]
    return texts.select(key, text).mapInArrow(run, StructType(fields))


def decode_ids(encoded: DataFrame, model: bytes, key: str = "doc_id", ids: str = "piece_ids") -> DataFrame:
    """``key`` and ``text`` of every list of ids (NULL for NULL)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            texts = [None if i is None else codec.decode(i) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [key, "text"])

    return encoded.select(key, ids).mapInArrow(run, StructType([encoded.schema[key], StructField("text", StringType())]))
