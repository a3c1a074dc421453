"""Token ids: equal to the library's, and the same after a round trip through files."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import token_files


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_by_word_equal_the_library(vocabulary):
    draw = random.Random(1)
    pieces = [" ", "  ", "\n", "\t", " ", "　", "\x1c", "\x1f", "\x85", "a", "Is", "'s", "'", "12", "!", "?!", "é", "漢字",
              "🙂", "<|endoftext|>", "<|", "word", "\r\n", "​", "_"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(30))) for _ in range(3000)] + ["", " ", "x" * 3000, " " * 500]
    ids, sizes = token_files.WordIds(vocabulary).lookup(texts)
    library = Tokenizer.from_str(vocabulary)
    found = [own.tolist() for own in np.split(ids, np.cumsum(sizes)[:-1])]
    assert found == [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_files_give_back_every_document_in_order(spark, tmp_path, vocabulary, monkeypatch):
    draw = random.Random(2)
    texts = [" ".join(draw.choices(["red", "green", "\n", "blue!", "ü"], k=draw.randrange(60))) for _ in range(300)]
    texts[5:8], texts[9] = [None, "", "\n"], "long word " * 60_000
    rows = [(3 * i - 50, text, 1) for i, text in enumerate(texts)]
    draw.shuffle(rows)
    documents = spark.createDataFrame(rows + [(None, "no place", 1)], "doc_id long, text string, ids int")
    folder = str(tmp_path / "files")
    token_files.write_ids(token_files.tokenize(documents, vocabulary), folder)
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_ids(spark, folder).collect()}
    library, start = Tokenizer.from_str(vocabulary), 0
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert got[3 * i - 50] == (start, ids)
        start += len(ids)
    assert len(got) == len(texts)


@pytest.mark.parametrize("n,kinds", [(1, 1), (1023, 1), (5000, 3), (700_000, 40_000)])
def test_blocks_decode_from_every_checkpoint(n, kinds):
    draw = np.random.default_rng(n)
    ids = (draw.zipf(1.3, n) % kinds).astype("<u4")
    table = token_files.Frequencies(*np.unique(ids, return_counts=True))
    words, places, states = token_files.encode_block(ids, table)
    stretch = token_files.LANES * token_files.STRIDE
    for i in reversed(range(len(places))):
        own = ids[i * stretch:(i + 1) * stretch]
        assert (token_files.decode_stretch(words, places[i], states[i], len(own), table) == own).all()
    if n > 100_000:  # close to the ids' entropy
        share = np.unique(ids, return_counts=True)[1] / n
        assert 32 * len(words) < 1.02 * -n * (share * np.log2(share)).sum()


def test_damage_is_noticed():
    ids = np.arange(90_000, dtype="<u4") % 90
    table = token_files.Frequencies(*np.unique(ids, return_counts=True))
    data = bytearray(token_files.pack(0, 0, np.array([4]), np.array([90_000]), ids, table))
    (at, numbers), = token_files._heads(bytes(data))
    data[-4 * numbers[-1]] ^= 1  # one bit of the first word changed on purpose
    with pytest.raises(ValueError, match="document 4"):
        token_files.unpack(bytes(data), at, numbers, table)


def test_an_empty_table_gives_no_documents(spark, tmp_path, vocabulary):
    documents = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_ids(token_files.tokenize(documents, vocabulary), str(tmp_path / "none"))
    assert token_files.read_ids(spark, str(tmp_path / "none")).count() == 0
