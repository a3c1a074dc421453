"""The text jobs over whole folders, against plain Python. All rows are made up for the tests."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import queries


def folder_with(spark, tmp_path, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double"


@pytest.fixture
def documents(spark, tmp_path):
    """Odd rows: NULLs everywhere, empty, long and repeated texts, and a column named like a result."""
    texts = ["", None, "a b", "Ünlike\n漢字 🙂", "word " * 5000, "a b"] + [f"text {i}" for i in range(40)]
    rows = [(i * i, t, [None, "en", "de", ""][i % 4], None if i % 5 == 0 else "s", None if t is None else len(t), 0.5)
            for i, t in enumerate(texts)]
    return rows, folder_with(spark, tmp_path, documents=(rows, DOCUMENTS))


def test_dataset_proofs(spark, documents):
    rows, folder = documents
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda i, text, lang, source, n, *_: digest("".join(map(value, (i, source, lang, n, text))))

    def climb(nodes):
        """The root, and for each node the other nodes on its way and the way itself."""
        ways = [[] for _ in nodes]
        at = list(range(len(nodes)))
        while len(nodes) > 1:
            for way, place in zip(ways, at):
                run = nodes[place // 2 * 2:place // 2 * 2 + 2]
                way.append((run[:place % 2], run[place % 2 + 1:]))
            nodes, at = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)], [p // 2 for p in at]
        return nodes[0], ways

    langs = [None, "", "de", "en"]
    own = {lang: sorted(r for r in rows if r[2] == lang) for lang in langs}
    trees = {lang: climb([leaf(*r) for r in own[lang]]) for lang in langs}
    root, top = climb([trees[lang][0] for lang in langs])
    want = {}
    for lang, above in zip(langs, top):
        for row, way in zip(own[lang], trees[lang][1]):
            changed = zlib.crc32(str(row[0]).encode()) % 7 == 0
            node = leaf(*row[:4], row[4] + 1 if changed and row[4] is not None else row[4])
            for before, after in way + above:
                node = digest("".join([*before, node, *after]))
            proof = digest("".join("".join(before + after) for before, after in way + above))
            want[row[0]] = (leaf(*row), trees[lang][0], root, proof, node, node == root)
    got = {r[0]: tuple(r)[1:] for r in queries.dataset_proofs(spark, folder).collect()}
    assert got == want and {r[-1] for r in want.values()} == {True, False}


def test_token_archive(spark, documents):
    rows, folder = documents
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got, start = {r.doc_id: tuple(r)[1:] for r in queries.token_archive(spark, folder).collect()}, 0
    for row in rows:
        ids = np.array(library.encode(row[1] or "", add_special_tokens=False).ids + [0], "<u4")
        assert got[row[0]] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_vector_clusters(spark, tmp_path):
    draw = np.random.default_rng(8)
    vectors = [draw.normal(size=64).astype(np.float32).tolist() for _ in range(90)]
    folder = folder_with(spark, tmp_path, embeddings=(
        [*enumerate(vectors), (90, None), (91, [1.0] * 63), (92, [None] * 64)], "vec_id long, embedding array<float>"))
    whole = np.floor(1024 * np.array(vectors)).astype(int)
    marks = whole[sorted(range(90), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]]
    for turn in range(11):
        distance = ((whole[:, None] - marks[None]) ** 2).sum(2)
        number = distance.argmin(1)
        if turn < 10:
            marks = np.array([whole[number == n].sum(0) // max((number == n).sum(), 1) if (number == n).any() else marks[n]
                              for n in range(8)])
    least = distance.min(1)
    digests = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in marks.tolist()]
    got = sorted(map(tuple, queries.vector_clusters(spark, folder).collect()))
    assert got == [(i, n, d, least[number == n].sum(), least.sum(), digests[n]) for i, (n, d) in enumerate(zip(number, least))]
