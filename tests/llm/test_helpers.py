import pandas as pd
import pytest
from ledgerlens.llm import language_id
from ledgerlens.llm.storage import BATCH_SETTING, stored
from ledgerlens.llm.texts import sorted_groups


@pytest.mark.parametrize("size", [1, 2, 3, 5, 100])
def test_groups_are_whole_wherever_batches_end(size):
    rows = pd.DataFrame({"a": [1, 1, 1, 1, 2, 2, 3, 3, 3, 4], "b": [1, 1, 1, 2, 2, 2, 2, 2, 2, 2], "row": range(10)})
    batches = [rows[at:at + size] for at in range(0, len(rows), size)] + [rows[:0]]
    found = [group["row"].tolist() for group in sorted_groups(iter(batches), ["a", "b"])]
    assert found == [[0, 1, 2], [3], [4, 5], [6, 7, 8], [9]]
    assert not list(sorted_groups(iter([rows[:0]]), ["a", "b"]))


def test_writing_a_step_leaves_the_sessions_batch_size(spark):
    before = spark.conf.get(BATCH_SETTING, None)
    assert stored(spark.range(3), "numbers").count() == 3
    assert spark.conf.get(BATCH_SETTING, None) == before


def test_number_signs_are_no_letters(spark):
    sample = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr")], "text string, label string")
    texts = spark.createDataFrame([(1, "\u00bd \u00b2 12"), (2, "the cat"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify(texts, language_id.fit(sample)).collect()}
    assert found == {1: "und", 2: "en", 3: "und"}


def test_languages_of_very_short_words(spark):
    sample = spark.createDataFrame([("a b", "x"), ("c d", "y")], "text string, label string")
    texts = spark.createDataFrame([(1, "a a b"), (2, "d c")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify(texts, language_id.fit(sample)).collect()}
    assert found == {1: "x", 2: "y"}
