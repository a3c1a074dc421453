"""Benchmark decontamination by word n-grams, in DataFrame operations only.

A benchmark item's windows are its runs of ``size`` consecutive normalised words; an
item with fewer words is one window. The windows form a hash table that every
executor holds. Each text's own windows are looked up there by their full text, so a
hit is already verified, and neighbouring hits join into spans. Only hits and one row
for each text are shuffled.

The table is broadcast while it has at most ``broadcast_windows`` windows; a larger
set is joined by shuffling instead.

Defined results: NULL and empty texts have no words and are clean. Rows with the same
key and text give one row of the report. Items without words or without an id mark
nothing as theirs. Other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.url_filter import LOWER, UPPER

#: What separates words once A-Z is lower-cased: every ASCII character but digits and a-z.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The normalised words of a text, an empty array for NULL."""
    words = F.split(F.translate(text, UPPER, LOWER), GAP)
    return F.coalesce(F.array_remove(words, ""), F.array().cast("array<string>"))


def _windows(words: str, size: int) -> Column:
    """(at, window) of every run of ``size`` words; ``at`` counts from 1."""
    last = F.size(words) - (size - 1)
    runs = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.struct(
        i.alias("at"), F.array_join(F.slice(words, i, size), " ").alias("window")))
    return F.when(last >= 1, runs)


def benchmark_windows(items: DataFrame, size: int, item: str = "item_id", text: str = "text") -> DataFrame:
    """Each distinct window with its number of words and the ids of the items that hold it."""
    split = items.select(F.col(item).cast("string").alias("item"), words_of(F.col(text)).alias("words"))
    whole = F.array(F.struct(F.lit(1).alias("at"), F.array_join("words", " ").alias("window")))
    return (split.where(F.size("words") > 0)
            .select("item", F.least(F.size("words"), F.lit(size)).alias("n"),
                    F.inline(F.coalesce(_windows("words", size), whole)))
            .groupBy("window", "n").agg(F.array_sort(F.collect_set("item")).alias("items")))


def find_contamination(texts: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                       size: int = 10, broadcast_windows: int = 2_000_000) -> DataFrame:
    """The report: ``key``, ``text_hash``, ``n_words``, ``n_hit`` (words within hits), ``n_items``,
    ``items`` (ids in order) and ``spans`` (first and last word of each run of hits)."""
    windows = benchmark_windows(items, size)
    by_length = {row["n"]: row["count"] for row in windows.groupBy("n").count().collect()}  # at most `size` rows
    if sum(by_length.values()) <= broadcast_windows:
        windows = F.broadcast(windows)
    split = texts.select(key, F.xxhash64(text).alias("text_hash"), words_of(F.col(text)).alias("words"))
    none = F.array(F.struct(F.lit(0).alias("at"), F.lit(None).cast("string").alias("window")))
    runs = [F.coalesce(_windows("words", n), none) for n in sorted(by_length)]
    # The first element stands for the text itself and survives without a hit.
    scanned = split.select(key, "text_hash", F.size("words").alias("n_words"), F.inline(F.concat(none, *runs)))
    hits = (scanned.join(windows, "window", "left").where("at = 0 or n is not null")
            .groupBy(key, "text_hash")
            .agg(F.max("n_words").cast("long").alias("n_words"),
                 F.array_sort(F.collect_set(F.when(F.col("n").isNotNull(), F.struct(
                     F.col("at").alias("first"), (F.col("at") + F.col("n") - 1).alias("last"))))).alias("hits"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    empty = F.array().cast("array<struct<first:int,last:int>>")
    spans = F.aggregate("hits", empty, lambda spans, hit: F.when(
        (F.size(spans) > 0) & (F.element_at(spans, -1)["last"] >= hit["first"] - 1),
        F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(F.struct(
            F.element_at(spans, -1)["first"].alias("first"),
            F.greatest(F.element_at(spans, -1)["last"], hit["last"]).alias("last")))))
        .otherwise(F.concat(spans, F.array(hit))))
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"] + 1)
    return (hits.withColumn("spans", F.when(F.size("hits") > 0, spans).otherwise(empty))
            .select(key, "text_hash", "n_words", length.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                    "items", "spans"))


def drop_contaminated(texts: DataFrame, report: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows whose text holds no benchmark window, with all their columns."""
    dirty = report.where("n_hit > 0").select(F.col(key).alias("_key"), F.col("text_hash").alias("_hash"))
    return texts.join(dirty, texts[key].eqNullSafe(F.col("_key")) & (F.xxhash64(texts[text]) == F.col("_hash")),
                      "left_anti")


def cut_spans(texts: DataFrame, report: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows, with the words inside hits removed from their texts."""
    dirty = report.where("n_hit > 0").select(F.col(key).alias("_key"), F.col("text_hash").alias("_hash"), "spans")
    joined = texts.join(dirty, texts[key].eqNullSafe(F.col("_key")) & (F.xxhash64(texts[text]) == F.col("_hash")),
                        "left")
    # Words and gaps take turns, so a part's place tells which word it is.
    parts = F.regexp_extract_all(F.col(text), F.lit(r"([0-9A-Za-z\x{80}-\x{10FFFF}]+|[^0-9A-Za-z\x{80}-\x{10FFFF}]+)"), 1)
    starts_with_word = F.col(text).rlike(r"^[0-9A-Za-z\x{80}-\x{10FFFF}]").cast("int")
    kept = F.filter(parts, lambda part, i: ((i + starts_with_word) % 2 == 0) | ~F.exists("spans", lambda span: (
        F.floor((i + 1 + starts_with_word) / 2) - 0).between(span["first"], span["last"])))
    return joined.withColumn(text, F.when(F.col("spans").isNull(), F.col(text)).otherwise(F.array_join(kept, ""))
                             ).select(*texts.columns)
