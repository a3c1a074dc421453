"""The text operators applied to the whole tables of a folder, with production settings.

Models learn from texts whose id's CRC-32 is not a multiple of five, so the others
measure them (``held_out``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (centroids, decontamination, jaccard_join, language_id, merkle, piece_codec,
                            quality_votes, texts, token_files, topk_search, toxicity, url_filter, warc)
from ledgerlens.llm.storage import new_folder

#: Labelled texts a classifier learns from, for each label value.
LABELLED_TEXTS = 1500
#: Texts a language model learns from, for each language.
LANGUAGE_TEXTS = 300

#: (host, path, verdict) of the URL list.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit(texts.labelled_texts(documents, labels.where(~held_out()), "doc_id", "text", "toxic",
                                             LABELLED_TEXTS))


def _with_split(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; ``predicted`` is 1 from a score of 0.5."""
    documents = table(spark, folder, "documents")
    model = toxicity_model(documents, table(spark, folder, "labels"))
    return _with_split(toxicity.score_texts(documents, model), 0.5)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    documents = table(spark, folder, "documents")
    sample = texts.sample_per_label(documents.where(~held_out()).where("text is not null"), "doc_id", "lang",
                                    LANGUAGE_TEXTS)
    models = language_id.fit(sample.select("text", F.col("lang").alias("label")))
    return language_id.identify(documents, models).select("doc_id", held_out().alias("held_out"), "lang_pred",
                                                          "score", "accepted")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the URL list on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(table(spark, folder, "pages"), rules)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page into WARC archives and read them back."""
    pages = table(spark, folder, "pages")
    archives = new_folder(pages, "archives")
    warc.write_pages(pages, archives)
    page = lambda name: F.regexp_extract(name, r"(-?\d+)$", 1)
    return warc.read_records(spark, archives).where("gap is null").select(
        page("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to").cast("long")).alias("refers_to"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which."""
    report = decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return report.select("doc_id", "n_words", "n_hit", "n_items",
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))


def piece_ids(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text.

    ``model`` is the path of a model file; by default the merges vocabulary in the
    folder that TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_codec.encode_texts(table(spark, folder, "documents"), piece_codec.read_model(model), check=True)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; ``predicted`` is 1 from a score of 0.3."""
    documents = table(spark, folder, "documents")
    model = quality_votes.fit(texts.labelled_texts(documents, table(spark, folder, "labels").where(~held_out()),
                                                   "doc_id", "text", "quality", LABELLED_TEXTS))
    return _with_split(quality_votes.score_texts(documents, model), 0.3)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth vector among all others."""
    return topk_search.search(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_links(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and how many documents it is similar to."""
    return jaccard_join.join_near_duplicates(table(spark, folder, "documents"))


def dataset_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the dataset's Merkle manifest, and whether its proof leads to the root.

    To show that changes are noticed, ``n_chars`` of every seventh document by checksum is
    raised by one before its proof is checked.
    """
    values = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = table(spark, folder, "documents").select(
        F.col("doc_id").alias("key"), "lang", merkle.leaf_digest(map(F.col, values)).alias("leaf"),
        F.when(changed, merkle.leaf_digest([F.col(v) + 1 if v == "n_chars" else F.col(v) for v in values])).alias("changed"))
    before, after = F.col("before"), F.col("after")
    return merkle.manifest(leaves, "lang").select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root",
        F.sha2(F.array_join(F.zip_with(before, after, lambda a, b: F.concat(a, b)), ""), 256).alias("proof_sha256"),
        merkle.fold(F.coalesce("changed", "leaf"), before, after).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector among eight, after ten rounds."""
    return centroids.cluster(table(spark, folder, "embeddings")).withColumn(
        "centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")


def token_archive(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of every document into coded files and read them back.

    ``tokenizer`` is the path of a tokenizer file; by default the byte-level vocabulary in
    the folder that TOKENIZER_DIR names.
    """
    documents = table(spark, folder, "documents")
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        ids = token_files.tokenize(documents, file.read(), id_bytes=2)
    archive = new_folder(documents, "token-files")
    token_files.write_ids(ids, archive, id_bytes=2)
    return token_files.read_ids(spark, archive).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
