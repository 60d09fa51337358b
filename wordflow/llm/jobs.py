"""The corpus operators bound to a folder of tables, each over its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wordflow.llm import (
    collocations,
    decontamination,
    language_id,
    licences,
    line_duplicates,
    mixing,
    near_duplicates as near,
    nearest,
    quality,
    secrets,
    suffix_tree,
    warc,
)
from wordflow.session import fresh_dir, read_table

GOOD_QUALITY = 0.3


def _fold(folds: int, held_out: int) -> Column:
    """Whether a document is in the fold kept out of training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out, F.lit(False))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, by distinct five-word runs."""
    return near.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents").withColumn("held_out", _fold(4, 2))
    model = language_id.train_language_model(documents.where("NOT held_out"))
    return language_id.identify_languages(documents.select("doc_id", "held_out", "text"), model).drop("text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~_fold(5, 0))
    scored = quality.score_quality(documents, quality.train_quality_model(documents, labels))
    return scored.select(
        "doc_id", _fold(5, 0).alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a language model of four fifths of the documents predicts every one of them."""
    documents = read_table(spark, tables_dir, "documents")
    scored = suffix_tree.score_texts(documents, documents.where(~_fold(5, 1)))
    return scored.withColumn("held_out", _fold(5, 1))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents, with their place."""
    return licences.licence_notices(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, as they are or with other values."""
    return decontamination.benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes; labelled good texts go first."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"), quality_ratings(spark, tables_dir))


def quality_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling weights of labelled documents: 2 for good ones, 1/2 for bad ones."""
    rating = F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5)
    return read_table(spark, tables_dir, "labels").select("doc_id", rating.alias("rating"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a web archive and list the records read back from it."""
    path = fresh_dir(spark, "archive")
    warc.write_archive(read_table(spark, tables_dir, "pages"), path)

    def page(uri: str) -> Column:
        return F.substring_index(uri, ":", -1).cast("long")

    return warc.read_archive(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of the documents with their classes of nearly equal lines."""
    return line_duplicates.line_duplicates(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: how many of each known format, and where all of them stand."""
    found = secrets.secrets(read_table(spark, tables_dir, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != secrets.NOVEL)

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, secrets.FORMATS), F.sha2(places(known), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans")
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of every language of the documents."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
