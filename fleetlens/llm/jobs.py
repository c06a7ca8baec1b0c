"""One function per job over the text tables: each takes (spark, folder) and returns a DataFrame.

The folder holds documents, labels, benchmark, pages, conversations and embeddings as Parquet tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (
    alignment,
    decontaminate,
    mixing,
    neighbours,
    passages,
    personal,
    quality,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from fleetlens.llm.labelled import held_out
from fleetlens.sources.storage import shared_root, stored, table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, give each record its own gzip member, and read all records back.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to; repeated payloads are revisits.
    """
    place = f"{shared_root(spark)}/archives/{uuid.uuid4().hex}"
    archives = stored(warc.write_archives(_table(spark, folder, "pages"), f"{place}/streams"), "archives")
    # A list of paths is tiny, so Spark would join its partitions; a fixed number gives each archive a task.
    spread = archives.repartition(max(1, archives.count()))
    index = stored(warc.normalise(spread, f"{place}/records"), "archive-index")
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's text for quality: doc_id, held_out, score and predicted (1 from 0.3 on)."""
    docs = _table(spark, folder, "documents")
    score = quality.score_column(quality.quality_model(docs, _table(spark, folder, "labels")), docs["text"])
    return _scored(docs, score, 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's text for toxicity: doc_id, held_out, score and predicted (1 from 0.5 on)."""
    docs = _table(spark, folder, "documents")
    score = toxicity.score_column(toxicity.toxicity_model(docs, _table(spark, folder, "labels")), docs["text"])
    return _scored(docs, score, 0.5)


def _scored(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share a passage of 50 words or more with another, with the passages and their class."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal details in every document: counts per kind, a digest of the plain finds, and all spans."""
    found = personal.personal_data(_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(personal.spans_text(F.col("base")), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, personal.KINDS), digest, personal.spans_text(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint, and the smallest doc_id of its group of near-duplicates."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", hexed.alias("fingerprint"), "component_id")


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each copy of a benchmark item in a document, edited ones included, with its alignment score."""
    return decontaminate.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors by cosine to each vector whose id is divisible by 50."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources weighing 1, 2, 3, repeating, takes."""
    mixed = mixing.mixed(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens of each document line up, and how usual the pairs that meet are in all documents."""
    byte_level, pieces = alignment.load_tokenizers()
    found = alignment.aligned(_table(spark, folder, "documents"), byte_level, pieces)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    found = found.withColumn("groups_sha256", digest).drop("groups")
    counted = alignment.with_corpus_counts(found, alignment.vocabulary_size(pieces))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_tokens(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """How many tokens every document has, and whether it exceeds ``limit``."""
    docs = _table(spark, folder, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(docs["text"], token_counts.load_tokenizer()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
