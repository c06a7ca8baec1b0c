"""Clean and mix a corpus of documents for training, one stage after another.

Each stage takes (spark, docs, folder), where docs has the columns of the documents table and folder holds the
labels and benchmark tables, and returns the documents it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import decontaminate, mixing, personal, quality, simhash
from fleetlens.sources.storage import stored, table_path


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, spark.read.parquet(table_path(folder, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs, shingle_words=3, max_distance=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a copy of a benchmark item."""
    return decontaminate.clean_documents(docs, spark.read.parquet(table_path(folder, "benchmark")))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal details in the texts by their kind; n_chars follows the new text."""
    masked = personal.mask(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose documents by source weight; ``taken`` is the number of words to use of each, repeats included."""
    return mixing.mix(docs)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
