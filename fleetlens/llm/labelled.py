"""Draw a bounded, repeatable sample of labelled texts to fit a classifier on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: one in five, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def label_share(labels: DataFrame, label: str) -> float:
    """The share of label 1 among labelled documents that aren't held out, kept off 0 and 1; 0.5 without labels."""
    share = labels.filter(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id"))).agg(F.avg(label)).first()[0]
    return 0.5 if share is None else min(max(float(share), 0.01), 0.99)


def training_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> pd.DataFrame:
    """At most about ``max_rows`` distinct labelled texts, up to half of each class: columns text and label (0 or 1).

    Held-out documents, null labels, ids and texts are left out.  A document labelled twice counts with its larger
    label.  The texts with the smallest hashes are taken, so the same tables give the same sample.
    """
    truth = labels.filter(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    rows = docs.filter(F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    rows = rows.select("doc_id", "text")
    hashed = rows.select("doc_id", F.xxhash64("text").alias("text_hash")).join(truth, "doc_id")
    hashed = hashed.groupBy("text_hash").agg(F.max("label").alias("label"), F.min("doc_id").alias("doc_id"))
    half = max_rows // 2
    chosen = [hashed.filter(F.col("label") == c).orderBy("text_hash").limit(half) for c in (0, 1)]
    # At most max_rows small rows, so they can be sent to every task instead of moving the texts.
    few = chosen[0].union(chosen[1]).withColumnRenamed("doc_id", "chosen_id")
    same = (rows["doc_id"] == few["chosen_id"]) & (F.xxhash64(rows["text"]) == few["text_hash"])
    texts = rows.join(F.broadcast(few), same).select("text_hash", rows["text"], "label")
    return texts.toPandas().drop_duplicates("text_hash").sort_values("text_hash")[["text", "label"]].reset_index(drop=True)
