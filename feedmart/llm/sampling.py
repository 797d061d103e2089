"""Bounded samples of labelled rows, chosen by a hash of the id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_bucket(column: str, buckets: int) -> Column:
    """crc32 of the id written as text, modulo ``buckets``; null ids give null."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(buckets))


def labelled_sample(labels: DataFrame, docs: DataFrame, id_col: str, text_col: str, label_col: str,
                    per_label: int) -> DataFrame:
    """Up to ``per_label`` rows of each label 0 and 1 with their texts: id, text, label, weight.

    ``labels`` holds id and label. ``weight`` is the share of the label's rows that each chosen
    row stands for, so weighted sums estimate those of all labelled rows. The chosen ids are few
    and sent to every task, so texts are not shuffled.
    """
    known = labels.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).distinct()
    parts = []
    for label in (0, 1):
        rows = known.where(F.col("label") == label)
        total = rows.count()
        parts.append(rows.orderBy(F.xxhash64("id"), "id").limit(per_label)
                     .withColumn("weight", F.lit(max(total, 1) / max(min(total, per_label), 1))))
    chosen = F.broadcast(parts[0].unionByName(parts[1]))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(chosen, "id").select("id", F.coalesce("text", F.lit("")).alias("text"), "label", "weight")
