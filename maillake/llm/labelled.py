"""Labelled documents for training, and the fold that is kept back for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth of all ids that no model learns labels from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` documents outside the held-out fold.

    Ids are taken in hash order, so the choice is random but the same every time. Ids with a null
    or contradictory label are left out.
    """
    chosen = (
        labels.filter(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy(F.col("doc_id").alias("labelled")).agg(
            F.min(label).alias("label"), F.max(label).alias("other"))
        .filter("label = other").select("labelled", "label")
        .orderBy(F.xxhash64("labelled")).limit(most)
    )
    texts = docs.select(F.col("doc_id").alias("labelled"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "labelled").select("text", "label")
