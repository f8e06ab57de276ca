"""Labelled documents to learn from, and the fold that is never learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of ids that is kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``label`` (0 or 1) and ``text`` of at most ``rows`` labelled documents outside the held-out fold.

    If more have a label, those with the smallest hashes of their ids are
    taken, which is a random sample and the same one in every run.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "label").limit(rows))
    # At most ``rows`` ids are sent to every executor.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
