"""Labelled rows for training, and the fold kept out of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on; more are not needed for models of this size.
MAX_LABELLED = 20_000


def held_out(doc_id: Column | str) -> Column:
    """True for the third of the ids whose labels no model may learn from; false for a null id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def training_labels(labels: DataFrame, label: str, most: int = MAX_LABELLED) -> DataFrame:
    """doc_id, label (0 or 1) of at most ``most`` rows outside the held-out fold, chosen by hash.

    Rows without id or label are left out; contradicting labels of an id count as the larger.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out("doc_id"))
    return known.groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
