"""Training rows for text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is kept from training, by the CRC-32 of its id as text."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text, label`` of up to ``most`` of the ``labels(doc_id, <label>)``, drawn by a hash of the id.

    The drawn labels are few by that bound and so are broadcast; ``docs`` is scanned once.
    Labels that are null or lack a document are left out.
    """
    drawn = (
        labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")
