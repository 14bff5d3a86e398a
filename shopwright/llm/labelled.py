"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample(labels: DataFrame, size: int) -> DataFrame:
    """At most ``size`` labelled rows, the same ones in every run.

    Rows are taken in the order of a hash of ``doc_id``, so the sample does
    not favour any part of the table. ``size`` bounds what may be broadcast
    or brought to the Spark driver.
    """
    return (labels.where(F.col("doc_id").isNotNull())
            .orderBy(F.xxhash64(F.col("doc_id")), F.col("doc_id")).limit(size))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: a fifth of all ids, by CRC-32."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))
