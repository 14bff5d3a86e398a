"""Reject tables: every rejected row with its reason and the run's time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quarantine(rejects: DataFrame, rejected_at: datetime) -> DataFrame:
    """Add ``rejected_at``, one literal for the whole run."""
    return rejects.withColumn("rejected_at", F.lit(rejected_at).cast("timestamp"))


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Replace the entity's reject table, also when there are no rejects."""
    rejects.write.mode("overwrite").parquet(path)
