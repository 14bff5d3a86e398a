"""Cutting lineage with a written table.

``materialize`` writes a DataFrame once as Parquet under the session's
checkpoint folder and returns a DataFrame that reads it back. Unlike a
reliable ``checkpoint()`` of an unpersisted plan it computes the input a
single time, and the read-back carries real file sizes, so the optimizer
can decide broadcasts on measured data. Later stages and retries read the
files instead of recomputing the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopwright.session import run_folder


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder; read it back."""
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
