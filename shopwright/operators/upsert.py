"""Keyed merges of a batch into a target table.

Parquet has no MERGE: the merged table is computed as target rows whose
key no batch row takes (an anti join) plus the batch, and written to a
new location by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Batch rows replace target rows with the same key; the rest stay.

    A null key equals nothing, as in a nullable primary key, so null-key
    batch rows are added beside null-key target rows. Columns are the
    target's. An empty batch returns the target's rows.
    """
    return upsert_any_key(target, batch, (key,))


def upsert_any_key(target: DataFrame, batch: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Evict every target row that shares **any** unique key with the batch.

    Used where a table has more than one unique column (customer id and
    email): a new id taking an existing email evicts the old row.
    """
    cols = target.columns
    survivors = target
    for key in keys:
        taken = batch.where(F.col(key).isNotNull()).select(key).distinct()
        survivors = survivors.join(taken, on=key, how="left_anti")
    return survivors.select(*cols).unionByName(batch.select(*cols))
