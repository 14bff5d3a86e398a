"""What a keyed merge does to a table, row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_changes(current: DataFrame, batch: DataFrame, key: str,
                  also_unique: tuple[str, ...] = ()) -> DataFrame:
    """row_key, change and changed_columns of merging ``batch`` into ``current``.

    A merge touches only keys of the batch and rows that it evicts through
    another unique column (``also_unique``), so the merged table itself is not
    needed. ``change`` is 'added', 'changed' or 'removed'; ``changed_columns``
    lists the columns that differ, in the order of ``current``, and is empty for
    the other two. Rows that stay equal do not appear, nor do null keys; but a batch row
    without a key evicts others like any row. The batch must hold each key once.
    """
    columns = [c for c in current.columns if c != key]
    evicting, batch = batch, batch.where(F.col(key).isNotNull())
    before = (current.where(F.col(key).isNotNull()).dropDuplicates([key])
              .select(key, F.struct(*columns).alias("__before")))
    after = batch.select(key, F.struct(*columns).alias("__after"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"__before.{c}").eqNullSafe(F.col(f"__after.{c}")), F.lit(c))
        for c in columns]))
    added = F.col("__before").isNull()
    touched = after.join(before, key, "left").select(
        F.col(key).alias("row_key"),
        F.when(added, "added").otherwise("changed").alias("change"),
        F.when(added, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"))
    out = touched.where((F.col("change") == "added") | (F.size("changed_columns") > 0))
    if not also_unique:
        return out
    rest = current.where(F.col(key).isNotNull()).join(batch.select(key), key, "left_anti")
    for column in also_unique:
        taken = evicting.where(F.col(column).isNotNull()).select(column)
        evicted = rest.join(taken, column, "left_semi").select(F.col(key).alias("row_key"))
        removed = evicted if column == also_unique[0] else removed.union(evicted)
    return out.unionByName(removed.distinct().select(
        "row_key", F.lit("removed").alias("change"),
        F.array().cast("array<string>").alias("changed_columns")))
