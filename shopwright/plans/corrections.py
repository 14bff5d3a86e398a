"""What rewritten order files say differently from the version that was loaded.

An order file is loaded once by name, so later versions of it are never read. This
report lists their corrections, to decide which ones to take over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright import schemas
from shopwright.operators.materialize import materialize
from shopwright.plans.entities import standardize_orders
from shopwright.sources.feeds import order_text


def missed_corrections(order_feed: DataFrame) -> DataFrame:
    """source_file, order_id, change, changed_columns, rewritten_at for each differing order.

    The earliest version of a file is compared with its latest, after cleaning, so other
    spellings of a value and moved lines don't count. Of each order id, the first line of
    a version counts; rows without an id are left out. ``change`` is 'added', 'removed' or
    'changed'; ``changed_columns`` lists the columns that differ, and is empty for the others.
    """
    versions = materialize(
        order_feed.groupBy("source_file").agg(F.min("file_mtime").alias("__first"), F.max("file_mtime").alias("__last"))
        .where("__first < __last"), "rewritten-files")
    rows = order_feed.join(versions, "source_file").where("file_mtime IN (__first, __last)")
    values = [c for c in schemas.ORDER_COLUMNS if c != "order_id"]
    row = F.struct("line_no", *values)
    later = F.col("file_mtime") == F.col("__last")
    orders = (standardize_orders(order_text(rows)).where(F.col("order_id").isNotNull())
              .groupBy("source_file", "order_id", F.col("__last").alias("rewritten_at"))
              .agg(F.min(F.when(~later, row)).alias("before"), F.min(F.when(later, row)).alias("after")))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in values]))
    one_sided = F.col("before").isNull() | F.col("after").isNull()
    return (orders.select(
        "source_file", "order_id",
        F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
        .otherwise("changed").alias("change"),
        F.when(one_sided, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
        "rewritten_at")
        .where((F.col("change") != "changed") | (F.size("changed_columns") > 0)))
