"""Revenue per order date that stays right while order files arrive.

Spark's streaming state keeps, for each order id, its newest usable row and the least and
greatest value seen, which is all that is needed whatever the order of arrival. No row is
ever too late, so there is no watermark: the state grows with the number of order ids, and
for very many of them the session should keep it in RocksDB.

Each micro-batch writes the orders whose row changed, then by how much each date's totals
change: the new values less the ones reported before. Both are partitions named by the
batch, so a batch that Spark repeats after a stop writes exactly its own output again.
Totals are the sums of these changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright import schemas
from shopwright.functions import round_cents
from shopwright.plans.entities import imputed_amount, standardize_orders
from shopwright.plans.state import write_run_partition
from shopwright.sources.feeds import order_text
from shopwright.streaming.ingest import batch_label

ORDERS = "order_id string, order_date date, amount decimal(18,2), corrected boolean, run string"
CHANGES = "order_date date, orders bigint, revenue decimal(38,2), corrected bigint, run string"


def newest_orders(landed: DataFrame, prices: DataFrame) -> DataFrame:
    """order_id, order_date, amount, corrected of every order with a usable row.

    A row is usable with an id, a date, a quantity of one or more, a known status, and an
    amount or a price (``product_id``, ``price``) to compute it from.
    """
    rows = (standardize_orders(order_text(landed))
            .join(prices.withColumnRenamed("price", "__price"), "product_id", "left")
            .withColumn("amount", round_cents(imputed_amount()))
            .where("order_id IS NOT NULL AND order_date IS NOT NULL AND amount IS NOT NULL "
                   "AND quantity >= 1 AND status IS NOT NULL"))
    value = F.struct("order_date", "amount")
    return (rows.groupBy("order_id")
            .agg(F.max(F.struct("file_mtime", "source_file", "line_no", value.alias("value"))).alias("newest"),
                 F.min(value).alias("least"), F.max(value).alias("greatest"))
            .select("order_id", "newest.value.*", (F.col("least") != F.col("greatest")).alias("corrected")))


@dataclass
class LiveRevenue:
    """The totals kept in one folder, with the state of their stream."""

    root: str

    def update(self, spark: SparkSession, source: str, prices: DataFrame,
               max_files_per_trigger: int | None = None, before_totals=None) -> None:
        """Take in everything that is new in ``source``, a Parquet table of landed order rows.

        ``before_totals(batch_id)`` is called between a batch's two writes, for monitoring.
        """
        reader = spark.readStream.schema(schemas.ORDER_FEED)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

        def each_batch(updates: DataFrame, batch_id: int) -> None:
            label = batch_label(batch_id)
            write_run_partition(updates, f"{self.root}/orders", label)
            if before_totals is not None:
                before_totals(batch_id)
            write_run_partition(self._changes(updates.sparkSession, label), f"{self.root}/changes", label)

        (newest_orders(reader.parquet(source), prices).writeStream.outputMode("update").foreachBatch(each_batch)
         .option("checkpointLocation", f"{self.root}/stream").trigger(availableNow=True).start().awaitTermination())

    def _changes(self, spark: SparkSession, label: str) -> DataFrame:
        """What one batch changes in the totals."""
        orders = spark.read.schema(ORDERS).parquet(f"{self.root}/orders")
        new = orders.where(F.col("run") == label)
        last = F.max(F.struct("run", "order_date", "amount", "corrected")).alias("last")
        old = (orders.where(F.col("run") < label).join(new.select("order_id"), "order_id", "left_semi")
               .groupBy("order_id").agg(last).select("order_id", "last.*"))
        signed = new.withColumn("sign", F.lit(1)).unionByName(old.withColumn("sign", F.lit(-1)))
        return signed.groupBy("order_date").agg(
            F.sum("sign").alias("orders"), F.sum(F.col("amount") * F.col("sign")).cast("decimal(38,2)").alias("revenue"),
            F.sum(F.col("corrected").cast("int") * F.col("sign")).alias("corrected"))

    def read(self, spark: SparkSession) -> DataFrame:
        """order_date, orders, revenue, corrected as of the last batch."""
        changes = spark.read.schema(CHANGES).parquet(f"{self.root}/changes")
        return (changes.groupBy("order_date").agg(
            F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
            F.sum("corrected").alias("corrected")).where("orders > 0"))
