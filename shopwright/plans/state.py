"""Layout of a run-state folder.

One folder holds everything the nightly job keeps between runs::

    staging/customers, staging/products, staging/web_events   snapshots
    orders/<generation>/staging/run=<run>                     order rows
    orders/<generation>/file_log/run=<run>                    ledger rows
    order_generation                                          live generation
    clean/<entity>, rejects/rej_<entity>                      this run
    warehouse/                                                versioned star
    audit/                                                    one row per run
    reports/<report>                                          analytics

Order staging and its ledger live in a *generation*: a full replay starts
a new generation instead of deleting the old one, so nothing written by
an earlier run is ever removed. Every write of a run goes to a partition
named by the run (or stream batch), so a replayed step replaces its own
earlier output. Folder names never start with '_' or '.', which Spark's
file listing treats as hidden.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright import schemas
from shopwright.plans.warehouse import WarehouseStore, append_record, latest_record
from shopwright.session import path_exists

LEDGER_SCHEMA = "filename string, loaded_at timestamp, run string"


@dataclass
class RunState:
    root: str
    _generation: str | None = None

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    # snapshots and per-run outputs
    def staging(self, entity: str) -> str:
        return self.path("staging", entity)

    def clean(self, entity: str) -> str:
        return self.path("clean", entity)

    def rejects(self, table: str) -> str:
        return self.path("rejects", table)

    def report(self, name: str) -> str:
        return self.path("reports", name)

    @property
    def audit(self) -> str:
        return self.path("audit")

    @property
    def warehouse(self) -> WarehouseStore:
        return WarehouseStore(self.path("warehouse"))

    # order generations
    def generation(self, spark: SparkSession) -> str | None:
        """The live order generation (remembered once read or started)."""
        if self._generation is not None:
            return self._generation
        if not path_exists(spark, self.path("order_generation")):
            return None
        self._generation = latest_record(spark, self.path("order_generation"))
        return self._generation

    def start_generation(self, spark: SparkSession) -> str:
        gen = f"g{uuid.uuid4().hex[:12]}"
        append_record(spark, self.path("order_generation"), gen)
        self._generation = gen
        return gen

    def order_staging(self, gen: str) -> str:
        return self.path("orders", gen, "staging")

    def ledger(self, gen: str) -> str:
        return self.path("orders", gen, "file_log")

    def read_ledger(self, spark: SparkSession, gen: str) -> DataFrame:
        if not path_exists(spark, self.ledger(gen)):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        return spark.read.schema(schemas.LEDGER).parquet(self.ledger(gen))

    def read_order_staging(self, spark: SparkSession, gen: str) -> DataFrame:
        cols = [f.name for f in schemas.ORDER_FEED.fields]
        if not path_exists(spark, self.order_staging(gen)):
            return spark.createDataFrame([], schemas.ORDER_FEED)
        return spark.read.schema(schemas.ORDER_STAGING).parquet(self.order_staging(gen)).select(*cols)


def write_run_partition(df: DataFrame, path: str, run: str) -> None:
    """Write ``df`` as partition ``run=<run>`` of ``path``, replacing only
    that partition (dynamic partition overwrite)."""
    (df.withColumn("run", F.lit(run)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(path))
