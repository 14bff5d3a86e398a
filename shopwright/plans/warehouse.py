"""Merging a run's clean entities into the star schema and publishing it.

Candidate tables are computed from the previous warehouse and this run's
clean batches, checked against the schema contract and only then
published, all four together: a failed check leaves the published
warehouse as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright import schemas
from shopwright.operators.numbering import number_rows
from shopwright.operators.upsert import upsert, upsert_any_key
from shopwright.session import path_exists

TABLES = ("dim_customers", "dim_products", "fact_orders", "fct_web_events")


class SchemaContractError(RuntimeError):
    """A required warehouse column holds nulls."""


def load_customers(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert on customer id **or** email: either match evicts the old row."""
    cols = [f.name for f in schemas.DIM_CUSTOMERS.fields]
    return upsert_any_key(current.select(*cols), batch.select(*cols),
                          ("customer_id", "email"))


def load_products(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert on product id; no history is kept."""
    cols = [f.name for f in schemas.DIM_PRODUCTS.fields]
    return upsert(current.select(*cols), batch.select(*cols), "product_id")


def load_orders(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert on order id; lineage columns of the batch are dropped."""
    cols = [f.name for f in schemas.FACT_ORDERS.fields]
    return upsert(current.select(*cols), batch.select(*cols), "order_id")


def max_event_id(current: DataFrame) -> int:
    """Largest surrogate id used so far (0 for an empty table)."""
    row = current.agg(F.max("id").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def surrogate_key(batch: DataFrame, previous_max: int, order: str = "rec_no") -> DataFrame:
    """Number the batch previous_max + 1, + 2, ... in ``order``."""
    return number_rows(batch, [F.col(order)], "id", start=previous_max + 1)


def load_web_events(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace the keyless event fact with the batch, numbering it past the
    previous maximum id; an empty batch keeps the current snapshot."""
    cols = [f.name for f in schemas.FCT_WEB_EVENTS.fields]
    if batch.isEmpty():
        return current.select(*cols)
    return surrogate_key(batch, max_event_id(current)).select(*cols)


def schema_contract(candidates: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, nulls, ok for every required column.

    One aggregate per table counts the nulls of all its required columns.
    """
    parts = []
    for table, required in schemas.REQUIRED.items():
        if table not in candidates:
            continue
        counts = candidates[table].agg(*[F.count_if(F.col(c).isNull()).alias(c)
                                         for c in required])
        stacked = counts.unpivot([], list(required), "column_name", "nulls")
        parts.append(stacked.select(F.lit(table).alias("table_name"), "column_name",
                                    F.col("nulls").cast("bigint").alias("nulls")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("ok", F.col("nulls") == 0)


def check_contract(contract: DataFrame) -> None:
    """Raise ``SchemaContractError`` naming every required column with nulls."""
    bad = contract.where(~F.col("ok")).collect()
    if bad:
        detail = ", ".join(f"{r['table_name']}.{r['column_name']}={r['nulls']}" for r in bad)
        raise SchemaContractError(f"null values in required columns: {detail}")


RECORD = "number bigint, value string"


def latest_record(spark: SparkSession, path: str) -> str | None:
    """The value appended last to the table of records at ``path``."""
    row = spark.read.schema(RECORD).parquet(path).orderBy(F.desc("number")).first()
    return row["value"] if row else None


def append_record(spark: SparkSession, path: str, value: str) -> None:
    """Append ``value`` as the latest record; earlier records stay."""
    last = (spark.read.schema(RECORD).parquet(path).agg(F.max("number")).first()[0]
            if path_exists(spark, path) else None)
    (spark.createDataFrame([((last or 0) + 1, value)], RECORD)
     .coalesce(1).write.mode("append").parquet(path))


@dataclass
class WarehouseStore:
    """Versioned warehouse folder.

    Each publish writes the four tables under ``versions/<version>/`` and
    then appends a record that names the version; the latest record counts.
    Readers so switch to all four tables at once. Nothing is overwritten, so
    a publish that fails at any point leaves the previous version live.
    """

    root: str

    def _pointer(self) -> str:
        return f"{self.root.rstrip('/')}/current"

    def current_version(self, spark: SparkSession) -> str | None:
        if not path_exists(spark, self._pointer()):
            return None
        return latest_record(spark, self._pointer())

    def table_path(self, version: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/versions/{version}/{table}"

    def read(self, spark: SparkSession, table: str) -> DataFrame | None:
        version = self.current_version(spark)
        if version is None:
            return None
        return spark.read.schema(schemas.WAREHOUSE[table]).parquet(self.table_path(version, table))

    def publish(self, spark: SparkSession, version: str, tables: dict[str, DataFrame]) -> None:
        """Write the tables of ``version`` and make it the live version."""
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(self.table_path(version, name))
        self.publish_version(spark, version)

    def publish_version(self, spark: SparkSession, version: str) -> None:
        """Point readers at an already written version."""
        append_record(spark, self._pointer(), version)
