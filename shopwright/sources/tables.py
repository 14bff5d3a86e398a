"""Typed access to a folder of feed and warehouse tables.

A run reads its inputs from one folder holding one Parquet table per
feed (``customer_feed``, ``product_feed``, ``order_feed``,
``web_event_feed``), the ledger of loaded order files (``file_ledger``)
and the warehouse left by the previous run (``wh_customers``,
``wh_products``, ``wh_orders``, ``wh_web_events``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright import schemas
from shopwright.sources.feeds import trim_headers


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, columns bound by name to the known schema.

    Column names are matched after stripping outer spaces. In a feed, a data
    column that the table lacks is null, and an unknown column of a CSV feed
    fails the read. Any other missing column fails the read too, so that a
    warehouse column never slips through as nulls.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = schemas.TABLES.get(name)
    if schema is None:
        return trim_headers(df)
    by_name = {c.strip(): c for c in df.columns}
    optional = schemas.FEED_COLUMNS.get(name, ())
    missing = [c for c in schema.names if c not in by_name and c not in optional]
    if missing:
        raise ValueError(f"table {name} lacks column(s) {missing}")
    unknown = [c for c in by_name if c not in schema.names]
    if unknown and name in schemas.CSV_FEEDS:
        raise ValueError(f"table {name} has unknown column(s) {unknown}")
    return df.select(*[
        (F.col(f"`{by_name[f.name]}`") if f.name in by_name else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


class Tables:
    """Lazy accessor: ``Tables(spark, folder).order_feed`` is a DataFrame."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
