"""Data-quality gates.

Each gate is a small DataFrame of observations with a ``passed`` flag;
the whole suite takes one aggregate per warehouse table, plus one grouped
count for duplicate order ids and one anti join per foreign key. ``enforce`` raises on the first failing gate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwright.functions.vocab import STATUSES
from shopwright.plans.analytics import money

CANONICAL_STATUSES = tuple(STATUSES.values())

# Minimum row counts of the warehouse tables.
MIN_ROWS = {"customers": 10, "products": 5, "orders": 10}

# Post-load gates, in the order they run.
SUITE = (
    "min_rows_customers", "min_rows_products", "min_rows_orders",
    "no_null_primary_keys", "no_orphan_foreign_keys", "amounts_positive",
    "quantity_positive", "no_duplicate_order_ids", "status_values",
    "totals_reconcile", "rejects_have_rows",
)


class QualityGateError(RuntimeError):
    """A quality gate failed; ``gate`` names it."""

    def __init__(self, gate: str, detail: str = ""):
        super().__init__(f"quality gate failed: {gate}" + (f" ({detail})" if detail else ""))
        self.gate = gate


@dataclass
class Warehouse:
    """The tables a gate run looks at, with the names used in reports."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    web_events: DataFrame
    names: tuple[str, str, str, str] = ("wh_customers", "wh_products", "wh_orders",
                                        "wh_web_events")


def _rows(spark: SparkSession, parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def non_empty(counts: DataFrame) -> DataFrame:
    """subject, observed, passed from (entity, rows) clean counts."""
    return counts.select(F.col("entity").alias("subject"),
                         F.col("rows").cast("bigint").alias("observed"),
                         (F.col("rows") > 0).alias("passed"))


def min_rows(wh: Warehouse, minimums: dict[str, int] | None = None) -> DataFrame:
    m = {**MIN_ROWS, **(minimums or {})}
    parts = [df.agg(F.count(F.lit(1)).alias("observed"))
               .select(F.lit(f"min_rows_{name}").alias("gate"), "observed",
                       (F.col("observed") >= m[name]).alias("passed"))
             for name, df in (("customers", wh.customers), ("products", wh.products),
                              ("orders", wh.orders))]
    return _rows(wh.orders.sparkSession, parts)


def null_primary_keys(wh: Warehouse) -> DataFrame:
    c, p, o, _ = wh.names
    parts = [df.agg(F.count_if(F.col(key).isNull()).alias("observed"))
               .select(F.lit(f"{name}.{key}").alias("subject"), "observed",
                       (F.col("observed") == 0).alias("passed"))
             for name, df, key in ((c, wh.customers, "customer_id"),
                                   (p, wh.products, "product_id"),
                                   (o, wh.orders, "order_id"))]
    return _rows(wh.orders.sparkSession, parts)


def _orphans(fact: DataFrame, fk: str, dim: DataFrame, key: str, subject: str) -> DataFrame:
    """Non-null fact keys absent from the dimension, NOT IN style: a null
    dimension key makes the check observe nothing."""
    keys = dim.where(F.col(key).isNotNull()).select(F.col(key).alias(fk)).distinct()
    orphan = (fact.where(F.col(fk).isNotNull()).select(fk)
              .join(keys, fk, "left_anti")
              .select(F.lit(1).alias("__orphan"), F.lit(0).alias("__dim_null")))
    dim_null = (dim.where(F.col(key).isNull()).limit(1)
                .select(F.lit(0).alias("__orphan"), F.lit(1).alias("__dim_null")))
    agg = orphan.unionByName(dim_null).agg(
        F.coalesce(F.sum("__orphan"), F.lit(0)).alias("__n"),
        F.coalesce(F.max("__dim_null"), F.lit(0)).alias("__has_null"))
    observed = F.when(F.col("__has_null") == 1, F.lit(0)).otherwise(F.col("__n")).cast("bigint")
    return agg.select(F.lit(subject).alias("subject"), observed.alias("observed")) \
        .withColumn("passed", F.col("observed") == 0)


def orphan_foreign_keys(wh: Warehouse) -> DataFrame:
    c, p, o, e = wh.names
    return _rows(wh.orders.sparkSession, [
        _orphans(wh.orders, "customer_id", wh.customers, "customer_id", f"{o}.customer_id"),
        _orphans(wh.orders, "product_id", wh.products, "product_id", f"{o}.product_id"),
        _orphans(wh.web_events, "user_id", wh.customers, "customer_id", f"{e}.user_id"),
    ])


def row_gates(wh: Warehouse, minimums: dict[str, int] | None = None) -> DataFrame:
    """gate, passed of all gates that look at single rows or count them, one pass per table.

    The primary-key gate has a row for each table.
    """
    m = {**MIN_ROWS, **(minimums or {})}
    rows = F.count(F.lit(1))
    known = F.coalesce(F.col("status").isin(*CANONICAL_STATUSES), F.lit(False))
    orders = {"amounts_positive": F.count_if(F.col("amount") <= 0) == 0,
              "quantity_positive": F.count_if(F.col("quantity") < 1) == 0,
              "status_values": F.count_if(~known) == 0,
              "totals_reconcile": F.coalesce(money(F.sum("amount")) > 0, F.lit(False))}
    parts = []
    for name, df, key, more in (("customers", wh.customers, "customer_id", {}),
                                ("products", wh.products, "product_id", {}),
                                ("orders", wh.orders, "order_id", orders)):
        checks = {f"min_rows_{name}": rows >= m[name],
                  "no_null_primary_keys": F.count_if(F.col(key).isNull()) == 0, **more}
        parts.append(df.agg(F.array(*[F.struct(F.lit(gate).alias("gate"), passed.alias("passed"))
                                      for gate, passed in checks.items()]).alias("checks"))
                     .select(F.inline("checks")))
    return _rows(wh.orders.sparkSession, parts)


def amounts_positive(orders: DataFrame) -> DataFrame:
    n = F.count_if(F.col("amount") <= 0)
    return orders.agg(n.alias("observed")).withColumn("passed", F.col("observed") == 0)


def quantity_positive(orders: DataFrame) -> DataFrame:
    n = F.count_if(F.col("quantity") < 1)
    return orders.agg(n.alias("observed")).withColumn("passed", F.col("observed") == 0)


def duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Distinct order ids (null as one value) on two or more rows."""
    repeated = (orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1))
    return repeated.agg(F.count(F.lit(1)).alias("observed")) \
        .withColumn("passed", F.col("observed") == 0)


def status_values(orders: DataFrame) -> DataFrame:
    """Distinct statuses outside the canonical labels, null as one value."""
    outside = (orders.select("status").distinct()
               .where(~F.coalesce(F.col("status").isin(*CANONICAL_STATUSES), F.lit(False))))
    return outside.agg(F.count(F.lit(1)).alias("observed")) \
        .withColumn("passed", F.col("observed") == 0)


def totals_reconcile(orders: DataFrame) -> DataFrame:
    observed = money(F.sum("amount"))
    return orders.agg(observed.alias("observed")) \
        .withColumn("passed", F.coalesce(F.col("observed") > 0, F.lit(False)))


def rejects_have_rows(rejects: dict[str, DataFrame], enabled: bool = True) -> DataFrame:
    parts = [df.select(F.lit(1).alias("__one")) for df in rejects.values()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    observed = F.count(F.lit(1)).alias("observed")
    passed = (F.col("observed") > 0) | F.lit(not enabled)
    return union.agg(observed).withColumn("passed", passed)


def suite(wh: Warehouse, rejects: dict[str, DataFrame], minimums: dict[str, int] | None = None,
          rejects_gate: bool = True) -> DataFrame:
    """position, gate, passed for the eleven gates, cut after the first failure.

    All gates are computed in one job; the rows after the first failing
    gate are then dropped, as if evaluation had stopped there.
    """
    spark = wh.orders.sparkSession
    parts = [row_gates(wh, minimums)]
    for name, df in (("no_orphan_foreign_keys", orphan_foreign_keys(wh)),
                     ("no_duplicate_order_ids", duplicate_order_ids(wh.orders)),
                     ("rejects_have_rows", rejects_have_rows(rejects, rejects_gate))):
        parts.append(df.select(F.lit(name).alias("gate"), "passed"))
    rows = _rows(spark, parts).groupBy("gate").agg(F.bool_and("passed").alias("passed"))
    pos = F.create_map(*[x for i, g in enumerate(SUITE, 1) for x in (F.lit(g), F.lit(i))])
    rows = rows.withColumn("position", pos[F.col("gate")].cast("int"))
    first_fail = F.min(F.when(~F.col("passed"), F.col("position"))).over(Window.partitionBy())
    return (rows.withColumn("__cut", F.coalesce(first_fail, F.lit(len(SUITE))))
            .where(F.col("position") <= F.col("__cut"))
            .select("position", "gate", "passed")
            .orderBy("position"))


def enforce(results: DataFrame) -> list[str]:
    """Raise ``QualityGateError`` for the first failing gate; else return the
    names of the passed gates in order. ``results`` is at most 11 rows."""
    passed = []
    for row in results.orderBy("position").collect():
        if not row["passed"]:
            raise QualityGateError(row["gate"])
        passed.append(row["gate"])
    return passed
