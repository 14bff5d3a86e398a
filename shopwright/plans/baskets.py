"""Groups of products that many of the same customers buy."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.operators.materialize import materialize


def bought_together(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """products, size, customers, share, lift of every group of two or more products that at
    least two customers and at least ``min_share`` of all customers bought.

    Frequent-pattern growth finds the groups. Products that too few customers bought are
    dropped from the baskets first, so a basket holds at most the frequent products: their
    number is bounded by the products of an average customer divided by ``min_share``.
    """
    bought = materialize(orders.select("customer_id", "product_id").distinct(), "bought")
    total = bought.select("customer_id").distinct().count()
    needed = max(2, ceil(Fraction(str(min_share)) * total))
    products = materialize(bought.where("product_id IS NOT NULL").groupBy("product_id")
                           .agg(F.count("*").alias("buyers")).where(F.col("buyers") >= needed), "products")
    baskets = (bought.join(products, "product_id", "left_semi").groupBy("customer_id")
               .agg(F.collect_list("product_id").alias("items")))
    # Support is a share of the baskets; half a basket less keeps rounding out of the comparison.
    filled = baskets.count()
    found = FPGrowth(minSupport=min(1.0, (needed - 0.5) / max(filled, 1))).fit(baskets).freqItemsets
    groups = (found.where((F.size("items") > 1) & (F.col("freq") >= needed))
              .select(F.sort_array("items").alias("items"), F.col("freq").alias("customers")))
    chance = (groups.select("items", "customers", F.explode("items").alias("product_id")).join(products, "product_id")
              .groupBy("items", "customers").agg(F.product(F.col("buyers") / total).alias("chance")))
    share = F.col("customers") / F.lit(total)
    return chance.select(F.array_join("items", ",").alias("products"), F.size("items").alias("size"), "customers",
                         share.alias("share"), (share / F.col("chance")).alias("lift"))
