"""Revenue, customer and order-trend reports over the published warehouse.

Money sums are exact decimals rounded half away from zero to cents.
Reports that join orders to a dimension first aggregate orders per
dimension key (partial aggregation collapses a hot customer or product
on the map side), then join the much smaller per-key table, then
aggregate per attribute. A run that writes all reports sums the orders once
(``order_totals``) and builds them from that. No report filters on status: cancelled orders
count as revenue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions import trim_ws, utc_day
from shopwright.plans.entities import DUPLICATE_ORDER_ID

MONEY = "decimal(38,2)"


def money(c: Column) -> Column:
    """Round half away from zero to two places, typed ``decimal(38,2)``."""
    return F.round(c, 2).cast(MONEY)


def mean_cents(total: str, n: str) -> Column:
    """``total / n`` rounded half away from zero to cents, exactly.

    Works on integer cents with integral division, so no intermediate
    decimal rounding can move a value across a half-cent boundary.
    """
    cents = f"CAST({total} * 100 AS DECIMAL(38,0))"
    q = F.expr(f"(abs({cents}) * 2 + {n}) div ({n} * 2)").cast("decimal(38,0)")
    signed = F.when(F.expr(cents) < 0, -q).otherwise(q)
    return F.when(F.col(n) > 0, (signed / 100).cast(MONEY))


def _measures(orders: DataFrame) -> DataFrame:
    """What reports sum. A row of ``order_totals`` has it; an order row is a total of one."""
    if "n_rows" in orders.columns:
        return orders
    return (orders.withColumn("n_rows", F.lit(1))
            .withColumn("n_ids", F.col("order_id").isNotNull().cast("int"))
            .withColumn("n_amounts", F.col("amount").isNotNull().cast("int")))


def _totals() -> list[Column]:
    return [F.sum("n_rows").alias("n_rows"), F.sum("n_ids").alias("n_ids"),
            F.sum("n_amounts").alias("n_amounts"), F.sum("amount").alias("amount")]


def order_totals(orders: DataFrame) -> DataFrame:
    """Orders summed for all reports in one scan.

    ``totals_by`` tells which rows hold totals by product, by customer and day, and
    by status. Each report takes the rows of its kind in place of order rows.
    """
    keys = ["product_id", "customer_id", "order_date", "status"]
    kind = (F.when(F.grouping("product_id") == 0, "product")
            .when(F.grouping("status") == 0, "status").otherwise("customer_day"))
    return (_measures(orders)
            .groupingSets([["product_id"], ["customer_id", "order_date"], ["status"]], *keys)
            .agg(kind.alias("totals_by"), *_totals()))


def _per_key(orders: DataFrame, key: str) -> DataFrame:
    return (_measures(orders).where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.sum("n_ids").alias("__orders"),
                 F.sum("amount").alias("__revenue"),
                 F.sum("n_amounts").alias("__amounts"),
                 F.max("order_date").alias("__last")))


def revenue_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """category, order_count, total_revenue, avg_order_value; top revenue first."""
    per_product = _per_key(orders, "product_id").join(
        products.select("product_id", "category"), "product_id", "inner")
    g = per_product.groupBy("category").agg(
        F.sum("__orders").alias("order_count"),
        F.sum("__revenue").alias("__total"),
        F.sum("__amounts").alias("__n"))
    return (g.select("category", F.col("order_count").cast("bigint"),
                     money(F.col("__total")).alias("total_revenue"),
                     mean_cents("__total", "__n").alias("avg_order_value"))
            .orderBy(F.desc("total_revenue"), F.asc("category")))


def top_customers(orders: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest lifetime value, ranked 1..n.

    Ranked by rounded lifetime value descending, then customer id. The
    top rows come from a distributed take-ordered, so only ``n`` rows per
    task travel; the rank is then assigned over those ``n`` rows.
    """
    per_customer = _per_key(orders, "customer_id").join(
        customers.select("customer_id", "name", "country"), "customer_id", "inner")
    scored = per_customer.select(
        "customer_id", "name", "country",
        F.col("__orders").cast("bigint").alias("order_count"),
        money(F.col("__revenue")).alias("lifetime_value"),
        F.col("__last").alias("last_order_date"))
    order = [F.desc("lifetime_value"), F.asc("customer_id")]
    top = scored.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "customer_id", "name", "country", "order_count",
                         "lifetime_value", "last_order_date").orderBy("rank")


def daily_order_trend(orders: DataFrame) -> DataFrame:
    """order_date, orders, revenue, unique_customers; by date ascending."""
    return (_measures(orders).groupBy("order_date")
            .agg(F.sum("n_rows").alias("orders"),
                 money(F.sum("amount")).alias("revenue"),
                 F.count_distinct("customer_id").alias("unique_customers"))
            .orderBy("order_date"))


def daily_unique_customers_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per order date: exact order count and a HyperLogLog++ estimate of
    distinct customers (relative standard deviation ``rsd``).

    Sketches merge by register maximum, so the estimate does not depend
    on partitioning or row order, and no per-day customer set is shuffled.
    """
    return (orders.groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("unique_customers_est"))
            .orderBy("order_date"))


def revenue_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """country, orders, revenue; highest revenue first."""
    per_customer = _per_key(orders, "customer_id").join(
        customers.select("customer_id", "country"), "customer_id", "inner")
    g = per_customer.groupBy("country").agg(
        F.sum("__orders").cast("bigint").alias("orders"),
        money(F.sum("__revenue")).alias("revenue"))
    return g.orderBy(F.desc("revenue"), F.asc("country"))


def order_status_breakdown(orders: DataFrame) -> DataFrame:
    """status, count, value; most frequent first."""
    return (_measures(orders).groupBy("status")
            .agg(F.sum("n_rows").alias("count"),
                 money(F.sum("amount")).alias("value"))
            .orderBy(F.desc("count"), F.asc("status")))


def rejects_summary(rejects: dict[str, DataFrame]) -> DataFrame:
    """table_name, reason, rows over the named reject tables."""
    parts = [df.select(F.lit(name).alias("table_name"), "reason")
             for name, df in rejects.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return (union.groupBy("table_name", "reason")
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("table_name", "reason"))


def star_join(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with customer country and product category; orphans drop out."""
    return (orders.select("order_id", "customer_id", "product_id", "order_date",
                          "amount", "status")
            .join(customers.select("customer_id", "country"), "customer_id", "inner")
            .join(products.select("product_id", "category"), "product_id", "inner")
            .select("order_id", "customer_id", "product_id", "order_date", "amount",
                    "status", "country", "category"))


def browse_to_order(events: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per category, how often customers who viewed a product later ordered it.

    All views of one product page by one user are one interest. Orders of that
    product by that user on or after the UTC day of the first view convert it,
    whatever their status. Columns: category, interests, converted, conversion
    (their ratio) and revenue, the total amount of the converting orders.
    """
    pages = products.where(F.col("product_id").isNotNull()).select(
        F.concat(F.lit("/product/"), "product_id").alias("page"), "product_id", "category")
    views = (events.where(F.lower(trim_ws(F.col("event"))) == "view")
             .groupBy("user_id", "page").agg(F.min(utc_day(F.col("event_ts"))).alias("__first")))
    interests = views.join(pages, "page").drop("page")
    bought = (orders.groupBy(F.col("customer_id").alias("user_id"), "product_id", "order_date")
              .agg(F.sum("amount").alias("__amount")))
    later = F.col("order_date") >= F.col("__first")
    per_interest = (interests.join(bought, ["user_id", "product_id"], "left")
                    .groupBy("user_id", "product_id", "category")
                    .agg(F.coalesce(F.bool_or(later), F.lit(False)).alias("__converted"),
                         F.sum(F.when(later, F.col("__amount"))).alias("__revenue")))
    g = per_interest.groupBy("category").agg(
        F.count(F.lit(1)).alias("interests"),
        F.count_if("__converted").alias("converted"),
        F.coalesce(money(F.sum("__revenue")), F.lit(0).cast("decimal(38,2)")).alias("revenue"))
    return g.select("category", "interests", "converted",
                    (F.col("converted") / F.col("interests")).cast("double").alias("conversion"),
                    "revenue").orderBy("category")


def stale_orders(orders: DataFrame, tagged: DataFrame) -> DataFrame:
    """Warehouse orders that this run's cleaning no longer supports, with the cause.

    ``tagged`` holds the staged orders with their reject reason. The cause is that
    of the first staged row of the order id, or 'not in the files'. Orders that
    come out clean, even with other values, are not stale.
    """
    first = (tagged.where(F.col("order_id").isNotNull()
                          & ~F.col("reason").eqNullSafe(DUPLICATE_ORDER_ID))
             .select("order_id", F.coalesce("reason", F.lit("")).alias("__reason")))
    return (orders.where(F.col("order_id").isNotNull())
            .join(first, "order_id", "left")
            .where(~F.col("__reason").eqNullSafe(""))
            .select("order_id", "customer_id", "order_date", "amount", "status",
                    F.coalesce("__reason", F.lit("not in the files")).alias("cause")))
