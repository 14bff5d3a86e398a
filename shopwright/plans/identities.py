"""Customers who appear under several ids, recognised by shared email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.operators.components import components
from shopwright.operators.materialize import materialize
from shopwright.plans.analytics import money
from shopwright.plans.entities import email_failed


def customer_identities(records: DataFrame, orders: DataFrame) -> DataFrame:
    """customer_id, identity_id, id_count and identity_value, one row per id.

    ``records`` holds customer_id and email, in any number of copies. Ids with an
    email in common belong to one identity, also through other ids; the smallest
    id names it. Missing and malformed addresses link nothing. ``identity_value``
    is the total amount of all orders of the identity's ids.

    Each id is linked to the smallest id of each of its addresses, so an address
    shared by many ids gives one link per id, never all pairs.
    """
    records = materialize(records.where(F.col("customer_id").isNotNull())
                          .select("customer_id", "email").distinct(), "identity-records")
    linking = records.where(~email_failed())
    smallest = linking.groupBy("email").agg(F.min("customer_id").alias("b"))
    links = linking.join(smallest, "email").select(F.col("customer_id").alias("a"), "b")
    roots = components(links).select(F.col("node").alias("customer_id"), "root")
    spent = orders.groupBy("customer_id").agg(F.sum("amount").alias("__spent"))
    ids = (records.select("customer_id").distinct()
           .join(roots, "customer_id", "left").join(spent, "customer_id", "left")
           .select("customer_id", F.coalesce("root", "customer_id").alias("identity_id"), "__spent"))
    ids = materialize(ids, "identities")
    totals = ids.groupBy("identity_id").agg(
        F.count(F.lit(1)).alias("id_count"),
        F.coalesce(money(F.sum("__spent")), F.lit(0).cast("decimal(38,2)")).alias("identity_value"))
    return (ids.join(totals, "identity_id")
            .select("customer_id", "identity_id", "id_count", "identity_value"))
