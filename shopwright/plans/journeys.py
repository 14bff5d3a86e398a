"""Which sequences of web events lead to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions import trim_ws
from shopwright.operators.materialize import materialize

PURCHASE = "purchase"


def journeys(events: DataFrame) -> DataFrame:
    """user_id, event, event_ts, id and ``journey``: the user's purchases before each event.

    Events sent twice count once. Purchases are counted per user and hour first, and
    hours summed up, so that a user with very many events never fills one task.
    """
    once = (events.select("user_id", F.lower(trim_ws(F.col("event"))).alias("event"), "event_ts", "page", "id")
            .groupBy("user_id", "event", "event_ts", "page").agg(F.min("id").alias("id"))
            .withColumn("hour", F.date_trunc("hour", "event_ts")))
    once = materialize(once, "events")
    bought = F.coalesce((F.col("event") == PURCHASE).cast("long"), F.lit(0))
    earlier = (Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = (once.groupBy("user_id", "hour").agg(F.sum(bought).alias("n"))
             .select("user_id", "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = (Window.partitionBy("user_id", "hour").orderBy("event_ts", "id")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (once.withColumn("journey", F.coalesce(F.sum(bought).over(within), F.lit(0)))
            .join(hours, ["user_id", "hour"])
            .select("user_id", "event", "event_ts", "id", (F.col("journey") + F.col("before")).alias("journey")))


def purchase_paths(events: DataFrame) -> DataFrame:
    """path, purchases, customers, avg_seconds for each way to a purchase.

    A journey runs from the first event after a user's previous purchase to the next
    one. Its path names each different event once, in the order of first occurrence.
    """
    steps = (journeys(events).groupBy("user_id", "journey", "event")
             .agg(F.min(F.struct("event_ts", "id")).alias("first")))
    ordered = F.sort_array(F.collect_list(F.struct("first", "event")))  # a handful of kinds of events
    paths = (steps.groupBy("user_id", "journey").agg(ordered.alias("steps"))
             .where(F.exists("steps", lambda s: s["event"] == PURCHASE))
             .select("user_id", F.array_join("steps.event", " > ").alias("path"),
                     (F.unix_micros(F.element_at("steps", -1)["first"]["event_ts"])
                      - F.unix_micros(F.element_at("steps", 1)["first"]["event_ts"])).alias("micros")))
    return paths.groupBy("path").agg(
        F.count("*").alias("purchases"), F.count_distinct("user_id").alias("customers"),
        (F.sum("micros") / F.count("*") / 1_000_000).alias("avg_seconds"))
