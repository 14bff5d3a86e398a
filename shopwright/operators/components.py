"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.operators.materialize import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: (node, root).

    ``links`` has two columns of one ordered type, ``a`` and ``b``. Rounds of two steps
    (the "large star" and "small star" of alternating contraction) point
    every node at smaller ones until only stars around the smallest node
    of each component are left; their number grows with the logarithm of
    the longest path. Each round is written to the checkpoint folder. Links
    never pass through the Spark driver, only a count and a checksum do.
    """
    now = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
           .distinct())
    before = None
    while True:
        now = materialize(now, "components")
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (both.join(least.withColumn("least", F.least("a", "least")), "a")
                 .where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        now = (large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
               .union(least).distinct())
