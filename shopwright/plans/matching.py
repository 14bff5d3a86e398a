"""Customers who may have been entered twice, with typing errors in the name.

Comparing all names is out of the question. Two names within ``max_edits`` edits leave an
equal text when up to that many characters are deleted from each, so short names meet at
the texts that such deletions leave. A long name has too many of them. It is cut in one part
more than there may be edits: one part stays whole and stands in the other name, moved by
``max_edits`` places at most. Names near the limit take part in both ways, so no pair is
missed. Only names that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.functions import trim_ws
from shopwright.functions.text import WHITE_SPACE
from shopwright.operators.materialize import materialize

#: Names up to this length meet by deletions.
SHORT = 20


def comparable(name: Column) -> Column:
    """Lower case, no outer white space, one space for each inner run of it."""
    return F.lower(F.regexp_replace(trim_ws(name), f"[{WHITE_SPACE}]+", " "))


def _deletions(rows: DataFrame, edits: int) -> DataFrame:
    """``rows`` with ``key``, once for each text that ``name`` leaves when up to ``edits`` characters are deleted.

    The part before the last deletion is done with; a place behind the last character deletes
    nothing more. Of equal characters in a row the first ones go, as others leave the same text.
    """
    left = rows.withColumns({"__done": F.lit(""), "__rest": F.col("name")})
    place, rest = F.col("__place"), F.col("__rest")
    for _ in range(edits):
        left = (left.withColumn("__place", F.explode(F.sequence(F.lit(1), F.length(rest) + 1)))
                .where((place == 1) | (F.substring(rest, place, F.lit(1)) != F.substring(rest, place - 1, F.lit(1))))
                .withColumns({"__done": F.concat("__done", F.substring(rest, F.lit(1), place - 1)),
                              "__rest": F.substring(rest, place + 1, F.length(rest))}))
    return left.withColumn("key", F.concat("__done", "__rest")).drop("__done", "__rest", "__place")


def _parts(name: Column, size: Column, edits: int, moves: range) -> Column:
    """What stands in ``name`` where a name of ``size`` characters has its parts, moved by ``moves``."""
    found = []
    for part in range(edits + 1):
        start, stop = (F.floor(size * i / (edits + 1)) for i in (part, part + 1))
        for move in moves:
            at = (start + move + 1).cast("int")
            text = F.when((at > 0) & (stop + move <= F.length(name)), F.substring(name, at, (stop - start).cast("int")))
            found.append(F.when(text.isNotNull(), F.concat_ws(":", size, F.lit(part), text)))
    return F.array_compact(F.array(*found))


def _keys(rows: DataFrame, edits: int, asked: bool) -> DataFrame:
    """``rows`` with ``key``, where a name can be met, or with ``asked``, where to look for others."""
    name = F.col("name")
    if asked:
        sizes = F.sequence(F.length(name) - edits, F.length(name) + edits)
        parts = F.flatten(F.transform(sizes, lambda size: _parts(name, size, edits, range(-edits, edits + 1))))
    else:
        parts = _parts(name, F.length(name), edits, range(1))
    # An outer explode, because Spark would work out the array of a plain one again to drop empty ones early.
    long = (rows.where(F.length(name) > SHORT - edits).withColumn("key", F.explode_outer(parts))
            .withColumn("key", F.concat(F.lit("\n"), "key")))
    return _deletions(rows.where(F.length(name) <= SHORT), edits).union(long)


def similar_customers(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """customer_id, similar_id, edits: the customer of the same country whose name is nearest.

    Only customers with another one within ``max_edits`` edits are listed; ties go to the
    smallest id. Equal names are found by grouping, and every other name is compared once,
    however many customers bear it.
    """
    people = customers.where("customer_id IS NOT NULL AND name IS NOT NULL AND country IS NOT NULL").select(
        "customer_id", "country", comparable(F.col("name")).alias("name"))
    people = materialize(people, "names")
    names = people.groupBy("country", "name").agg(F.min("customer_id").alias("first"), F.count("*").alias("bearers"))
    # Few bytes, but much work for each: a given number of partitions is not merged into one.
    shares = int(customers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = materialize(names.repartition(shares, "first"), "different-names")
    shared = people.join(names.where("bearers > 1"), ["country", "name"])
    second = (shared.where("customer_id <> first").groupBy("first").agg(F.min("customer_id").alias("second")))
    equal = (shared.join(second, "first").select(
        "customer_id", F.when(F.col("customer_id") == F.col("first"), F.col("second")).otherwise(F.col("first"))
        .alias("similar_id"), F.lit(0).alias("edits")))

    def spread(rows: DataFrame, asked: bool) -> DataFrame:
        return _keys(rows.select("country", "name", "first"), max_edits, asked).withColumn(
            "key", F.xxhash64("country", "key"))

    ours = spread(names.where("bearers = 1"), True).toDF("country", "name", "customer_id", "key")
    others = spread(names, False).toDF("their_country", "their_name", "similar_id", "key")
    edits = F.levenshtein("name", "their_name", max_edits)
    # Each name becomes up to hundreds of rows, which Spark's size estimate does not see: never broadcast them.
    near = (ours.join(others.hint("merge"), "key").where("country = their_country AND name <> their_name")
            .withColumn("edits", edits).where("edits >= 0")
            .groupBy("customer_id").agg(F.min(F.struct("edits", "similar_id")).alias("best"))
            .select("customer_id", "best.similar_id", "best.edits"))
    return equal.union(near)
