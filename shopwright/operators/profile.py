"""Column profiles of raw feeds: missing share, distinct values, padding,
dollar prefixes and date layouts.

Per feed, one aggregate over the wide table computes every count for
every column in a single scan; its one result row is then exploded into
one row per column. Exact distinct counts come from a separate
(column, value) distinct, which spreads the shuffle by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.dates import date_format_index
from shopwright.functions.text import is_na_token, is_padded, trim_ws

METRICS = ("missing", "padded", "dollar", "iso_dates", "us_dates", "mon_dates",
           "dayfirst_dates")


def _missing(v, csv_rule: bool):
    return (v.isNull() | is_na_token(v)) if csv_rule else v.isNull()


def _text(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


def long_form(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, value) with every value as text."""
    return (_text(df, columns).unpivot([], columns, "column_name", "value")
            .withColumn("table_name", F.lit(table_name)))


def _wide_counts(df: DataFrame, columns: list[str], csv_rule: bool, exact: bool,
                 rsd: float) -> DataFrame:
    """One row of counts for every column; each per-value test is computed
    once per row in a projection, then only counted."""
    flags = []
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        v = F.col(c)
        missing = _missing(v, csv_rule)
        flags.append(missing.alias(f"{c}__is_missing"))
        aggs.append(F.count_if(F.col(f"{c}__is_missing")).alias(f"{c}__missing"))
        if not exact:
            aggs.append(F.approx_count_distinct(F.when(~F.col(f"{c}__is_missing"), v), rsd)
                        .alias(f"{c}__distinct_est"))
            continue
        flags += [is_padded(v).alias(f"{c}__is_padded"),
                  trim_ws(v).startswith("$").alias(f"{c}__is_dollar"),
                  date_format_index(v).alias(f"{c}__fmt")]
        aggs += [F.count_if(F.col(f"{c}__is_padded")).alias(f"{c}__padded"),
                 F.count_if(F.col(f"{c}__is_dollar")).alias(f"{c}__dollar")]
        aggs += [F.count_if(F.col(f"{c}__fmt") == i).alias(f"{c}__{name}")
                 for i, name in enumerate(METRICS[3:], start=1)]
    text = _text(df, columns)
    return text.select(*columns, *flags).agg(*aggs)


def profile_table(df: DataFrame, table_name: str, columns: list[str], csv_rule: bool,
                  exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """One profile row per column of ``df``.

    The estimate-only profile groups the long form by column, which keeps
    one HyperLogLog sketch per group instead of many in a single buffer.
    """
    if not exact:
        values = long_form(df, table_name, columns)
        missing = _missing(F.col("value"), csv_rule)
        return (values.groupBy("table_name", "column_name")
                .agg(F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("missing"),
                     F.approx_count_distinct(F.when(~missing, F.col("value")), rsd)
                     .cast("double").alias("distinct_est")))
    wide = _wide_counts(df, columns, csv_rule, exact, rsd)
    metrics = METRICS if exact else ("missing", "distinct_est")
    per_column = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 *[F.col(f"{c}__{m}").alias(m) for m in metrics])
        for c in columns]))
    rows = (wide.select("rows", per_column.alias("p"))
            .select(F.lit(table_name).alias("table_name"), "p.column_name", "rows",
                    *[F.col(f"p.{m}").alias(m) for m in metrics]))
    if not exact:
        return rows.withColumn("distinct_est", F.col("distinct_est").cast("double"))
    values = long_form(df, table_name, columns)
    distinct = (values.where(~_missing(F.col("value"), csv_rule))
                .select("column_name", "value").distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    return (rows.join(distinct, "column_name", "left")
            .withColumn("distinct_values", F.coalesce(F.col("distinct_values"), F.lit(0)))
            .withColumn("missing_share", (F.col("missing") / F.col("rows")).cast("double")))
