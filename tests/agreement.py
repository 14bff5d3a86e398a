"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("customer_feed", "product_feed", "order_feed", "file_ledger", "web_event_feed",
          "wh_customers", "wh_products", "wh_orders", "wh_web_events", "run_log", "raw_drops")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        return ("n", round(v, 9))
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return ("n", decimal.Decimal(v).normalize() if isinstance(v, decimal.Decimal) else decimal.Decimal(v))
    if v is None:
        return ("", "")
    return (type(v).__name__, v)


def rows_of_spark(df) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    from collections import Counter
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark={len(spark_rows)} duckdb={len(duck_rows)}\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}")
