"""The nightly run from raw files: a landing folder, and a table of files night by night."""

import csv
import datetime as dt
import io
import json
import os

import duckdb
import pandas as pd
import pytest

from shopwright import catalog, duckdb_sql, schemas
from shopwright.plans import nightly
from tests import agreement
from tests.test_sources import write

MIN = {"customers": 1, "products": 1, "orders": 1}


def land_snapshots(folder):
    """Made-up snapshots for the test, customers in two files."""
    write(folder, "customers_000.csv", "customer_id,name,email,country\n"
                                       "C1,Ann,ann@example.test,usa\n")
    write(folder, "customers_001.csv", "name,email,country,customer_id,signup_date\n"
                                       "Bo,bo@example.test,india,C2,2024-01-01\n"
                                       "Later copy,other@example.test,india,C1,\n")
    write(folder, "products_000.csv", "product_id,product_name,category,price\nP1,Lamp,home,$9.99\n")
    write(folder, "web_events_000.json", '[{"user_id": "C1", "event": "view", "ts_ms": 1688400000000}]')


def replayed_in_duckdb(drops):
    """The nights one after another, files parsed in Python and each run stated in SQL."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("wh_customers", "wh_products", "wh_orders", "wh_web_events", "order_feed",
                 "customer_feed", "product_feed", "web_event_feed", "file_ledger"):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                            for f in schemas.TABLES[name].fields)
        con.execute(f"CREATE TABLE {name} ({columns})")
    folder, loaded, out = {}, {}, []

    def fill(table, rows):
        batch = pd.DataFrame(rows, columns=schemas.TABLES[table].names, dtype=object)
        if rows:
            con.execute(f"INSERT INTO {table} SELECT * FROM batch")

    def lines(name, columns):
        for i, row in enumerate(csv.DictReader(io.StringIO(folder[name]))):
            yield [row.get(c) for c in columns], i + 2

    for night in sorted({d for d, _, _ in drops}):
        folder.update({name: content for d, name, content in drops if d == night})
        for table, prefix, columns in (("customer_feed", "customers_", schemas.CUSTOMER_COLUMNS),
                                       ("product_feed", "products_", schemas.PRODUCT_COLUMNS)):
            con.execute(f"DELETE FROM {table}")
            rows = [values for name in sorted(folder) if name.startswith(prefix)
                    for values, _ in lines(name, columns)]
            fill(table, [values + [i] for i, values in enumerate(rows)])
        con.execute("DELETE FROM web_event_feed")
        events = [e for name in sorted(folder) if name.startswith("web_events_")
                  for e in json.loads(folder[name])]
        fill("web_event_feed", [[e.get(c) for c in schemas.EVENT_COLUMNS] + [i]
                                for i, e in enumerate(events)])
        new = [n for n in sorted(folder) if n.startswith("orders_") and n not in loaded]
        at = dt.datetime(night.year, night.month, night.day)
        for name in new:
            loaded[name] = night
            fill("order_feed", [v + [name, at, i] for v, i in lines(name, schemas.ORDER_COLUMNS)])
            fill("file_ledger", [[name, at]])
        outcome = con.execute(duckdb_sql.ETL_END_TO_END_SQL).fetchone()
        if outcome[0] == "success":
            for table, merged in (("wh_customers", "cand_c"), ("wh_products", "cand_p"),
                                  ("wh_orders", "cand_o"), ("wh_web_events", "cand_e")):
                con.execute(f"CREATE TABLE next_{table} AS {duckdb_sql.MERGED} SELECT * FROM {merged}")
            for table in ("wh_customers", "wh_products", "wh_orders", "wh_web_events"):
                con.execute(f"DROP TABLE {table}")
                con.execute(f"ALTER TABLE next_{table} RENAME TO {table}")
        live = con.execute("SELECT count(*), coalesce(sum(amount), 0) FROM wh_orders").fetchone()
        out.append((night, *outcome[:2], len(new), *outcome[2:], *live))
    return out


def test_replayed_nights(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    drops = duckdb.execute("SELECT run_date, file_name, content FROM read_parquet(?)",
                           [f"{tables}/raw_drops.parquet"]).fetchall()
    want = [tuple(agreement._norm(v) for v in r) for r in replayed_in_duckdb(drops)]
    assert agreement.rows_of_spark(catalog.replay_nights(spark, tables)) == want
