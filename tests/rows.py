"""Small made-up feed rows for tests (invented names and addresses)."""

import datetime as dt

from shopwright import schemas


def customers(spark, rows):
    """rows: (customer_id, name, email, country, signup_date); line_no from 2."""
    data = [tuple(r) + (i + 2,) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schemas.CUSTOMER_FEED)


def products(spark, rows):
    data = [tuple(r) + (i + 2,) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schemas.PRODUCT_FEED)


def orders(spark, rows, source_file="orders_2024-01-01_000-00.csv",
           mtime=dt.datetime(2024, 1, 2, 3, 0, 0)):
    """rows: (order_id, customer_id, product_id, quantity, order_date, amount, status)."""
    data = [tuple(r) + (source_file, mtime, i + 2) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schemas.ORDER_FEED)


def events(spark, rows):
    """rows: (user_id, event, ts_ms, page); rec_no from 0."""
    data = [tuple(r) + (i,) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schemas.WEB_EVENT_FEED)


def ledger(spark, rows=()):
    return spark.createDataFrame(list(rows), schemas.FILE_LEDGER)
