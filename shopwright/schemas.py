"""Schemas of the feeds, staging, warehouse and reject tables."""

import re

from pyspark.sql import types as T


_SIMPLE = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "date": T.DateType(), "timestamp": T.TimestampType(), "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE[name]


def _struct(ddl: str) -> T.StructType:
    """``"a string, b decimal(18,6)"`` as a StructType (no session needed)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl):
        if not part.strip():
            continue
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(type_name.strip()), True))
    return T.StructType(fields)


CUSTOMER_COLUMNS = ("customer_id", "name", "email", "country", "signup_date")
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "price")
ORDER_COLUMNS = ("order_id", "customer_id", "product_id", "quantity",
                 "order_date", "amount", "status")
EVENT_COLUMNS = ("user_id", "event", "ts_ms", "page")

# Data columns of each feed, without the columns that place a row in its file.
FEED_COLUMNS = {
    "customer_feed": CUSTOMER_COLUMNS,
    "product_feed": PRODUCT_COLUMNS,
    "order_feed": ORDER_COLUMNS,
    "web_event_feed": EVENT_COLUMNS,
}
CSV_FEEDS = ("customer_feed", "product_feed", "order_feed")

CUSTOMER_FEED = _struct(
    "customer_id string, name string, email string, country string, "
    "signup_date string, line_no bigint")
PRODUCT_FEED = _struct(
    "product_id string, product_name string, category string, price string, "
    "line_no bigint")
ORDER_FEED = _struct(
    "order_id string, customer_id string, product_id string, quantity string, "
    "order_date string, amount string, status string, source_file string, "
    "file_mtime timestamp, line_no bigint")
WEB_EVENT_FEED = _struct(
    "user_id string, event string, ts_ms bigint, page string, rec_no bigint")
FILE_LEDGER = _struct("filename string, loaded_at timestamp")

# The typed star schema. Required (NOT NULL) columns are listed in
# REQUIRED; Parquet does not keep non-nullability, so loads check them.
DIM_CUSTOMERS = _struct(
    "customer_id string, name string, email string, country string, "
    "signup_date date")
DIM_PRODUCTS = _struct(
    "product_id string, product_name string, category string, "
    "price decimal(18,6)")
FACT_ORDERS = _struct(
    "order_id string, customer_id string, product_id string, quantity bigint, "
    "order_date date, amount decimal(18,2), status string")
FCT_WEB_EVENTS = _struct(
    "id bigint, user_id string, event string, event_ts timestamp, page string")

REQUIRED = {
    "dim_customers": ("name", "email", "country"),
    "dim_products": ("product_name", "category", "price"),
    "fact_orders": ("customer_id", "product_id", "quantity", "order_date",
                    "amount", "status"),
    "fct_web_events": ("user_id", "event", "event_ts"),
}

WAREHOUSE = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "fact_orders": FACT_ORDERS,
    "fct_web_events": FCT_WEB_EVENTS,
}

TABLES = {
    "customer_feed": CUSTOMER_FEED,
    "product_feed": PRODUCT_FEED,
    "order_feed": ORDER_FEED,
    "web_event_feed": WEB_EVENT_FEED,
    "file_ledger": FILE_LEDGER,
    "wh_customers": DIM_CUSTOMERS,
    "wh_products": DIM_PRODUCTS,
    "wh_orders": FACT_ORDERS,
    "wh_web_events": FCT_WEB_EVENTS,
}


# Tables the nightly run writes and reads back; reading them with their
# schema skips a schema-inference pass over the files just written.
CLEAN = {
    "customers": DIM_CUSTOMERS,
    "products": DIM_PRODUCTS,
    "orders": _struct(
        "order_id string, customer_id string, product_id string, quantity bigint, "
        "order_date date, amount decimal(18,2), status string, source_file string"),
    "web_events": _struct(
        "rec_no bigint, user_id string, event string, event_ts timestamp, page string"),
}
STAGING = {
    "customers": CUSTOMER_FEED,
    "products": PRODUCT_FEED,
    "web_events": WEB_EVENT_FEED,
}
ORDER_STAGING = _struct(
    "order_id string, customer_id string, product_id string, quantity string, "
    "order_date string, amount string, status string, source_file string, "
    "file_mtime timestamp, line_no bigint, run string")
LEDGER = _struct("filename string, loaded_at timestamp, run string")
