"""Snapshot feeds as text: the missing-value rule and staging selections."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright import schemas
from shopwright.functions import null_na_tokens


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip outer white space from column names (' order_id' -> 'order_id')."""
    return df.toDF(*[c.strip() for c in df.columns])


def scan_csv_text(df: DataFrame, text_columns: Iterable[str]) -> DataFrame:
    """Apply the CSV missing-value rule to ``text_columns``; others unchanged.

    A value equal to one of the NA tokens (exact, untrimmed, case
    sensitive) becomes null; ' NA' and 'na' stay text.
    """
    text = set(text_columns)
    return df.select(*[null_na_tokens(F.col(c)).alias(c) if c in text else F.col(c)
                       for c in df.columns])


def staged_customers(customer_feed: DataFrame) -> DataFrame:
    """Customer staging rows: five text columns after the NA rule, plus line_no."""
    cols = list(schemas.CUSTOMER_COLUMNS) + ["line_no"]
    return scan_csv_text(customer_feed.select(*cols), schemas.CUSTOMER_COLUMNS)


def staged_products(product_feed: DataFrame) -> DataFrame:
    """Product staging rows: four text columns after the NA rule, plus line_no."""
    cols = list(schemas.PRODUCT_COLUMNS) + ["line_no"]
    return scan_csv_text(product_feed.select(*cols), schemas.PRODUCT_COLUMNS)


def order_text(order_feed: DataFrame) -> DataFrame:
    """Order feed rows with the NA rule on the seven order columns."""
    return scan_csv_text(order_feed, schemas.ORDER_COLUMNS)


def staged_web_events(web_event_feed: DataFrame) -> DataFrame:
    """Web event staging rows: every field as stored (no NA rule, no trim)."""
    return web_event_feed.select(*[f.name for f in schemas.WEB_EVENT_FEED.fields])
