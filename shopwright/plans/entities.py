"""Cleaning of the four entities.

Each ``tag_*`` function returns every input row once, with standardised
values and a ``reason`` column holding the first rule it failed (null for
clean rows). ``kept`` and ``rejected`` split that frame. Rule order
matters and follows the shop's conventions:

* customers: malformed email, unknown country, duplicate id, duplicate
  email -- validation before dedup, so a valid later copy beats an
  invalid first one;
* products: invalid price, unrecognised category, duplicate id;
* orders: duplicate id first (the first staged copy wins even if it is
  invalid), then quantity, customer key, product key, status, and a
  missing amount after imputation;
* web events: unknown user only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright import schemas
from shopwright.functions import (
    normalize_category,
    normalize_country,
    normalize_email,
    normalize_status,
    parse_amount,
    parse_date,
    parse_price,
    parse_quantity,
    round_cents,
    trim_ws,
    truncate_units,
    epoch_ms_to_ts,
)
from shopwright.operators.dedup import keep_first
from shopwright.operators.keys import check_foreign_key, key_set
from shopwright.operators.rules import REASON, first_reason, flag, kept, rejected
from shopwright.sources.feeds import staged_customers, staged_products
from shopwright.sources.lineage import SEQ

# Reject reasons, exactly as they appear in reject tables and reports.
MALFORMED_EMAIL = "malformed email"
UNKNOWN_COUNTRY = "unknown country"
DUPLICATE_CUSTOMER_ID = "duplicate customer_id"
DUPLICATE_EMAIL = "duplicate email"
INVALID_PRICE = "invalid price"
UNRECOGNISED_CATEGORY = "unrecognised category"
DUPLICATE_PRODUCT_ID = "duplicate product_id"
DUPLICATE_ORDER_ID = "duplicate order_id"
INVALID_QUANTITY = "invalid quantity"
UNKNOWN_CUSTOMER_ID = "unknown customer_id"
UNKNOWN_PRODUCT_ID = "unknown product_id"
UNKNOWN_STATUS = "unknown status"
MISSING_AMOUNT = "missing amount after recompute"
UNKNOWN_USER_ID = "unknown user_id"

# Reject reasons of each entity, in rule order.
REASONS = {
    "customers": (MALFORMED_EMAIL, UNKNOWN_COUNTRY, DUPLICATE_CUSTOMER_ID, DUPLICATE_EMAIL),
    "products": (INVALID_PRICE, UNRECOGNISED_CATEGORY, DUPLICATE_PRODUCT_ID),
    "orders": (DUPLICATE_ORDER_ID, INVALID_QUANTITY, UNKNOWN_CUSTOMER_ID, UNKNOWN_PRODUCT_ID,
               UNKNOWN_STATUS, MISSING_AMOUNT),
    "web_events": (UNKNOWN_USER_ID,),
}

# An address: non-'@', non-blank characters, '@', the same, '.', the same.
EMAIL_SHAPE = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+$"


def trim_columns(df: DataFrame, columns) -> DataFrame:
    """Trim outer white space of the given text columns."""
    return df.withColumns({c: trim_ws(F.col(c)) for c in columns})


# ---------------------------------------------------------------- customers

def standardize_customers(customer_feed: DataFrame) -> DataFrame:
    """Staged customers with trimmed text, lower-case email, canonical
    country and a parsed signup date (one projection)."""
    c = staged_customers(customer_feed)
    return c.select(
        trim_ws(F.col("customer_id")).alias("customer_id"),
        trim_ws(F.col("name")).alias("name"),
        normalize_email(F.col("email")).alias("email"),
        normalize_country(F.col("country")).alias("country"),
        parse_date(F.col("signup_date")).alias("signup_date"),
        "line_no")


def email_failed() -> Column:
    return ~F.coalesce(F.col("email").rlike(EMAIL_SHAPE), F.lit(False))


def email_check(df: DataFrame) -> DataFrame:
    return flag(df, email_failed(), MALFORMED_EMAIL)


def country_check(df: DataFrame) -> DataFrame:
    return flag(df, F.col("country").isNull(), UNKNOWN_COUNTRY)


def dedup_customer_ids(df: DataFrame) -> DataFrame:
    return keep_first(df, "customer_id", "line_no", DUPLICATE_CUSTOMER_ID)


def dedup_customer_emails(df: DataFrame) -> DataFrame:
    return keep_first(df, "email", "line_no", DUPLICATE_EMAIL)


def tag_customers(customer_feed: DataFrame, until: str = DUPLICATE_EMAIL) -> DataFrame:
    """Customers with their first failed rule; ``until`` stops the chain early.

    The two row rules are one projection; each dedup step is a join.
    """
    c = standardize_customers(customer_feed)
    df = c.select("*", F.coalesce(F.when(email_failed(), F.lit(MALFORMED_EMAIL)),
                                  F.when(F.col("country").isNull(), F.lit(UNKNOWN_COUNTRY)))
                  .alias(REASON))
    if until in (MALFORMED_EMAIL, UNKNOWN_COUNTRY):
        return df
    df = dedup_customer_ids(df)
    if until == DUPLICATE_CUSTOMER_ID:
        return df
    return dedup_customer_emails(df)


# ----------------------------------------------------------------- products

def standardize_products(product_feed: DataFrame) -> DataFrame:
    p = staged_products(product_feed)
    return p.select(
        trim_ws(F.col("product_id")).alias("product_id"),
        trim_ws(F.col("product_name")).alias("product_name"),
        normalize_category(F.col("category")).alias("category"),
        parse_price(trim_ws(F.col("price"))).alias("price"),
        "line_no")


def price_check(df: DataFrame) -> DataFrame:
    return flag(df, F.coalesce(F.col("price") <= 0, F.lit(True)), INVALID_PRICE)


def category_check(df: DataFrame) -> DataFrame:
    return flag(df, F.col("category").isNull(), UNRECOGNISED_CATEGORY)


def tag_products(product_feed: DataFrame, until: str = DUPLICATE_PRODUCT_ID) -> DataFrame:
    """Products with their first failed rule (row rules in one projection)."""
    p = standardize_products(product_feed)
    df = p.select("*", F.coalesce(
        F.when(F.coalesce(F.col("price") <= 0, F.lit(True)), F.lit(INVALID_PRICE)),
        F.when(F.col("category").isNull(), F.lit(UNRECOGNISED_CATEGORY))).alias(REASON))
    if until != DUPLICATE_PRODUCT_ID:
        return df
    return keep_first(df, "product_id", "line_no", DUPLICATE_PRODUCT_ID)


# ------------------------------------------------------------------- orders

def standardize_orders(staged: DataFrame) -> DataFrame:
    """Staged orders with trimmed text, canonical status, parsed date and
    exact (untruncated) quantity and amount."""
    parsed = {
        "status": normalize_status(F.col("status")),
        "order_date": parse_date(F.col("order_date")),
        "quantity": parse_quantity(F.col("quantity")),
        "amount": parse_amount(F.col("amount")),
    }
    cols = [parsed[c].alias(c) if c in parsed
            else (trim_ws(F.col(c)).alias(c) if c in schemas.ORDER_COLUMNS else F.col(c))
            for c in staged.columns]
    return staged.select(*cols)


def quantity_check(df: DataFrame) -> DataFrame:
    return flag(df, F.coalesce(F.col("quantity") < 1, F.lit(True)), INVALID_QUANTITY)


def status_check(df: DataFrame) -> DataFrame:
    return flag(df, F.col("status").isNull(), UNKNOWN_STATUS)


def customer_keys(clean_customers: DataFrame) -> DataFrame:
    return key_set(clean_customers, "customer_id", unique=True)


def product_prices(clean_products: DataFrame) -> DataFrame:
    """Clean product ids with their price (unique per id)."""
    return key_set(clean_products, "product_id", carry=("price",)) \
        .withColumnRenamed("price", "__price")


def imputed_amount() -> Column:
    """Exact amount: the parsed one, else clean price times exact quantity."""
    return F.coalesce(F.col("amount").cast("decimal(38,12)"),
                      (F.col("__price") * F.col("quantity")).cast("decimal(38,12)"))


def tag_orders(staged: DataFrame, clean_customers: DataFrame,
               clean_products: DataFrame) -> DataFrame:
    """Orders with their first failed rule, exact imputed amount and final
    measures (``quantity_units``, ``amount_cents``) for clean rows.

    ``staged`` carries the ``_seq`` order key of staging. The product join
    fetches the clean price with the key check, so one join serves both
    the product rule and amount imputation.
    """
    df = standardize_orders(staged).withColumn(REASON, F.lit(None).cast("string"))
    df = keep_first(df, "order_id", SEQ, DUPLICATE_ORDER_ID, among_valid=False)
    df = quantity_check(df)
    df = check_foreign_key(df, "customer_id", customer_keys(clean_customers),
                           UNKNOWN_CUSTOMER_ID)
    df = check_foreign_key(df, "product_id", product_prices(clean_products),
                           UNKNOWN_PRODUCT_ID)
    reason = first_reason((F.col("status").isNull(), UNKNOWN_STATUS),
                          (round_cents(imputed_amount()).isNull(), MISSING_AMOUNT))
    clean = reason.isNull()
    keep = [c for c in df.columns if c not in (REASON, "__price")]
    return df.select(
        *keep, reason.alias(REASON),
        imputed_amount().alias("amount_exact"),
        F.when(clean, truncate_units(F.col("quantity"))).alias("quantity_units"),
        F.when(clean, round_cents(imputed_amount())).alias("amount_cents"))


def clean_orders_of(tagged: DataFrame) -> DataFrame:
    """Final clean order rows in warehouse form plus ``source_file``."""
    return kept(tagged).select(
        "order_id", "customer_id", "product_id",
        F.col("quantity_units").alias("quantity"),
        "order_date",
        F.col("amount_cents").alias("amount"),
        "status", "source_file")


# --------------------------------------------------------------- web events

def tag_web_events(web_event_feed: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Events with UTC second timestamps and the unknown-user rule.

    Events are neither trimmed nor deduplicated; ``user_id`` must equal a
    clean customer id exactly.
    """
    e = web_event_feed.select(
        "rec_no", "user_id", "event",
        epoch_ms_to_ts(F.col("ts_ms")).alias("event_ts"), "page")
    return check_foreign_key(e.withColumn(REASON, F.lit(None).cast("string")),
                             "user_id", key_set(clean_customers, "customer_id", "user_id",
                                                unique=True),
                             UNKNOWN_USER_ID)


# ------------------------------------------------------------ clean outputs

def clean_customers_of(tagged: DataFrame) -> DataFrame:
    return kept(tagged).select(*[f.name for f in schemas.DIM_CUSTOMERS.fields])


def clean_products_of(tagged: DataFrame) -> DataFrame:
    return kept(tagged).select(*[f.name for f in schemas.DIM_PRODUCTS.fields])


def clean_web_events_of(tagged: DataFrame) -> DataFrame:
    return kept(tagged).select("rec_no", "user_id", "event", "event_ts", "page")


CLEAN_OF = {"customers": clean_customers_of, "products": clean_products_of,
            "orders": clean_orders_of, "web_events": clean_web_events_of}

# What a reject table keeps of each rejected row: standardised, never imputed values.
REJECT_COLUMNS = {
    "customers": (*schemas.DIM_CUSTOMERS.names, "line_no"),
    "products": (*schemas.DIM_PRODUCTS.names, "line_no"),
    "orders": ("source_file", "line_no", "order_id", "customer_id", "product_id",
               "status", "order_date", "quantity", "amount"),
    "web_events": ("rec_no", "user_id", "event", "event_ts", "page"),
}


def rejects_of(entity: str, tagged: DataFrame) -> DataFrame:
    """Rejected rows of an entity with their reason."""
    return rejected(tagged).select(*REJECT_COLUMNS[entity], REASON)
