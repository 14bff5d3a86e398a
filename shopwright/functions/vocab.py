"""Controlled vocabularies: free text to canonical labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopwright.functions.text import sql_string, trim_ws

# Country spellings accepted in the customers feed (trimmed, lower case)
# and the canonical country each one stands for.
COUNTRIES = {
    "u.s.a": "United States",
    "usa": "United States",
    "us": "United States",
    "united states": "United States",
    "ca": "Canada",
    "canada": "Canada",
    "uk": "United Kingdom",
    "united kingdom": "United Kingdom",
    "de": "Germany",
    "germany": "Germany",
    "in": "India",
    "india": "India",
}

# Product categories: lower-case spelling to canonical label.
CATEGORIES = {
    "apparel": "Apparel",
    "electronics": "Electronics",
    "books": "Books",
    "toys": "Toys",
    "home": "Home",
}

# Order statuses: lower-case spelling to canonical label.
STATUSES = {
    "pending": "Pending",
    "shipped": "Shipped",
    "delivered": "Delivered",
    "cancelled": "Cancelled",
}


def lookup(c: Column, vocab: Mapping[str, str]) -> Column:
    """Trim, lower-case and look the value up; anything unknown is null.

    The vocabulary is folded into a literal map, so the lookup is a
    constant-time expression inside generated code, not a join.
    """
    pairs = ", ".join(f"{sql_string(k)}, {sql_string(v)}" for k, v in vocab.items())
    return F.try_element_at(F.expr(f"map({pairs})"), F.lower(trim_ws(c)))


def normalize_country(c: Column) -> Column:
    return lookup(c, COUNTRIES)


def normalize_category(c: Column) -> Column:
    return lookup(c, CATEGORIES)


def normalize_status(c: Column) -> Column:
    return lookup(c, STATUSES)
