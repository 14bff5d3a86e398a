"""Feed reports over a folder of small, made-up tables, with their results written out."""

import datetime as dt

import pytest

from shopwright import catalog
from tests import rows

FIRST, SECOND = "orders_2024-01-01_000-00.csv", "orders_2024-01-04_000-00.csv"


@pytest.fixture()
def folder(spark, scratch):
    def save(name, df):
        df.coalesce(1).write.parquet(f"{scratch}/{name}.parquet")

    save("customer_feed", rows.customers(spark, [
        ("C1", " Ann ", "ann@example.com", "usa", "2024-01-31"), ("C2", None, "$x", "NA", "01/31/2024"),
        ("C2", "Bob", "bob@example.com", "uk", "31/01/2024")]))
    save("product_feed", rows.products(spark, [("P1", "Pen", "books", "$1.50"), ("P2", "", "toys", "2")]))
    save("web_event_feed", rows.events(spark, [("C1", "view", 1_700_000_000_000, None), (None, "view", None, "/")]))
    old = rows.orders(spark, [
        ("O1", "C1", "P1", "1", "2024-01-01", "5", "shipped"), ("O2", "C1", "P1", "0", "2024-01-01", "5", "shipped"),
        ("O3", "C9", "P1", "1", "junk", "5", "shipped"), ("O1", "C1", "P1", "1", "2024-01-02", "5", "shipped"),
        ("O4", "C1", "P1", "x", "2024-01-01", "5", "shipped")], FIRST, dt.datetime(2024, 1, 3, 1))
    new = rows.orders(spark, [("O5", "C1", "P1", "2", "2024-01-04", None, "pending")], SECOND, dt.datetime(2024, 1, 5, 23))
    again = rows.orders(spark, [("O5", "C1", "P1", "2", "2024-01-04", "9", "pending")] * 2, SECOND,
                        dt.datetime(2024, 1, 9))
    save("order_feed", old.union(new).union(again))
    save("file_ledger", rows.ledger(spark, [(FIRST, dt.datetime(2024, 1, 3, 6))]))
    return scratch


def listed(df):
    return [tuple(r) for r in df.collect()]


def test_pending_and_late_files(spark, folder):
    [pending] = catalog.pending_files(spark, folder).collect()
    assert pending["source_file"] == SECOND and pending["first_mtime"] == dt.datetime(2024, 1, 5, 23)
    assert 1 in tuple(pending)  # rows of the earliest version, not of the rewritten one
    assert listed(catalog.late_files(spark, folder)) == [
        (FIRST, dt.date(2024, 1, 1), dt.datetime(2024, 1, 3, 1), 2, 5)]


def test_rejects_by_day_and_file(spark, folder):
    assert listed(catalog.rejects_by_day(spark, folder)) == [
        (None, "unknown customer_id", 1), (dt.date(2024, 1, 1), "invalid quantity", 2),
        (dt.date(2024, 1, 2), "duplicate order_id", 1)]
    assert sorted(listed(catalog.reject_rate_by_file(spark, folder))) == [
        (FIRST, 5, 1, 4, 0.8, "invalid quantity"), (SECOND, 1, 1, 0, 0.0, None)]


def test_profile_columns(spark, folder):
    got = {(r["table_name"], r["column_name"]): r.asDict() for r in catalog.profile_columns(spark, folder).collect()}
    name = got["customer_feed", "name"]
    assert (name["rows"], name["missing"], name["distinct_values"], name["padded"]) == (3, 1, 2, 1)
    assert got["customer_feed", "email"]["dollar"] == 1 and got["customer_feed", "country"]["missing"] == 1
    assert got["customer_feed", "customer_id"]["distinct_values"] == 2
    price = got["product_feed", "price"]
    assert (price["dollar"], price["missing"], price["missing_share"]) == (1, 0, 0.0)
    assert got["order_feed", "amount"]["missing"] == 1 and got["order_feed", "amount"]["rows"] == 8
    assert got["web_event_feed", "user_id"]["missing_share"] == 0.5
