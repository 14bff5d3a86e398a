import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopwright import schemas
from shopwright.operators.upsert import upsert
from shopwright.plans import warehouse as W


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def cust(spark, data):
    return spark.createDataFrame(data, schemas.DIM_CUSTOMERS)


def test_upsert_replaces_inserts_and_keeps(spark):
    t = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    b = spark.createDataFrame([("b", 20), ("c", 30), (None, 40)], "k string, v int")
    merged = upsert(t, b, "k")
    assert rows(merged) == sorted([("a", 1), ("b", 20), ("c", 30), (None, 3), (None, 40)],
                                  key=repr)
    again = upsert(merged, b, "k")
    assert rows(again.where(F.col("k").isNotNull())) == rows(merged.where(F.col("k").isNotNull()))
    assert rows(upsert(t, b.limit(0), "k")) == rows(t)


def test_customer_email_match_evicts_old_row(spark):
    # Made-up customers and addresses.
    current = cust(spark, [("C1", "Ann", "ann@example.test", "Canada", None),
                           ("C2", "Bob", "bob@example.test", "India", None)])
    batch = cust(spark, [("C3", "Cat", "ann@example.test", "Germany", None),
                         ("C2", "Bob", "bob2@example.test", "India", None)])
    got = {r["customer_id"]: r["email"] for r in W.load_customers(current, batch).collect()}
    assert got == {"C3": "ann@example.test", "C2": "bob2@example.test"}


def test_empty_event_batch_keeps_snapshot(spark):
    current = spark.createDataFrame([(7, "C1", "view", dt.datetime(2024, 1, 1), "/")],
                                    schemas.FCT_WEB_EVENTS)
    empty = spark.createDataFrame([], "rec_no bigint, user_id string, event string, "
                                      "event_ts timestamp, page string")
    assert rows(W.load_web_events(current, empty)) == rows(current)


def test_surrogate_keys_continue_past_maximum(spark):
    current = spark.createDataFrame([(7, "C1", "view", dt.datetime(2024, 1, 1), "/")],
                                    schemas.FCT_WEB_EVENTS)
    batch = spark.createDataFrame(
        [(rec, "C1", "view", dt.datetime(2024, 1, 2), "/") for rec in (30, 10, 20)],
        "rec_no bigint, user_id string, event string, event_ts timestamp, page string")
    got = {r["rec_no"]: r["id"] for r in W.surrogate_key(batch, W.max_event_id(current)).collect()}
    assert got == {10: 8, 20: 9, 30: 10}
    assert [r["id"] for r in W.load_web_events(current, batch).orderBy("id").collect()] == [8, 9, 10]


def test_schema_contract_counts_required_nulls(spark):
    good = cust(spark, [("C1", "Ann", "ann@example.test", "Canada", None)])
    bad = cust(spark, [("C2", None, "b@example.test", "India", None)])
    contract = W.schema_contract({"dim_customers": good.unionByName(bad)})
    got = {r["column_name"]: (r["nulls"], r["ok"]) for r in contract.collect()}
    assert got == {"name": (1, False), "email": (0, True), "country": (0, True)}
    with pytest.raises(W.SchemaContractError, match="dim_customers.name"):
        W.check_contract(contract)


def test_products_upsert_without_history(spark):
    cur = spark.createDataFrame([("P1", "Lamp", "Home", Decimal("9.99")),
                                 ("P2", "Cap", "Apparel", Decimal("5"))], schemas.DIM_PRODUCTS)
    bat = spark.createDataFrame([("P1", "Lamp", "Home", Decimal("11.50"))], schemas.DIM_PRODUCTS)
    got = {r["product_id"]: r["price"] for r in W.load_products(cur, bat).collect()}
    assert got == {"P1": Decimal("11.50"), "P2": Decimal("5")}


def test_failed_publish_keeps_the_previous_version_live(spark, scratch, monkeypatch):
    import pytest
    from pyspark.sql.readwriter import DataFrameWriter
    from shopwright.plans.warehouse import WarehouseStore
    store = WarehouseStore(scratch)
    store.publish_version(spark, "v1")
    store.publish_version(spark, "v2")

    def fails(*args, **kwargs):
        raise OSError("storage is away")

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", fails)
        with pytest.raises(OSError):
            store.publish_version(spark, "v3")
    assert store.current_version(spark) == "v2"
