"""The quality gates on a one-row warehouse, each with a change that fails it."""

import datetime as dt
from decimal import Decimal

import pytest

from shopwright import schemas
from shopwright.plans import gates


@pytest.fixture()
def wh(spark):
    # A made-up one-row warehouse: one customer, product, order and event.
    c = spark.createDataFrame([("C001", "Ann", "ann@example.test", "Canada", None)],
                              schemas.DIM_CUSTOMERS)
    p = spark.createDataFrame([("P001", "Lamp", "Home", Decimal("9.99"))], schemas.DIM_PRODUCTS)
    o = spark.createDataFrame([("O001", "C001", "P001", 2, dt.date(2024, 1, 1),
                                Decimal("19.98"), "Shipped")], schemas.FACT_ORDERS)
    e = spark.createDataFrame([(1, "C001", "view", dt.datetime(2024, 1, 1), "/")],
                              schemas.FCT_WEB_EVENTS)
    return gates.Warehouse(c, p, o, e)


@pytest.fixture()
def rejects(spark):
    one = spark.createDataFrame([("C009", "malformed email")], "customer_id string, reason string")
    empty = spark.createDataFrame([], "key string, reason string")
    return {"rej_customers": one, "rej_products": empty, "rej_orders": empty,
            "rej_web_events": empty}


ONE = {"customers": 1, "products": 1, "orders": 1}


def add_order(spark, wh, row):
    extra = spark.createDataFrame([row], schemas.FACT_ORDERS)
    return gates.Warehouse(wh.customers, wh.products, wh.orders.unionByName(extra),
                           wh.web_events)


def suite(wh, rejects, **kw):
    return [tuple(r) for r in gates.suite(wh, rejects, ONE, **kw).collect()]


def test_all_gates_pass(wh, rejects):
    rows = suite(wh, rejects)
    assert [r[1] for r in rows] == list(gates.SUITE)
    assert all(r[2] for r in rows)
    assert gates.enforce(gates.suite(wh, rejects, ONE)) == list(gates.SUITE)


def test_min_rows_fails_on_a_high_minimum(wh, rejects):
    rows = [tuple(r) for r in gates.suite(wh, rejects, {"customers": 999}).collect()]
    assert rows == [(1, "min_rows_customers", False)]
    with pytest.raises(gates.QualityGateError, match="min_rows_customers"):
        gates.enforce(gates.suite(wh, rejects, {"customers": 999}))


def test_null_primary_key(spark, wh, rejects):
    bad = spark.createDataFrame([(None, "Bo", "bo@example.test", "India", None)],
                                schemas.DIM_CUSTOMERS)
    w = gates.Warehouse(wh.customers.unionByName(bad), wh.products, wh.orders, wh.web_events)
    assert suite(w, rejects)[-1] == (4, "no_null_primary_keys", False)


def test_orphan_foreign_key(spark, wh, rejects):
    w = add_order(spark, wh, ("O002", "C999", "P001", 1, dt.date(2024, 1, 1), Decimal("1"), "Shipped"))
    assert suite(w, rejects)[-1] == (5, "no_orphan_foreign_keys", False)
    obs = {r["subject"]: r["observed"] for r in gates.orphan_foreign_keys(w).collect()}
    assert obs == {"wh_orders.customer_id": 1, "wh_orders.product_id": 0,
                   "wh_web_events.user_id": 0}


def test_orphan_check_observes_nothing_when_dimension_has_null_key(spark, wh):
    w = add_order(spark, wh, ("O002", "C999", "P001", 1, dt.date(2024, 1, 1), Decimal("1"), "Shipped"))
    nul = spark.createDataFrame([(None, "Bo", "bo@example.test", "India", None)],
                                schemas.DIM_CUSTOMERS)
    w = gates.Warehouse(w.customers.unionByName(nul), w.products, w.orders, w.web_events)
    obs = {r["subject"]: r["observed"] for r in gates.orphan_foreign_keys(w).collect()}
    assert obs["wh_orders.customer_id"] == 0


def test_amount_not_positive(spark, wh, rejects):
    w = add_order(spark, wh, ("O002", "C001", "P001", 1, dt.date(2024, 1, 1), Decimal("-5"), "Shipped"))
    assert suite(w, rejects)[-1] == (6, "amounts_positive", False)


def test_quantity_below_one(spark, wh, rejects):
    w = add_order(spark, wh, ("O002", "C001", "P001", 0, dt.date(2024, 1, 1), Decimal("5"), "Shipped"))
    assert suite(w, rejects)[-1] == (7, "quantity_positive", False)


def test_duplicate_order_id(spark, wh, rejects):
    w = add_order(spark, wh, ("O001", "C001", "P001", 1, dt.date(2024, 1, 1), Decimal("5"), "Shipped"))
    w = add_order(spark, w, ("O001", "C001", "P001", 1, dt.date(2024, 1, 1), Decimal("5"), "Shipped"))
    assert suite(w, rejects)[-1] == (8, "no_duplicate_order_ids", False)
    assert gates.duplicate_order_ids(w.orders).first()["observed"] == 1


def test_status_outside_vocabulary(spark, wh, rejects):
    w = add_order(spark, wh, ("O002", "C001", "P001", 1, dt.date(2024, 1, 1), Decimal("5"), "UNKNOWN"))
    assert suite(w, rejects)[-1] == (9, "status_values", False)


def test_null_status_counts_as_outside(spark, wh):
    w = add_order(spark, wh, ("O002", "C001", "P001", 1, dt.date(2024, 1, 1), Decimal("5"), None))
    w = add_order(spark, w, ("O003", "C001", "P001", 1, dt.date(2024, 1, 1), Decimal("5"), "shipped"))
    assert gates.status_values(w.orders).first()["observed"] == 2


def test_totals_on_empty_orders(spark, wh, rejects):
    empty = spark.createDataFrame([], schemas.FACT_ORDERS)
    w = gates.Warehouse(wh.customers, wh.products, empty, wh.web_events)
    row = gates.totals_reconcile(empty).first()
    assert (row["observed"], row["passed"]) == (None, False)
    rows = [tuple(r) for r in gates.suite(w, rejects, {"customers": 1, "products": 1,
                                                       "orders": 0}).collect()]
    assert rows[-1] == (10, "totals_reconcile", False)


def test_rejects_have_rows(spark, wh, rejects):
    empty = {k: v.limit(0) for k, v in rejects.items()}
    assert suite(wh, empty)[-1] == (11, "rejects_have_rows", False)
    assert suite(wh, empty, rejects_gate=False)[-1] == (11, "rejects_have_rows", True)


def test_non_empty_gate(spark):
    counts = spark.createDataFrame([("customers", 3), ("orders", 0)], "entity string, rows bigint")
    assert {r["subject"]: r["passed"] for r in gates.non_empty(counts).collect()} == \
        {"customers": True, "orders": False}
