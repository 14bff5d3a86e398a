"""Reports against worked examples: small made-up rows, expected values written out."""

import datetime as dt
from decimal import Decimal as D

import pytest

from shopwright import schemas
from shopwright.catalog import outside_domain
from shopwright.operators.changes import merge_changes
from shopwright.plans import analytics, audit, entities, identities
from shopwright.plans.nightly import AUDIT_SCHEMA, report_tables
from shopwright.plans.state import RunState

DAY = dt.date


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame([
        ("C1", "Ann", "ann@example.test", "India", None),
        ("C2", "Bo", "bo@example.test", "Canada", DAY(2024, 1, 1)),
        ("C3", "Cy", "cy@example.test", "Canada", None)], schemas.DIM_CUSTOMERS)


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([
        ("P1", "Lamp", "Home", D("9.99")), ("P2", "Cap", "Apparel", D("5")),
        ("P3", "Vase", "Home", D("1"))], schemas.DIM_PRODUCTS)


@pytest.fixture(scope="module")
def orders(spark):
    """A cancelled order, a null order id, an unknown customer and an unknown product."""
    return spark.createDataFrame([
        ("O1", "C1", "P1", 1, DAY(2024, 7, 1), D("10.00"), "Shipped"),
        ("O2", "C1", "P3", 1, DAY(2024, 7, 2), D("10.01"), "Cancelled"),
        (None, "C2", "P2", 2, DAY(2024, 7, 2), D("20.01"), "Shipped"),
        ("O4", "C9", "P2", 1, DAY(2024, 7, 2), D("4.00"), "Pending"),
        ("O5", "C3", "P9", 1, DAY(2024, 7, 3), D("1.00"), "Shipped")], schemas.FACT_ORDERS)


def test_revenue_by_category(orders, products):
    # 20.01 / 2 = 10.005, half a cent up; the null order id counts as revenue only.
    assert rows(analytics.revenue_by_category(orders, products)) == [
        ("Apparel", 1, D("24.01"), D("12.01")), ("Home", 2, D("20.01"), D("10.01"))]


def test_top_customers_break_ties_by_id(orders, customers):
    assert rows(analytics.top_customers(orders, customers, 2)) == [
        (1, "C1", "Ann", "India", 2, D("20.01"), DAY(2024, 7, 2)),
        (2, "C2", "Bo", "Canada", 0, D("20.01"), DAY(2024, 7, 2))]


def test_daily_order_trend(orders):
    assert rows(analytics.daily_order_trend(orders)) == [
        (DAY(2024, 7, 1), 1, D("10.00"), 1), (DAY(2024, 7, 2), 3, D("34.02"), 3),
        (DAY(2024, 7, 3), 1, D("1.00"), 1)]


def test_revenue_by_country(orders, customers):
    assert rows(analytics.revenue_by_country(orders, customers)) == [
        ("Canada", 1, D("21.01")), ("India", 2, D("20.01"))]


def test_order_status_breakdown(orders):
    assert rows(analytics.order_status_breakdown(orders)) == [
        ("Shipped", 3, D("31.01")), ("Cancelled", 1, D("10.01")), ("Pending", 1, D("4.00"))]


def test_written_reports_equal_single_ones(spark, scratch, orders, customers, products):
    blank = spark.createDataFrame([(None, None, None, None, None, None, None)], schemas.FACT_ORDERS)
    orders = orders.union(blank).union(blank)
    rejects = {"rej_a": spark.createDataFrame([("x",)], "reason string")}
    single = {
        "revenue_by_category": analytics.revenue_by_category(orders, products),
        "top_customers": analytics.top_customers(orders, customers),
        "daily_order_trend": analytics.daily_order_trend(orders),
        "revenue_by_country": analytics.revenue_by_country(orders, customers),
        "order_status_breakdown": analytics.order_status_breakdown(orders),
        "rejects_summary": analytics.rejects_summary(rejects)}
    state = RunState(scratch)
    written = rows(report_tables(spark, state, orders, customers, products, rejects))
    assert written == [(i, name, df.count()) for i, (name, df) in enumerate(single.items(), 1)]
    for name, df in single.items():
        found = spark.read.parquet(state.report(name))
        assert found.dtypes == df.dtypes and sorted(map(repr, found.collect())) == sorted(map(repr, df.collect()))


def test_rejects_summary(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",)], "reason string")
    assert rows(analytics.rejects_summary({"rej_b": a.limit(0), "rej_a": a})) == [
        ("rej_a", "x", 2), ("rej_a", "y", 1)]


def test_star_join_drops_orphans(orders, customers, products):
    got = rows(analytics.star_join(orders, customers, products).orderBy("amount"))
    assert [(r[0], r[6], r[7]) for r in got] == [
        ("O1", "India", "Home"), ("O2", "India", "Home"), (None, "Canada", "Apparel")]


def test_values_outside_domain(spark):
    df = spark.createDataFrame([("a",), ("A",), (None,), ("b",), ("A",)], "v string")
    assert set(rows(outside_domain(df, "v", ("a", "b")))) == {("A",), (None,)}


def test_browse_to_order(spark, orders, products):
    at = dt.datetime(2024, 7, 2, 12, tzinfo=dt.timezone.utc)
    early = dt.datetime(2024, 7, 1, 23, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame([
        (1, "C1", " VIEW ", at, "/product/P3"),      # ordered on the same day
        (2, "C1", "view", at, "/product/P3"),        # the same interest again
        (3, "C1", "view", at, "/product/P1"),        # ordered the day before
        (4, "C2", "view", early, "/product/P1"),     # never ordered
        (5, "C2", "search", early, "/product/P2"),   # not a view
        (6, "C2", "view", early, "/product/P2/x"),   # not a product page
        (7, "C2", "view", early, None)], schemas.FCT_WEB_EVENTS)
    assert rows(analytics.browse_to_order(events, orders, products)) == [
        ("Home", 3, 1, 1 / 3, D("10.01"))]


def test_stale_orders_take_the_first_rows_reason(spark, orders):
    tagged = spark.createDataFrame([
        ("O1", None), ("O1", entities.DUPLICATE_ORDER_ID),
        ("O2", entities.UNKNOWN_STATUS), ("O2", entities.DUPLICATE_ORDER_ID),
        (None, entities.INVALID_QUANTITY), ("O4", None)], "order_id string, reason string")
    got = {(r.order_id, r.cause) for r in analytics.stale_orders(orders, tagged).collect()}
    assert got == {("O2", "unknown status"), ("O5", "not in the files")}


def test_customer_identities_follow_chains(spark, orders):
    records = spark.createDataFrame([
        ("C3", "a@x.test"), ("C2", "a@x.test"), ("C2", "b@x.test"), ("C1", "b@x.test"),
        ("C1", "b@x.test"), ("C7", "bad"), ("C8", "bad"), ("C9", None), (None, "a@x.test")],
        "customer_id string, email string")
    got = set(rows(identities.customer_identities(records, orders)))
    assert got == {("C1", "C1", 3, D("41.02")), ("C2", "C1", 3, D("41.02")),
                   ("C3", "C1", 3, D("41.02")), ("C7", "C7", 1, D("0.00")),
                   ("C8", "C8", 1, D("0.00")), ("C9", "C9", 1, D("4.00"))}


def test_merge_changes(spark, customers):
    batch = spark.createDataFrame([
        ("C1", "Ann", "ann@example.test", "India", None),             # equal
        ("C2", "Bob", "bo@example.test", "Canada", None),             # two columns differ
        ("C4", "Cy", "cy@example.test", "Canada", None),              # takes the address of C3
        (None, "No id", "no@example.test", "Canada", None)], schemas.DIM_CUSTOMERS)
    got = {(r.row_key, r.change, tuple(r.changed_columns))
           for r in merge_changes(customers, batch, "customer_id", ("email",)).collect()}
    assert got == {("C2", "changed", ("name", "signup_date")), ("C4", "added", ()),
                   ("C3", "removed", ())}


def test_a_customer_without_an_id_evicts_by_email(spark, customers):
    from shopwright.plans.warehouse import load_customers
    batch = spark.createDataFrame([(None, "No id", customers.where("customer_id = 'C3'").first()["email"], "Canada", None)],
                                  schemas.DIM_CUSTOMERS)
    changes = merge_changes(customers, batch, "customer_id", ("email",)).collect()
    assert [(r.row_key, r.change) for r in changes] == [("C3", "removed")]
    after = {r.customer_id for r in load_customers(customers, batch).collect()}
    assert after - {None} == {r.customer_id for r in customers.collect()} - {"C3", None}


def test_audit_history(spark):
    def run(i, status, gates=(), loaded=True):
        at = dt.datetime(2024, 7, i, tzinfo=dt.timezone.utc)
        counts = {"customers": i, "products": 1, "orders": 1, "web_events": 1}
        return (f"r{i}", at, at, False, status, None, counts, {"dim_customers": 1} if loaded else None,
                list(gates), None)
    records = spark.createDataFrame([
        run(4, "failed", loaded=False), run(1, "failed_quality_gate", loaded=False),
        run(2, "success"), run(3, "failed_quality_gate", ["min_rows_customers"])], AUDIT_SCHEMA)
    got = [(r.run_id, r.failed_gate, r.customers_clean, r.failures_in_row)
           for r in audit.audit_history(records).orderBy("run_id").collect()]
    assert got == [("r1", None, 1, 1), ("r2", None, 2, 0), ("r3", "min_rows_products", 3, 1),
                   ("r4", None, 4, 2)]
