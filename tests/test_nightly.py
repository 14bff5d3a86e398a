"""Whole runs in a fresh state folder, over the sf0.01 tables or made-up feeds."""

from pyspark.sql import functions as F

from shopwright import catalog
from shopwright.plans import nightly
from shopwright.plans.state import RunState
from shopwright.sources.tables import Tables


def feeds_and_prior(spark, folder):
    t = Tables(spark, folder)
    return (nightly.Feeds(t.customer_feed, t.product_feed, t.order_feed, t.web_event_feed),
            nightly.Prior(t.wh_customers, t.wh_products, t.wh_orders, t.wh_web_events,
                          t.file_ledger))


def test_transform_counts_cover_every_input_row(spark, sf001, scratch):
    feeds, prior = feeds_and_prior(spark, sf001)
    state = RunState(scratch)
    now = nightly.now_utc()
    extracted = {r["source"]: r for r in nightly.extract_all(
        spark, feeds, state, "run1", now, False, prior.ledger).collect()}
    cleaned = nightly.transform_all(spark, state, now)
    per_entity = {}
    for r in cleaned.counts.collect():
        per_entity[r["entity"]] = per_entity.get(r["entity"], 0) + r["rows"]
    assert per_entity["customers"] == extracted["customers"]["rows_staged"]
    assert per_entity["web_events"] == extracted["web_events"]["rows_staged"]
    staged_orders = spark.read.parquet(state.order_staging(state.generation(spark))).count()
    assert per_entity["orders"] == staged_orders
    rej = spark.read.parquet(state.rejects("rej_orders"))
    assert rej.select("rejected_at").distinct().count() == 1
    again = nightly.transform_all(spark, state, now)
    assert sorted(map(tuple, again.counts.collect())) == sorted(map(tuple, cleaned.counts.collect()))


def test_failed_check_publishes_nothing_and_is_audited(spark, sf001, scratch):
    feeds, prior = feeds_and_prior(spark, sf001)
    state = RunState(scratch)
    result = nightly.run_nightly(spark, feeds, state, prior)
    assert result.status == "failed"
    assert "SchemaContractError" in result.record["error"]
    assert state.warehouse.current_version(spark) is None
    audit = spark.read.parquet(state.audit)
    assert audit.count() == 1 and audit.first()["status"] == "failed"


def tiny_feeds(spark, order_files):
    """Two customers, two products, the given order files, one event (made up)."""
    from tests import rows as R
    customers = R.customers(spark, [("C001", "Ann Example", "ann@example.test", "usa", "2024-01-05"),
                                    ("C002", "Bo Example", "bo@example.test", "india", "2024-02-01")])
    products = R.products(spark, [("P001", "Lamp", "home", "9.99"),
                                  ("P002", "Cap", "apparel", "$14.99")])
    orders = None
    for name, lines in order_files:
        o = R.orders(spark, lines, source_file=name)
        orders = o if orders is None else orders.unionByName(o)
    events = R.events(spark, [("C001", "view", 1688400000000, "/product/P001")])
    return nightly.Feeds(customers, products, orders, events)


FILE1 = ("orders_2024-07-01_000-00.csv",
         [("O001", "C001", "P001", "2", "2024-07-01", "19.98", "shipped"),
          ("O002", "C002", "P002", "1", "07/01/2024", None, "Pending")])
FILE2 = ("orders_2024-07-02_000-00.csv",
         [("O003", "C001", "P002", "3", "02-Jul-2024", "44.97", "delivered")])
MIN = {"customers": 1, "products": 1, "orders": 1}


def test_run_twice_publishes_same_counts(spark, scratch):
    state = RunState(scratch)
    feeds = tiny_feeds(spark, [FILE1])
    first = nightly.run_nightly(spark, feeds, state, None, rejects_gate=False, minimums=MIN)
    assert first.status == "success", first.record["error"]
    assert first.clean_rows == {"customers": 2, "products": 2, "orders": 2, "web_events": 1}
    sizes = {t: state.warehouse.read(spark, t).count() for t in
             ("dim_customers", "dim_products", "fact_orders", "fct_web_events")}
    assert sizes == {"dim_customers": 2, "dim_products": 2, "fact_orders": 2, "fct_web_events": 1}
    second = nightly.run_nightly(spark, feeds, state, None, rejects_gate=False, minimums=MIN)
    assert second.status == "success", second.record["error"]
    assert second.record["extract_counts"]["orders"] == 0
    assert {t: state.warehouse.read(spark, t).count() for t in sizes} == sizes
    amounts = {r["order_id"]: str(r["amount"]) for r in
               state.warehouse.read(spark, "fact_orders").collect()}
    assert amounts == {"O001": "19.98", "O002": "14.99"}
    assert spark.read.parquet(state.audit).count() == 2


def test_second_run_picks_up_only_the_new_file(spark, scratch):
    state = RunState(scratch)
    nightly.run_nightly(spark, tiny_feeds(spark, [FILE1]), state, None,
                        rejects_gate=False, minimums=MIN)
    second = nightly.run_nightly(spark, tiny_feeds(spark, [FILE1, FILE2]), state, None,
                                 rejects_gate=False, minimums=MIN)
    assert second.status == "success", second.record["error"]
    assert second.record["extract_counts"]["orders"] == 1
    assert state.warehouse.read(spark, "fact_orders").count() == 3


def test_failed_gate_keeps_previous_warehouse(spark, scratch):
    state = RunState(scratch)
    nightly.run_nightly(spark, tiny_feeds(spark, [FILE1]), state, None,
                        rejects_gate=False, minimums=MIN)
    live = state.warehouse.current_version(spark)
    bad = tiny_feeds(spark, [FILE1, ("orders_2024-07-03_000-00.csv",
                                     [("O004", "C001", "P001", "1", "2024-07-03", "-5", "shipped")])])
    result = nightly.run_nightly(spark, bad, state, None, rejects_gate=False, minimums=MIN)
    assert (result.status, result.failed_gate) == ("failed_quality_gate", "amounts_positive")
    assert state.warehouse.current_version(spark) == live
    audit = spark.read.parquet(state.audit).orderBy("started_at").collect()
    assert [r["status"] for r in audit][-1] == "failed_quality_gate"
    assert "amounts_positive" not in audit[-1]["gates_passed"]


def test_customer_arriving_later_rescues_earlier_order(spark, scratch):
    from tests import rows as R
    state = RunState(scratch)
    order = [("orders_2024-07-01_000-00.csv",
              [("O001", "C001", "P001", "1", "2024-07-01", "9.99", "shipped"),
               ("O002", "C003", "P001", "1", "2024-07-01", "9.99", "shipped")])]
    first = nightly.run_nightly(spark, tiny_feeds(spark, order), state, None,
                                rejects_gate=False, minimums=MIN)
    assert first.status == "success", first.record["error"]
    assert first.clean_rows["orders"] == 1
    feeds = tiny_feeds(spark, order)
    # A made-up customer who joins the feed one night later.
    newcomer = R.customers(spark, [("C003", "Cy Example", "cy@example.test", "uk", None)])
    feeds.customers = feeds.customers.unionByName(
        newcomer.withColumn("line_no", F.lit(10).cast("bigint")))
    second = nightly.run_nightly(spark, feeds, state, None, rejects_gate=False, minimums=MIN)
    assert second.status == "success", second.record["error"]
    assert second.clean_rows["orders"] == 2
    ids = {r["order_id"] for r in state.warehouse.read(spark, "fact_orders").collect()}
    assert ids == {"O001", "O002"}


def test_cleaning_an_entity_quarantines_its_rejects(spark, sf001, scratch):
    state, t = RunState(scratch), Tables(spark, sf001)
    staged = {"customers": t.customer_feed, "products": t.product_feed, "web_events": t.web_event_feed,
              "orders": catalog.scan_with_lineage(spark, sf001)}
    for entity, table in nightly.REJECT_TABLES.items():
        clean = getattr(catalog, f"clean_{entity}")(spark, sf001, state)
        rejects = spark.read.parquet(state.rejects(table))
        assert rejects.where("reason IS NULL OR rejected_at IS NULL").isEmpty()
        assert clean.count() + rejects.count() == staged[entity].count()
