from decimal import Decimal

from pyspark.sql import functions as F

from shopwright.plans import entities as E
from shopwright.sources.lineage import staged_orders
from tests import rows as R


def reasons(df, key):
    return {r[key]: r["reason"] for r in df.select(key, "reason").collect()}


def by_line(df):
    return {r["line_no"]: r["reason"] for r in df.select("line_no", "reason").collect()}


def test_bad_email_and_country_gets_email_reason(spark):
    c = R.customers(spark, [("C1", "Ann", "bad-address", "Atlantis", "2024-01-01")])
    assert by_line(E.tag_customers(c)) == {2: "malformed email"}


def test_valid_second_copy_beats_invalid_first(spark):
    c = R.customers(spark, [("C1", "Ann", "nope", "us", None),
                            ("C1", "Ann", "ann@example.test", "us", None)])
    assert by_line(E.tag_customers(c)) == {2: "malformed email", 3: None}


def test_id_then_email_dedup_is_sequential(spark):
    c = R.customers(spark, [("A", "a", "x@example.test", "us", None),
                            ("A", "a", "y@example.test", "us", None),
                            ("B", "b", "Y@example.test ", "us", None)])
    tagged = E.tag_customers(c)
    assert by_line(tagged) == {2: None, 3: "duplicate customer_id", 4: None}
    clean = {(r["customer_id"], r["email"]) for r in E.clean_customers_of(tagged).collect()}
    assert clean == {("A", "x@example.test"), ("B", "y@example.test")}


def test_null_ids_form_one_group(spark):
    c = R.customers(spark, [(None, "a", "a@example.test", "us", None),
                            (None, "b", "b@example.test", "us", None)])
    assert by_line(E.tag_customers(c)) == {2: None, 3: "duplicate customer_id"}


def test_rejected_country_is_stored_standardised(spark):
    c = R.customers(spark, [("C1", " Ann ", "ANN@EXAMPLE.TEST", "Narnia", "junk")])
    row = E.tag_customers(c).first()
    assert (row["name"], row["email"], row["country"], row["signup_date"], row["reason"]) == \
        ("Ann", "ann@example.test", None, None, "unknown country")


def test_products_rules(spark):
    p = R.products(spark, [("P1", "Lamp", "home", "1,000"), ("P2", "Cap", "apparel", "0"),
                           ("P3", "Toy", "garden", "5"), ("P4", "Pen", "books", "$2.50"),
                           ("P4", "Pen", "books", "3.00"), ("P5", "Box", "toys", "free"),
                           ("P5", "Box", "toys", "4")])
    assert by_line(E.tag_products(p)) == {2: "invalid price", 3: "invalid price",
                                          4: "unrecognised category", 5: None,
                                          6: "duplicate product_id", 7: "invalid price", 8: None}


def _orders(spark, order_rows, customer_rows=None, product_rows=None):
    c = R.customers(spark, customer_rows or [("C1", "Ann", "ann@example.test", "us", None)])
    p = R.products(spark, product_rows or [("P1", "Lamp", "home", "10")])
    clean_c = E.clean_customers_of(E.tag_customers(c))
    clean_p = E.clean_products_of(E.tag_products(p))
    staged = staged_orders(R.orders(spark, order_rows), R.ledger(spark))
    return E.tag_orders(staged, clean_c, clean_p)


def test_invalid_first_copy_rejects_both(spark):
    t = _orders(spark, [("O1", "C1", "P1", "0", "2024-01-01", "5", "shipped"),
                        ("O1", "C1", "P1", "1", "2024-01-01", "5", "shipped")])
    assert by_line(t) == {2: "invalid quantity", 3: "duplicate order_id"}


def test_order_of_rejected_customer_is_unknown(spark):
    t = _orders(spark, [("O1", "C2", "P1", "1", "2024-01-01", "5", "shipped")],
                customer_rows=[("C1", "Ann", "ann@example.test", "us", None),
                               ("C2", "Bob", "not-an-email", "us", None)])
    assert by_line(t) == {2: "unknown customer_id"}


def test_fractional_quantity_is_imputed_then_truncated(spark):
    t = _orders(spark, [("O1", "C1", "P1", "2.7", "2024-01-01", None, "Shipped")])
    clean = E.clean_orders_of(t).first()
    assert (clean["quantity"], clean["amount"]) == (2, Decimal("27.00"))


def test_first_valid_price_is_used_for_imputation(spark):
    t = _orders(spark, [("O1", "C1", "P1", "2", "2024-01-01", None, "pending")],
                product_rows=[("P1", "Lamp", "home", "0"), ("P1", "Lamp", "home", "10"),
                              ("P1", "Lamp", "home", "12")])
    assert E.clean_orders_of(t).first()["amount"] == Decimal("20.00")


def test_negative_amount_and_bad_date_are_kept(spark):
    t = _orders(spark, [("O1", "C1", "P1", "1", "junk", "-5", "delivered")])
    row = E.clean_orders_of(t).first()
    assert (row["amount"], row["order_date"], row["status"]) == (Decimal("-5.00"), None, "Delivered")


def test_reject_keeps_unimputed_values(spark):
    t = _orders(spark, [("O1", "C1", "P1", "2.7", "2024-01-01", None, "lost")])
    rej = E.rejects_of("orders", t).first()
    assert (rej["reason"], rej["quantity"], rej["amount"]) == ("unknown status", Decimal("2.7"), None)


def test_padded_order_ids_are_trimmed_before_dedup(spark):
    t = _orders(spark, [(" O1 ", "C1", "P1", "1", "2024-01-01", "5", "shipped"),
                        ("O1", "C1", "P1", "1", "2024-01-01", "5", "shipped")])
    assert by_line(t) == {2: None, 3: "duplicate order_id"}


def test_missing_amount_rule_with_a_price_gap(spark):
    from shopwright.operators.rules import flag
    t = _orders(spark, [("O1", "C1", "P1", "1", "2024-01-01", None, "shipped")])
    assert E.clean_orders_of(t).count() == 1
    gap = t.withColumn("amount_exact", F.lit(None).cast("decimal(38,12)")).drop("reason")
    flagged = flag(gap, F.col("amount_exact").isNull(), E.MISSING_AMOUNT)
    assert flagged.first()["reason"] == "missing amount after recompute"


def test_web_events_are_not_trimmed(spark):
    c = R.customers(spark, [("C1", "Ann", "ann@example.test", "us", None)])
    clean_c = E.clean_customers_of(E.tag_customers(c))
    e = R.events(spark, [("C1", "view", 1688400000000, "/p"), (" C1", "view", 1, "/p"),
                         ("anon-1", "view", None, None), (None, "view", 5, "/")])
    got = reasons(E.tag_web_events(e, clean_c), "rec_no")
    assert got == {0: None, 1: "unknown user_id", 2: "unknown user_id", 3: "unknown user_id"}


def test_every_input_row_has_one_outcome(spark, sf001):
    from shopwright.sources.tables import Tables
    t = Tables(spark, sf001)
    tagged = E.tag_customers(t.customer_feed)
    assert tagged.count() == t.customer_feed.count()
    clean = E.clean_customers_of(tagged)
    assert clean.select("customer_id").distinct().count() == clean.count()
    assert clean.select("email").distinct().count() == clean.count()


def test_file_from_an_earlier_run_wins_over_an_earlier_name(spark):
    import datetime as dt
    late_name = R.orders(spark, [("O1", "C1", "P1", "1", "2024-01-05", "5", "shipped")],
                         source_file="orders_2024-01-05_000-00.csv")
    early_name = R.orders(spark, [("O1", "C1", "P1", "2", "2024-01-01", "9", "shipped")],
                          source_file="orders_2024-01-01_000-00.csv")
    ledger = R.ledger(spark, [("orders_2024-01-05_000-00.csv", dt.datetime(2024, 1, 6, 6))])
    staged = staged_orders(late_name.unionByName(early_name), ledger)
    c = R.customers(spark, [("C1", "Ann", "ann@example.test", "us", None)])
    p = R.products(spark, [("P1", "Lamp", "home", "10")])
    t = E.tag_orders(staged, E.clean_customers_of(E.tag_customers(c)),
                     E.clean_products_of(E.tag_products(p)))
    got = {r["source_file"]: r["reason"] for r in t.collect()}
    assert got == {"orders_2024-01-05_000-00.csv": None,
                   "orders_2024-01-01_000-00.csv": "duplicate order_id"}


def test_keep_first_with_one_key_on_a_third_of_the_rows(spark):
    from shopwright.operators.dedup import keep_first
    rows = [("HOT" if i % 3 == 0 else None if i % 3 == 1 else f"K{i % 7}", i, None if i % 5 else "bad")
            for i in range(300)]
    df = spark.createDataFrame(rows, "k string, pos bigint, reason string")
    got = {r["pos"]: r["reason"] for r in keep_first(df, "k", "pos", "dup").collect()}
    seen, want = set(), {}
    for key, pos, reason in rows:
        want[pos] = reason or ("dup" if key in seen else None)
        if reason is None:
            seen.add(key)
    assert got == want


def test_oversized_amount_is_rejected(spark):
    staged = staged_orders(R.orders(spark, [
        ("O1", "C1", "P1", "99999999999", "2024-01-05", None, "shipped"),
        ("O2", "C1", "P1", "2", "2024-01-05", None, "shipped")]), R.ledger(spark))
    c = R.customers(spark, [("C1", "Ann", "ann@example.test", "us", None)])
    p = R.products(spark, [("P1", "Lamp", "home", "9999999")])
    tagged = E.tag_orders(staged, E.clean_customers_of(E.tag_customers(c)),
                          E.clean_products_of(E.tag_products(p)))
    assert {r["order_id"]: r["reason"] for r in tagged.collect()} == {"O1": E.MISSING_AMOUNT, "O2": None}
