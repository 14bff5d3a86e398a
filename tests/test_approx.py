from shopwright import catalog


def test_daily_unique_customers_within_five_percent(spark, sf001):
    exact = {r["order_date"]: (r["orders"], r["unique_customers"])
             for r in catalog.daily_order_trend(spark, sf001).collect()}
    est = catalog.daily_unique_customers_approx(spark, sf001).collect()
    assert {r["order_date"] for r in est} == set(exact)
    for r in est:
        orders, distinct = exact[r["order_date"]]
        assert r["orders"] == orders
        assert abs(r["unique_customers_est"] - distinct) <= 0.05 * distinct


def test_profile_estimates_within_five_percent(spark, sf001):
    exact = {(r["table_name"], r["column_name"]): r
             for r in catalog.profile_columns(spark, sf001).collect()}
    for r in catalog.profile_columns_approx(spark, sf001).collect():
        e = exact[(r["table_name"], r["column_name"])]
        assert (r["rows"], r["missing"]) == (e["rows"], e["missing"])
        assert abs(r["distinct_est"] - e["distinct_values"]) <= 0.05 * e["distinct_values"]


def test_approx_is_independent_of_partitioning(spark, sf001):
    a = sorted(tuple(r) for r in catalog.daily_unique_customers_approx(spark, sf001).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in catalog.daily_unique_customers_approx(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b
