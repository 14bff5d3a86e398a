"""Plan shape: no Python UDFs, no cartesian products, results independent
of the shuffle partition count."""

import pytest

from shopwright import catalog

HEAVY = ("rejects_by_day", "dedup_customer_email", "events_user_fk", "revenue_by_category",
         "top_customers", "reject_rate_by_file", "gate_orphan_foreign_keys", "load_customers",
         "profile_columns")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEAVY)
def test_no_udf_or_cartesian(spark, sf001, name):
    plan = plan_text(getattr(catalog, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_scans_prune_columns(spark, sf001):
    plan = plan_text(catalog.daily_order_trend(spark, sf001))
    assert "ReadSchema: struct<customer_id:string,order_date:date,amount:decimal(18,2)>" in plan


def test_clean_orders_independent_of_partition_count(spark, sf001):
    base = sorted(map(repr, catalog.clean_orders(spark, sf001).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(map(repr, catalog.clean_orders(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert base == other


def test_join_keys_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(catalog.star_join(spark, sf001))
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(product_id)]" in plan


def test_reports_aggregate_before_joining(spark, sf001):
    plan = plan_text(catalog.revenue_by_country(spark, sf001))
    join_at = plan.find("Join")
    per_customer = plan.find("partial_sum(n_ids")
    assert join_at != -1 and per_customer > join_at, "orders are aggregated below the join"


def test_dedup_joins_back_on_the_unique_position(spark):
    from pyspark.sql import functions as F
    from shopwright.operators.dedup import keep_first
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.range(1000).select((F.col("id") % 10).cast("string").alias("k"),
                                      F.col("id").alias("pos"))
        plan = plan_text(keep_first(df, "k", "pos", "dup"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    join_line = next(line for line in plan.splitlines() if "SortMergeJoin" in line)
    assert "[pos" in join_line and "[k" not in join_line


def test_order_rows_are_not_shuffled_by_file(spark, sf001):
    from shopwright.sources.lineage import earliest_versions, staged_orders
    from shopwright.sources.tables import Tables
    t = Tables(spark, sf001)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    try:
        plans = [plan_text(staged_orders(t.order_feed, t.file_ledger)),
                 plan_text(earliest_versions(t.order_feed))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    for plan in plans:
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_gate_suite_reads_the_orders_once_for_row_gates(spark, sf001):
    from shopwright.plans import gates
    from shopwright.sources.tables import Tables
    t = Tables(spark, sf001)
    plan = plan_text(gates.row_gates(gates.Warehouse(t.wh_customers, t.wh_products, t.wh_orders, t.wh_web_events)))
    assert plan.count("wh_orders.parquet") == 1
    # Duplicate ids and the two foreign keys of orders need a look of their own.
    assert plan_text(catalog.gate_suite(spark, sf001)).count("wh_orders.parquet") == 4
