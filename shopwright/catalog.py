"""Ready-made jobs over one folder of feed and warehouse tables.

Every function here takes ``(spark, tables_dir)``, reads the tables it
needs from that folder (see ``shopwright.sources.tables``) and returns a
lazy DataFrame; the caller decides whether to show, count or write it.
Jobs that write state (staging, rejects, a new warehouse version) write
it under a fresh run folder inside the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright import schemas
from shopwright.functions import (
    normalize_category as _category,
    normalize_country as _country,
    normalize_email as _email,
    normalize_status as _status,
    parse_amount,
    parse_date,
    parse_quantity,
    round_cents,
    trim_ws,
    truncate_units,
    epoch_ms_to_ts,
    utc_day,
)
from shopwright.operators.changes import merge_changes
from shopwright.operators.dedup import keep_first
from shopwright.operators.keys import check_foreign_key, key_set
from shopwright.operators.materialize import materialize
from shopwright.operators.profile import profile_table
from shopwright.operators.quarantine import quarantine as _quarantine, write_rejects
from shopwright.operators.rules import REASON, flag
from shopwright.operators.upsert import upsert as _upsert
from shopwright.plans import (
    analytics,
    audit,
    baskets,
    corrections,
    entities,
    gates,
    history,
    identities,
    journeys,
    matching,
    nightly,
    warehouse,
)
from shopwright.plans.state import RunState
from shopwright.session import run_folder
from shopwright.sources.feeds import (
    order_text,
    staged_customers,
    staged_products,
    staged_web_events,
)
from shopwright.sources.lineage import (
    SEQ,
    file_versions,
    pending_files as _pending_files,
    scan_with_lineage as _scan_with_lineage,
    staged_orders,
)
from shopwright.sources.tables import Tables
from shopwright.streaming import revenue

LINEAGE = ("source_file", "file_mtime", "line_no")


def _no_reason():
    return F.lit(None).cast("string")


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# ------------------------------------------------------------ staged inputs

def clean_customer_rows(t: Tables) -> DataFrame:
    return entities.clean_customers_of(entities.tag_customers(t.customer_feed))


def clean_product_rows(t: Tables) -> DataFrame:
    return entities.clean_products_of(entities.tag_products(t.product_feed))


def clean_dimensions(t: Tables) -> tuple[DataFrame, DataFrame]:
    """This run's clean customers (computed once) and clean products.

    Clean customers feed several joins of one plan (order and event key
    checks, the customer merge); writing them once to the checkpoint
    folder computes the dedup chain a single time and cuts its lineage
    instead of re-running it in every branch. The product catalogue is
    bounded in size, so recomputing it is cheaper than writing it.
    """
    return materialize(clean_customer_rows(t), "clean-customers"), clean_product_rows(t)


def tagged_orders(t: Tables) -> DataFrame:
    """Orders tagged against this run's clean dimensions, each used once."""
    staged = staged_orders(t.order_feed, t.file_ledger)
    return entities.tag_orders(staged, clean_customer_rows(t), clean_product_rows(t))


# ----------------------------------------------------------- text and values

def scan_csv_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_text(_t(spark, tables_dir).order_feed)


def trim_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = staged_customers(_t(spark, tables_dir).customer_feed)
    return entities.trim_columns(c, schemas.CUSTOMER_COLUMNS)


def normalize_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = staged_customers(_t(spark, tables_dir).customer_feed)
    return c.select("line_no", _email(F.col("email")).alias("email"))


def normalize_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = staged_customers(_t(spark, tables_dir).customer_feed)
    return c.select("line_no", _country(F.col("country")).alias("country"))


def normalize_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = staged_products(_t(spark, tables_dir).product_feed)
    return p.select("line_no", _category(F.col("category")).alias("category"))


def normalize_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = order_text(_t(spark, tables_dir).order_feed)
    return o.select(*LINEAGE, _status(F.col("status")).alias("status"))


def standardize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = order_text(_t(spark, tables_dir).order_feed)
    return o.select(*LINEAGE, parse_date(F.col("order_date")).alias("order_date"))


def standardize_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = entities.standardize_products(_t(spark, tables_dir).product_feed)
    return p.select("line_no", "price")


def coerce_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = order_text(_t(spark, tables_dir).order_feed)
    return o.select(*LINEAGE, parse_quantity(F.col("quantity")).alias("quantity"))


def coerce_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = order_text(_t(spark, tables_dir).order_feed)
    return o.select(*LINEAGE, parse_amount(F.col("amount")).alias("amount"))


def finalize_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = order_text(_t(spark, tables_dir).order_feed)
    o = o.select(*LINEAGE, parse_quantity(F.col("quantity")).alias("q"),
                 parse_amount(F.col("amount")).alias("a"))
    return (o.where(F.col("q").isNotNull() & F.col("a").isNotNull())
            .select(*LINEAGE, truncate_units(F.col("q")).alias("quantity"),
                    round_cents(F.col("a")).alias("amount")))


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _t(spark, tables_dir).web_event_feed
    return e.select("rec_no", epoch_ms_to_ts(F.col("ts_ms")).alias("event_ts"))


def values_outside_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = order_text(_t(spark, tables_dir).order_feed)
    status = o.select(trim_ws(F.col("status")).alias("value"))
    return outside_domain(status, "value", gates.CANONICAL_STATUSES)


def outside_domain(df: DataFrame, column: str, allowed) -> DataFrame:
    """Distinct values of ``column`` not in ``allowed`` (exact); null included."""
    allowed_df = df.sparkSession.createDataFrame([(v,) for v in allowed], f"{column} string")
    return df.select(column).subtract(allowed_df)


# -------------------------------------------------------------------- rules

def reject_malformed_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = entities.standardize_customers(_t(spark, tables_dir).customer_feed)
    return entities.email_check(c.withColumn(REASON, _no_reason())).select("line_no", "email", REASON)


def reject_unknown_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = entities.standardize_customers(_t(spark, tables_dir).customer_feed)
    return entities.country_check(c.withColumn(REASON, _no_reason())).select("line_no", "country", REASON)


def reject_invalid_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = entities.standardize_products(_t(spark, tables_dir).product_feed)
    return entities.price_check(p.withColumn(REASON, _no_reason())).select("line_no", "price", REASON)


def reject_unknown_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = entities.standardize_products(_t(spark, tables_dir).product_feed)
    return entities.category_check(p.withColumn(REASON, _no_reason())).select("line_no", "category", REASON)


def reject_invalid_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = entities.standardize_orders(order_text(_t(spark, tables_dir).order_feed))
    return entities.quantity_check(o.withColumn(REASON, _no_reason())).select(*LINEAGE, "quantity", REASON)


def reject_unknown_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = entities.standardize_orders(order_text(_t(spark, tables_dir).order_feed))
    return entities.status_check(o.withColumn(REASON, _no_reason())).select(*LINEAGE, "status", REASON)


def reject_missing_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputation against the previous warehouse's price list, which can
    lack products; rows still without an amount are flagged."""
    t = _t(spark, tables_dir)
    o = entities.standardize_orders(order_text(t.order_feed)).where(F.col("quantity") >= 1)
    prices = key_set(t.wh_products, "product_id", carry=("price",)) \
        .withColumnRenamed("price", "__price")
    o = o.join(prices, "product_id", "left").withColumn("amount_exact", entities.imputed_amount())
    o = flag(o.withColumn(REASON, _no_reason()), F.col("amount_exact").isNull(),
             entities.MISSING_AMOUNT)
    return o.select(*LINEAGE, F.col("amount_exact").cast("decimal(38,6)").alias("amount"), REASON)


# -------------------------------------------------------------------- dedup

def dedup_customer_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = entities.tag_customers(_t(spark, tables_dir).customer_feed,
                               until=entities.DUPLICATE_CUSTOMER_ID)
    return c.select("line_no", "customer_id", REASON)


def dedup_customer_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = entities.tag_customers(_t(spark, tables_dir).customer_feed)
    return c.select("line_no", "email", REASON)


def dedup_product_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = entities.tag_products(_t(spark, tables_dir).product_feed)
    return p.select("line_no", "product_id", REASON)


def _staged_trimmed(t: Tables) -> DataFrame:
    return entities.trim_columns(staged_orders(t.order_feed, t.file_ledger), schemas.ORDER_COLUMNS)


def dedup_order_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _staged_trimmed(_t(spark, tables_dir))
    o = keep_first(o, "order_id", SEQ, entities.DUPLICATE_ORDER_ID, among_valid=False)
    return o.select("source_file", "line_no", "order_id", REASON)


# --------------------------------------------------------------------- keys

def orders_customer_fk(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    o = _staged_trimmed(t).withColumn(REASON, _no_reason())
    o = check_foreign_key(o, "customer_id", entities.customer_keys(clean_customer_rows(t)),
                          entities.UNKNOWN_CUSTOMER_ID)
    return o.select("source_file", "line_no", "customer_id", REASON)


def orders_product_fk(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    o = _staged_trimmed(t).withColumn(REASON, _no_reason())
    o = check_foreign_key(o, "product_id", key_set(clean_product_rows(t), "product_id"),
                          entities.UNKNOWN_PRODUCT_ID)
    return o.select("source_file", "line_no", "product_id", REASON)


def events_user_fk(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    e = entities.tag_web_events(t.web_event_feed, clean_customer_rows(t))
    return e.select("rec_no", "user_id", REASON)


def impute_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    o = entities.standardize_orders(staged_orders(t.order_feed, t.file_ledger))
    o = o.join(entities.product_prices(clean_product_rows(t)), "product_id", "left")
    return o.select("source_file", "line_no",
                    entities.imputed_amount().cast("decimal(38,6)").alias("amount"),
                    (F.col("amount").isNull() & entities.imputed_amount().isNotNull())
                    .alias("imputed"))


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return analytics.star_join(t.wh_orders, t.wh_customers, t.wh_products)


# ----------------------------------------------------------------- entities

def _clean(spark: SparkSession, entity: str, tagged: DataFrame, state: RunState | None) -> DataFrame:
    """Clean rows of an entity; its rejects go to the reject table of ``state``."""
    state = state or _state(spark, f"clean-{entity}")
    tagged = materialize(tagged, f"tagged-{entity}")
    write_rejects(_quarantine(entities.rejects_of(entity, tagged), nightly.now_utc()),
                  state.rejects(nightly.REJECT_TABLES[entity]))
    return entities.CLEAN_OF[entity](tagged)


def clean_customers(spark: SparkSession, tables_dir: str, state: RunState | None = None) -> DataFrame:
    tagged = entities.tag_customers(_t(spark, tables_dir).customer_feed)
    return _clean(spark, "customers", tagged, state)


def clean_products(spark: SparkSession, tables_dir: str, state: RunState | None = None) -> DataFrame:
    tagged = entities.tag_products(_t(spark, tables_dir).product_feed)
    return _clean(spark, "products", tagged, state)


def clean_orders(spark: SparkSession, tables_dir: str, state: RunState | None = None) -> DataFrame:
    return _clean(spark, "orders", tagged_orders(_t(spark, tables_dir)), state)


def clean_web_events(spark: SparkSession, tables_dir: str, state: RunState | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    tagged = entities.tag_web_events(t.web_event_feed, clean_customer_rows(t))
    return _clean(spark, "web_events", tagged, state)


# -------------------------------------------------------------- lineage

def scan_with_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return _scan_with_lineage(t.order_feed, t.file_ledger)


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return _pending_files(t.order_feed, t.file_ledger)


# ---------------------------------------------------------------- analytics

def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return analytics.revenue_by_category(t.wh_orders, t.wh_products)


def top_customers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    t = _t(spark, tables_dir)
    return analytics.top_customers(t.wh_orders, t.wh_customers, n)


def daily_order_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_order_trend(_t(spark, tables_dir).wh_orders)


def daily_unique_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_unique_customers_approx(_t(spark, tables_dir).wh_orders)


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return analytics.revenue_by_country(t.wh_orders, t.wh_customers)


def order_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.order_status_breakdown(_t(spark, tables_dir).wh_orders)


def run_rejects(t: Tables) -> dict[str, DataFrame]:
    """This run's four reject sets, keyed by reject table name."""
    cust = materialize(entities.tag_customers(t.customer_feed), "tagged-customers")
    clean_c = entities.clean_customers_of(cust)
    prod = entities.tag_products(t.product_feed)
    clean_p = entities.clean_products_of(prod)
    orders = entities.tag_orders(staged_orders(t.order_feed, t.file_ledger), clean_c, clean_p)
    events = entities.tag_web_events(t.web_event_feed, clean_c)
    return {
        "rej_customers": cust.where(F.col(REASON).isNotNull()),
        "rej_products": prod.where(F.col(REASON).isNotNull()),
        "rej_orders": orders.where(F.col(REASON).isNotNull()),
        "rej_web_events": events.where(F.col(REASON).isNotNull()),
    }


def rejects_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rejects_summary(run_rejects(_t(spark, tables_dir)))


def reject_rate_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged, kept and rejected rows per order file, with the commonest reason."""
    o = tagged_orders(_t(spark, tables_dir))
    per_reason = (o.groupBy("source_file", REASON).agg(F.count(F.lit(1)).alias("n")))
    rejected = F.col(REASON).isNotNull()
    top = F.min_by(F.when(rejected, F.col(REASON)),
                   F.when(rejected, F.struct(-F.col("n"), F.col(REASON))))
    g = per_reason.groupBy("source_file").agg(
        F.sum("n").alias("staged_rows"),
        F.coalesce(F.sum(F.when(~rejected, F.col("n"))), F.lit(0)).alias("clean_rows"),
        top.alias("top_reason"))
    return (g.withColumn("rejected_rows", F.col("staged_rows") - F.col("clean_rows"))
            .select("source_file", F.col("staged_rows").cast("bigint"),
                    F.col("clean_rows").cast("bigint"), F.col("rejected_rows").cast("bigint"),
                    (F.col("rejected_rows") / F.col("staged_rows")).cast("double")
                    .alias("reject_share"), "top_reason"))


# -------------------------------------------------------------------- gates

def _wh(t: Tables) -> gates.Warehouse:
    return gates.Warehouse(t.wh_customers, t.wh_products, t.wh_orders, t.wh_web_events)


def gate_min_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gates.min_rows(_wh(_t(spark, tables_dir)))


def gate_null_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gates.null_primary_keys(_wh(_t(spark, tables_dir)))


def gate_orphan_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gates.orphan_foreign_keys(_wh(_t(spark, tables_dir)))


def gate_amounts_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gates.amounts_positive(_t(spark, tables_dir).wh_orders)


def gate_quantity_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gates.quantity_positive(_t(spark, tables_dir).wh_orders)


def gate_duplicate_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gates.duplicate_order_ids(_t(spark, tables_dir).wh_orders)


def gate_status_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gates.status_values(_t(spark, tables_dir).wh_orders)


def gate_totals_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gates.totals_reconcile(_t(spark, tables_dir).wh_orders)


def gate_rejects_have_rows(spark: SparkSession, tables_dir: str, enabled: bool = True) -> DataFrame:
    return gates.rejects_have_rows(run_rejects(_t(spark, tables_dir)), enabled)


def gate_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return gates.non_empty(clean_counts(t))


def clean_counts(t: Tables) -> DataFrame:
    """(entity, rows) clean row counts of the four entities."""
    clean_c, clean_p = clean_dimensions(t)
    orders = entities.clean_orders_of(entities.tag_orders(
        staged_orders(t.order_feed, t.file_ledger), clean_c, clean_p))
    events = entities.clean_web_events_of(entities.tag_web_events(t.web_event_feed, clean_c))
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("entity"), "rows")
             for name, df in (("customers", clean_c), ("products", clean_p),
                              ("orders", orders), ("web_events", events))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ profile

FEED_PROFILE_COLUMNS = {
    "customer_feed": (list(schemas.CUSTOMER_COLUMNS), True),
    "product_feed": (list(schemas.PRODUCT_COLUMNS), True),
    "order_feed": (list(schemas.ORDER_COLUMNS), True),
    "web_event_feed": (list(schemas.EVENT_COLUMNS), False),
}


def _profile(t: Tables, exact: bool) -> DataFrame:
    out = None
    for table, (columns, csv_rule) in FEED_PROFILE_COLUMNS.items():
        p = profile_table(getattr(t, table), table, columns, csv_rule, exact)
        out = p if out is None else out.unionByName(p)
    return out


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _profile(_t(spark, tables_dir), True).select(
        "table_name", "column_name", "rows", "missing", "missing_share", "distinct_values",
        "padded", "dollar", "iso_dates", "us_dates", "mon_dates", "dayfirst_dates")


def profile_columns_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _profile(_t(spark, tables_dir), False).select(
        "table_name", "column_name", "rows", "missing", "distinct_est")


# ------------------------------------------------------------------- merges

def upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order fact merged with this run's clean orders on order_id."""
    t = _t(spark, tables_dir)
    batch = materialize(entities.clean_orders_of(tagged_orders(t)).drop("source_file"), "batch")
    return _upsert(t.wh_orders, batch, "order_id")


def load_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return warehouse.load_customers(t.wh_customers, materialize(clean_customer_rows(t), "batch"))


def load_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return warehouse.load_products(t.wh_products, clean_product_rows(t))


def load_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    batch = materialize(entities.clean_orders_of(tagged_orders(t)), "batch")
    return warehouse.load_orders(t.wh_orders, batch)


def _clean_events(t: Tables) -> DataFrame:
    return entities.clean_web_events_of(
        entities.tag_web_events(t.web_event_feed, clean_customer_rows(t)))


def load_web_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return warehouse.load_web_events(t.wh_web_events, materialize(_clean_events(t), "batch"))


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    numbered = warehouse.surrogate_key(_clean_events(t), warehouse.max_event_id(t.wh_web_events))
    return numbered.select("rec_no", "id")


def candidate_tables(t: Tables) -> dict[str, DataFrame]:
    """The four merged tables of a load, before any check."""
    clean_c, clean_p = clean_dimensions(t)
    orders = materialize(entities.clean_orders_of(entities.tag_orders(
        staged_orders(t.order_feed, t.file_ledger), clean_c, clean_p)), "batch")
    events = entities.clean_web_events_of(entities.tag_web_events(t.web_event_feed, clean_c))
    return {
        "dim_customers": warehouse.load_customers(t.wh_customers, clean_c),
        "dim_products": warehouse.load_products(t.wh_products, clean_p),
        "fact_orders": warehouse.load_orders(t.wh_orders, orders),
        "fct_web_events": warehouse.load_web_events(t.wh_web_events, events),
    }


def schema_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.schema_contract(candidate_tables(_t(spark, tables_dir)))


# ------------------------------------------------------------- whole runs

def _feeds(t: Tables) -> nightly.Feeds:
    return nightly.Feeds(t.customer_feed, t.product_feed, t.order_feed, t.web_event_feed)


def _prior(t: Tables) -> nightly.Prior:
    return nightly.Prior(t.wh_customers, t.wh_products, t.wh_orders, t.wh_web_events,
                         t.file_ledger)


def _state(spark: SparkSession, purpose: str) -> RunState:
    return RunState(run_folder(spark, purpose))


def stage_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = _state(spark, "stage-customers")
    path = state.staging("customers")
    nightly.stage_snapshot(staged_customers(_t(spark, tables_dir).customer_feed), path)
    return spark.read.parquet(path)


def stage_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = _state(spark, "stage-products")
    path = state.staging("products")
    nightly.stage_snapshot(staged_products(_t(spark, tables_dir).product_feed), path)
    return spark.read.parquet(path)


def stage_web_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = _state(spark, "stage-web-events")
    path = state.staging("web_events")
    nightly.stage_snapshot(staged_web_events(_t(spark, tables_dir).web_event_feed), path)
    return spark.read.parquet(path)


def extract_all(spark: SparkSession, tables_dir: str, reset: bool = False) -> DataFrame:
    t = _t(spark, tables_dir)
    state = _state(spark, "extract")
    return nightly.extract_all(spark, _feeds(t), state, "run1", nightly.now_utc(), reset,
                               t.file_ledger)


def _transformed(spark: SparkSession, t: Tables, purpose: str):
    state = _state(spark, purpose)
    now = nightly.now_utc()
    nightly.extract_all(spark, _feeds(t), state, "run1", now, False, t.file_ledger)
    return state, nightly.transform_all(spark, state, now)


def transform_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, cleaned = _transformed(spark, _t(spark, tables_dir), "transform")
    return cleaned.counts


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This run's order reject table, as written."""
    state, _ = _transformed(spark, _t(spark, tables_dir), "quarantine")
    return spark.read.parquet(state.rejects("rej_orders"))


def load_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    state, _ = _transformed(spark, t, "load")
    return nightly.load_all(spark, state, _prior(t), "run1").counts


def gate_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven gates on the given warehouse and this run's rejects."""
    t = _t(spark, tables_dir)
    return gates.suite(_wh(t), run_rejects(t))


def etl_end_to_end(spark: SparkSession, tables_dir: str, reset: bool = False) -> DataFrame:
    t = _t(spark, tables_dir)
    result = nightly.run_nightly(spark, _feeds(t), _state(spark, "nightly"), _prior(t), reset)
    return nightly.outcome_frame(spark, result)


def run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit record one nightly run appends, read back from the audit table."""
    t = _t(spark, tables_dir)
    state = _state(spark, "audited")
    nightly.run_nightly(spark, _feeds(t), state, _prior(t))
    return spark.read.parquet(state.audit)


def report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    state, _ = _transformed(spark, t, "reports")
    return nightly.report_tables(spark, state, t.wh_orders, t.wh_customers, t.wh_products,
                                 nightly.read_rejects(spark, state))


def revenue_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by category over the warehouse as this run would leave it:
    the feeds cleaned and merged into the previous warehouse, unpublished."""
    c = candidate_tables(_t(spark, tables_dir))
    return analytics.revenue_by_category(c["fact_orders"], c["dim_products"])


# ------------------------------------------------------------ feed health

def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order files that landed more than a day after the date in their name.

    One row per file name whose earliest version landed at least two UTC
    calendar days after its file date: source_file, file_date,
    first_mtime, lag_days and the rows of that version.
    """
    versions = file_versions(_t(spark, tables_dir).order_feed)
    file_date = F.try_to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1),
                              "yyyy-MM-dd")
    out = versions.select("source_file", file_date.alias("file_date"), "first_mtime",
                          F.datediff(utc_day(F.col("first_mtime")), file_date).alias("lag_days"),
                          F.col("data_rows").alias("rows"))
    return out.where(F.col("lag_days") > 1).orderBy(F.desc("lag_days"), "source_file")


def rejects_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected staged order rows per standardised order date and reason."""
    rejected = tagged_orders(_t(spark, tables_dir)).where(F.col(REASON).isNotNull())
    return (rejected.groupBy("order_date", REASON).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("order_date", REASON))


# ------------------------------------------- following runs and customers

def audit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, first failing gate, clean counts and failure streak of every audited run."""
    return audit.audit_history(_t(spark, tables_dir).run_log)


def browse_to_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often customers who viewed a product later ordered it, per category."""
    t = _t(spark, tables_dir)
    return analytics.browse_to_order(t.wh_web_events, t.wh_orders, t.wh_products)


def customer_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids that share email addresses, with their joint order value."""
    t = _t(spark, tables_dir)
    records = (t.wh_customers.select("customer_id", "email")
               .unionByName(entities.standardize_customers(t.customer_feed)
                            .select("customer_id", "email")))
    return identities.customer_identities(records, t.wh_orders)


def stale_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse orders that this run rejects or no longer finds, with the cause."""
    t = _t(spark, tables_dir)
    return analytics.stale_orders(t.wh_orders, tagged_orders(t))


def warehouse_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer, product and order that this run's load adds, changes or removes."""
    t = _t(spark, tables_dir)
    clean_c, clean_p = clean_dimensions(t)
    orders = materialize(entities.clean_orders_of(entities.tag_orders(
        staged_orders(t.order_feed, t.file_ledger), clean_c, clean_p)), "batch")
    changes = {
        "dim_customers": merge_changes(t.wh_customers, clean_c, "customer_id", ("email",)),
        "dim_products": merge_changes(t.wh_products, clean_p, "product_id"),
        "fact_orders": merge_changes(t.wh_orders, orders, "order_id"),
    }
    parts = [df.select(F.lit(name).alias("table_name"), "*") for name, df in changes.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def replay_nights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each night's run ended and what it published, from a new branch's raw files."""
    return nightly.replay_nights(spark, _t(spark, tables_dir).raw_drops, _state(spark, "replay"))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each customer's data with the nights it was valid."""
    return history.customer_history(spark, _t(spark, tables_dir).raw_drops)


def price_at_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order valued at the catalogue price of its order date."""
    return history.price_at_order(_t(spark, tables_dir).raw_drops)


def missed_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that rewritten order files report differently from the version that was loaded."""
    return corrections.missed_corrections(_t(spark, tables_dir).order_feed)


def purchase_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sequences of web events lead to a purchase, how often and how fast."""
    return journeys.purchase_paths(_t(spark, tables_dir).wh_web_events)


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of products that at least one in a hundred customers buy."""
    return baskets.bought_together(_t(spark, tables_dir).wh_orders)


def similar_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose name is at most two typing errors from another customer's."""
    return matching.similar_customers(_t(spark, tables_dir).wh_customers)


def live_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per order date, kept by a stream over the landed order rows."""
    prices = _t(spark, tables_dir).wh_products.select("product_id", "price")
    totals = revenue.LiveRevenue(run_folder(spark, "live-revenue"))
    # A pattern, because a stream refuses the plain path of a table that is a single file.
    totals.update(spark, f"{tables_dir.rstrip('/')}/order_feed.parquet*", prices)
    return totals.read(spark)
