"""The nightly run: extract, transform, pre-load gate, load, gates, publish,
audit; plus the analytics reports.

Each stage is a Spark job over Parquet tables in a ``RunState`` folder.
Only counts, gate verdicts and the audit record come back to the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopwright import schemas
from shopwright.operators.materialize import materialize
from shopwright.operators.quarantine import quarantine
from shopwright.operators.rules import REASON
from shopwright.plans import analytics, entities, gates, warehouse
from shopwright.plans.state import RunState, write_run_partition
from shopwright.sources.feeds import (
    staged_customers,
    staged_products,
    staged_web_events,
)
from shopwright.sources.lineage import ADOPTED, earliest_versions, staged_orders
from shopwright.sources.raw_files import Feeds, feeds_from_texts, folder_at, nights_of, texts_of

ENTITIES = ("customers", "products", "orders", "web_events")
REJECT_TABLES = {"customers": "rej_customers", "products": "rej_products",
                 "orders": "rej_orders", "web_events": "rej_web_events"}
REPORTS = ("revenue_by_category", "top_customers", "daily_order_trend",
           "revenue_by_country", "order_status_breakdown", "rejects_summary")


@dataclass
class Prior:
    """What earlier runs left: the published warehouse and the ledger of
    order files they loaded. Used when a state folder is first adopted."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    web_events: DataFrame
    ledger: DataFrame


def in_parallel(*steps):
    """Run independent Spark jobs concurrently; results in argument order.

    Each step is a no-argument callable that submits its own jobs. Jobs of
    one session may run concurrently, which overlaps their scheduling and
    commit latency; steps that depend on each other are never put in the
    same call.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def write_counted(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` and return its row count, measured during the write."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(obs.get["rows"])


def write_counted_partition(df: DataFrame, path: str, run: str) -> int:
    """``write_run_partition`` that also returns the rows written."""
    obs = Observation()
    write_run_partition(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, run)
    return int(obs.get["rows"])


# ------------------------------------------------------------------ extract

def stage_snapshot(df: DataFrame, path: str) -> int:
    """Replace a snapshot staging table; returns the rows staged."""
    return write_counted(df, path)


def adopt_orders(spark: SparkSession, state: RunState, landing: DataFrame,
                 ledger: DataFrame) -> str:
    """Start the first order generation from an existing ledger: files it
    names are taken as staged by the runs that loaded them (their earliest
    landed version)."""
    gen = state.start_generation(spark)
    known = ledger.select(F.col("filename").alias("source_file")).distinct()
    rows = earliest_versions(landing).join(known, "source_file", "left_semi")
    write_run_partition(rows, state.order_staging(gen), ADOPTED)
    write_run_partition(ledger.select("filename", "loaded_at"), state.ledger(gen), ADOPTED)
    return gen


def stage_new_order_files(spark: SparkSession, state: RunState, gen: str, landing: DataFrame,
                          run: str, loaded_at: dt.datetime,
                          listing: DataFrame | None = None) -> tuple[int, int]:
    """Append the earliest version of every file name the ledger lacks.

    ``listing`` names the landed files (``source_file``); without it only files
    with data rows are known.

    Rows are written first, then the ledger entries, each as this run's
    partition: a replay of the run replaces both, and a crash between the
    two leaves rows that the replay overwrites. Returns (files, rows).
    """
    ledger = state.read_ledger(spark, gen).where(F.col("run") != run)
    known = ledger.select(F.col("filename").alias("source_file"))
    fresh = earliest_versions(landing).join(known, "source_file", "left_anti")
    rows = write_counted_partition(fresh, state.order_staging(gen), run)
    landed = landing if listing is None else listing
    names = (landed.select("source_file").distinct().join(known, "source_file", "left_anti")
             .select(F.col("source_file").alias("filename"), F.lit(loaded_at).cast("timestamp").alias("loaded_at")))
    files = write_counted_partition(names, state.ledger(gen), run)
    return files, rows


def extract_all(spark: SparkSession, feeds: Feeds, state: RunState, run: str,
                loaded_at: dt.datetime, reset: bool = False,
                prior_ledger: DataFrame | None = None) -> DataFrame:
    """Stage all four sources; one row per source with rows and files staged."""
    def orders():
        gen = None if reset else state.generation(spark)
        if gen is None:
            if reset or prior_ledger is None:
                gen = state.start_generation(spark)
            else:
                gen = adopt_orders(spark, state, feeds.orders, prior_ledger)
        return stage_new_order_files(spark, state, gen, feeds.orders, run, loaded_at,
                                     feeds.order_files)

    cust, prod, events, (files, rows) = in_parallel(
        lambda: stage_snapshot(staged_customers(feeds.customers), state.staging("customers")),
        lambda: stage_snapshot(staged_products(feeds.products), state.staging("products")),
        lambda: stage_snapshot(staged_web_events(feeds.web_events), state.staging("web_events")),
        orders)
    counts = {"customers": cust, "products": prod, "web_events": events}
    data = [("customers", counts["customers"], None), ("products", counts["products"], None),
            ("orders", rows, files), ("web_events", counts["web_events"], None)]
    return spark.createDataFrame(data, "source string, rows_staged bigint, files_staged bigint")


# ---------------------------------------------------------------- transform

@dataclass
class Cleaned:
    counts: DataFrame
    clean_rows: dict[str, int]


def staged_inputs(spark: SparkSession, state: RunState):
    gen = state.generation(spark)
    orders = state.read_order_staging(spark, gen)
    ledger = state.read_ledger(spark, gen)
    return (spark.read.schema(schemas.STAGING["customers"]).parquet(state.staging("customers")),
            spark.read.schema(schemas.STAGING["products"]).parquet(state.staging("products")),
            staged_orders(orders, ledger),
            spark.read.schema(schemas.STAGING["web_events"]).parquet(state.staging("web_events")))


def transform_all(spark: SparkSession, state: RunState, rejected_at: dt.datetime) -> Cleaned:
    """Clean dimensions, then facts against them; rebuild every reject table.

    Each tagged frame is written once; its clean table, reject table and outcome
    counts are read from there, so a lost executor never costs cleaning it again.
    """
    customers, products, orders, events = staged_inputs(spark, state)
    outcome_parts = {}
    clean_rows = {}

    def finish(entity, tagged):
        tagged = materialize(tagged, f"tagged-{entity}")
        clean_rows[entity] = write_counted(entities.CLEAN_OF[entity](tagged), state.clean(entity))
        obs = Observation()
        counted = entities.rejects_of(entity, tagged).observe(
            obs, *[F.count_if(F.col(REASON) == label).alias(label)
                   for label in entities.REASONS[entity]])
        write_counted(quarantine(counted, rejected_at), state.rejects(REJECT_TABLES[entity]))
        outcome_parts[entity] = ([(entity, "clean", clean_rows[entity])] +
                                 [(entity, label, int(n)) for label, n in obs.get.items() if n])
        return read_clean(spark, state, entity)

    clean_c, clean_p = in_parallel(
        lambda: finish("customers", entities.tag_customers(customers)),
        lambda: finish("products", entities.tag_products(products)))
    in_parallel(
        lambda: finish("orders", entities.tag_orders(orders, clean_c, clean_p)),
        lambda: finish("web_events", entities.tag_web_events(events, clean_c)))
    rows = [r for entity in ENTITIES for r in outcome_parts[entity]]
    counts = spark.createDataFrame(rows, "entity string, outcome string, rows bigint")
    return Cleaned(counts, clean_rows)


def read_clean(spark: SparkSession, state: RunState, entity: str) -> DataFrame:
    return spark.read.schema(schemas.CLEAN[entity]).parquet(state.clean(entity))


def read_rejects(spark: SparkSession, state: RunState) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(state.rejects(t)) for t in REJECT_TABLES.values()}


# --------------------------------------------------------------------- load

@dataclass
class Loaded:
    counts: DataFrame
    contract: DataFrame
    version: str
    contract_ok: bool
    rows_written: dict[str, int] = field(default_factory=dict)


def previous_warehouse(spark: SparkSession, state: RunState, prior: Prior | None) -> dict[str, DataFrame]:
    store = state.warehouse
    if store.current_version(spark) is not None:
        return {t: store.read(spark, t) for t in warehouse.TABLES}
    if prior is None:
        return {t: spark.createDataFrame([], schemas.WAREHOUSE[t]) for t in warehouse.TABLES}
    return {"dim_customers": prior.customers, "dim_products": prior.products,
            "fact_orders": prior.orders, "fct_web_events": prior.web_events}


def load_all(spark: SparkSession, state: RunState, prior: Prior | None, run: str,
             publish: bool = True, clean_rows: dict[str, int] | None = None) -> Loaded:
    """Merge this run's clean tables into the previous warehouse.

    Dimensions are merged before facts. The merged candidates are written
    as a new warehouse version; the schema contract is checked on them and
    the version is published (all four tables at once) only if it holds.
    """
    before = previous_warehouse(spark, state, prior)
    batch = {e: read_clean(spark, state, e) for e in ENTITIES}
    candidates = {
        "dim_customers": warehouse.load_customers(before["dim_customers"], batch["customers"]),
        "dim_products": warehouse.load_products(before["dim_products"], batch["products"]),
        "fact_orders": warehouse.load_orders(before["fact_orders"], batch["orders"]),
        "fct_web_events": warehouse.load_web_events(before["fct_web_events"],
                                                    batch["web_events"]),
    }
    store = state.warehouse
    version = run
    def write(name):
        return write_counted(candidates[name], store.table_path(version, name))

    rows_after = dict(zip(("dim_customers", "dim_products"),
                          in_parallel(lambda: write("dim_customers"),
                                      lambda: write("dim_products"))))
    rows_after.update(zip(("fact_orders", "fct_web_events"),
                          in_parallel(lambda: write("fact_orders"),
                                      lambda: write("fct_web_events"))))
    written = {t: spark.read.schema(schemas.WAREHOUSE[t]).parquet(store.table_path(version, t))
               for t in warehouse.TABLES}
    contract = warehouse.schema_contract(written)
    ok = contract.where(~F.col("ok")).isEmpty()
    batch_rows = {"dim_customers": "customers", "dim_products": "products",
                  "fact_orders": "orders", "fct_web_events": "web_events"}
    rows_written = {t: (clean_rows or {}).get(e) for t, e in batch_rows.items()}
    missing = [t for t, n in rows_written.items() if n is None]
    for t in missing:
        rows_written[t] = int(batch[batch_rows[t]].count())
    counts = spark.createDataFrame(
        [(t, rows_written[t], rows_after[t]) for t in warehouse.TABLES],
        "table_name string, rows_written bigint, rows_after bigint")
    if ok and publish:
        store.publish_version(spark, version)
    return Loaded(counts, contract, version, ok, rows_written)


def candidate_warehouse(spark: SparkSession, state: RunState, version: str) -> gates.Warehouse:
    store = state.warehouse
    t = {name: spark.read.schema(schemas.WAREHOUSE[name]).parquet(store.table_path(version, name))
         for name in warehouse.TABLES}
    return gates.Warehouse(t["dim_customers"], t["dim_products"], t["fact_orders"],
                           t["fct_web_events"])


# ------------------------------------------------------------------ the run

@dataclass
class RunResult:
    status: str
    failed_gate: str | None
    clean_rows: dict[str, int | None]
    record: dict
    files_staged: int = 0


def run_nightly(spark: SparkSession, feeds: Feeds, state: RunState, prior: Prior | None = None,
                reset: bool = False, rejects_gate: bool = True,
                minimums: dict[str, int] | None = None) -> RunResult:
    """Extract, transform, pre-load gate, load, gates, publish; always audit.

    Nothing is published when the pre-load gate, the schema contract or a
    quality gate fails. ``failed_gate`` names a failed gate of the suite after the
    load, so it is None for the pre-load gate. The audit record is appended in every
    case and the outcome returned; the failure itself is reported in ``status`` and
    ``error`` rather than raised.
    """
    run = f"r{now_utc():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    started = now_utc()
    record = {"run_id": run, "started_at": started, "finished_at": None, "reset": reset,
              "status": "running", "extract_counts": None, "transform_counts": None,
              "load_counts": None, "gates_passed": [], "error": None}
    clean_rows: dict[str, int | None] = {e: None for e in ENTITIES}
    failed_gate = None
    files_staged = 0
    try:
        extracted = extract_all(spark, feeds, state, run, started, reset,
                                prior.ledger if prior is not None else None).collect()
        record["extract_counts"] = {r["source"]: r["rows_staged"] for r in extracted}
        files_staged = sum(r["files_staged"] or 0 for r in extracted)
        cleaned = transform_all(spark, state, started)
        clean_rows = dict(cleaned.clean_rows)
        record["transform_counts"] = dict(clean_rows)
        empty = [e for e in ENTITIES if clean_rows[e] == 0]
        if empty:
            raise gates.QualityGateError("non_empty", f"no clean rows for {', '.join(empty)}")
        loaded = load_all(spark, state, prior, run, publish=False, clean_rows=clean_rows)
        record["load_counts"] = dict(loaded.rows_written)
        if not loaded.contract_ok:
            warehouse.check_contract(loaded.contract)
        results = gates.suite(candidate_warehouse(spark, state, loaded.version),
                              read_rejects(spark, state), minimums, rejects_gate).collect()
        for row in results:
            if not row["passed"]:
                failed_gate = row["gate"]
                raise gates.QualityGateError(row["gate"])
            record["gates_passed"].append(row["gate"])
        state.warehouse.publish_version(spark, loaded.version)
        record["status"] = "success"
    except gates.QualityGateError as err:
        record["status"] = "failed_quality_gate"
        record["error"] = str(err)
    except Exception as err:
        record["status"] = "failed"
        record["error"] = f"{type(err).__name__}: {err}"
    record["finished_at"] = now_utc()
    append_audit(spark, state, record)
    return RunResult(record["status"], failed_gate, clean_rows, record, files_staged)


AUDIT_SCHEMA = ("run_id string, started_at timestamp, finished_at timestamp, reset boolean, "
                "status string, extract_counts map<string,bigint>, "
                "transform_counts map<string,bigint>, load_counts map<string,bigint>, "
                "gates_passed array<string>, error string")


def audit_frame(spark: SparkSession, record: dict) -> DataFrame:
    cols = ["run_id", "started_at", "finished_at", "reset", "status", "extract_counts",
            "transform_counts", "load_counts", "gates_passed", "error"]
    return spark.createDataFrame([tuple(record[c] for c in cols)], AUDIT_SCHEMA)


def append_audit(spark: SparkSession, state: RunState, record: dict) -> None:
    """Append one record; earlier records are never rewritten."""
    audit_frame(spark, record).coalesce(1).write.mode("append").parquet(state.audit)


def outcome_frame(spark: SparkSession, result: RunResult) -> DataFrame:
    c = result.clean_rows
    return spark.createDataFrame(
        [(result.status, result.failed_gate, c["customers"], c["products"], c["orders"],
          c["web_events"])],
        "status string, failed_gate string, customers_clean bigint, products_clean bigint, "
        "orders_clean bigint, web_events_clean bigint")


def replay_nights(spark: SparkSession, drops: DataFrame, state: RunState) -> DataFrame:
    """Run the nightly job once per night on the landing folder as it then stood.

    ``drops`` holds the files put into the folder before each night's run:
    ``run_date``, ``file_name`` and ``content``. A file replaces an earlier one
    of its name. Everything carries over in ``state``. One row per night: how the
    run ended, the order files newly entered in the ledger, the clean counts, and
    the orders and revenue published after it.
    """
    outcomes = []
    for night in nights_of(drops):
        latest = folder_at(drops, night)
        gen = state.generation(spark)
        if gen is not None:  # loaded order files need no second reading
            loaded = state.read_ledger(spark, gen).select(F.col("filename").alias("file_name"))
            latest = latest.join(loaded, "file_name", "left_anti")
        result = run_nightly(spark, feeds_from_texts(texts_of(drops, latest)), state)
        live = state.warehouse.read(spark, "fact_orders")
        orders, revenue = (0, None) if live is None else live.agg(F.count("*"), F.sum("amount")).first()
        outcomes.append((night, result.status, result.failed_gate, result.files_staged,
                         *[result.clean_rows[e] for e in ENTITIES], orders, revenue or Decimal(0)))
    return spark.createDataFrame(
        outcomes, "run_date date, status string, failed_gate string, files_staged bigint, "
        "customers_clean bigint, products_clean bigint, orders_clean bigint, web_events_clean bigint, "
        "published_orders bigint, published_revenue decimal(38,2)")


# ------------------------------------------------------------------ reports

def report_frames(totals: DataFrame, customers: DataFrame, products: DataFrame,
                  rejects: dict[str, DataFrame], n: int = 10) -> dict[str, DataFrame]:
    """All reports, from orders summed by ``analytics.order_totals``."""
    def by(kind: str) -> DataFrame:
        return totals.where(F.col("totals_by") == kind)

    return {
        "revenue_by_category": analytics.revenue_by_category(by("product"), products),
        "top_customers": analytics.top_customers(by("customer_day"), customers, n),
        "daily_order_trend": analytics.daily_order_trend(by("customer_day")),
        "revenue_by_country": analytics.revenue_by_country(by("customer_day"), customers),
        "order_status_breakdown": analytics.order_status_breakdown(by("status")),
        "rejects_summary": analytics.rejects_summary(rejects),
    }


def report_tables(spark: SparkSession, state: RunState, orders: DataFrame, customers: DataFrame,
                  products: DataFrame, rejects: dict[str, DataFrame]) -> DataFrame:
    """Write the six reports; one row per report with its row count.

    Orders are read and summed once, and the sums written; the five sales
    reports read those. Only the customers' report columns are cached.
    """
    totals = materialize(analytics.order_totals(orders), "order-totals")
    people = customers.select("customer_id", "name", "country").persist()
    try:
        frames = report_frames(totals, people, products, rejects)
        counts = in_parallel(*[(lambda n=name: write_counted(frames[n], state.report(n)))
                               for name in REPORTS])
    finally:
        people.unpersist()
    rows = [(pos, name, n) for pos, (name, n) in enumerate(zip(REPORTS, counts), 1)]
    return spark.createDataFrame(rows, "position int, report string, rows bigint")
