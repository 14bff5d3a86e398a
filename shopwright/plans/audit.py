"""Run health across nights, from the audit records of the nightly run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.plans.gates import SUITE


def audit_history(records: DataFrame) -> DataFrame:
    """One row per audited run: status, first failing gate, clean counts, failures in a row.

    ``records`` is the audit table; its count columns may be maps or structs.
    ``failed_gate`` is the first post-load gate that did not pass, so it is null
    for a run that stopped before loading. ``failures_in_row`` counts runs
    without success since the last successful one, this run included. The runs
    are put in order in one task: there is one short row per run.
    """
    in_order = Window.orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    success = F.col("status").eqNullSafe("success")
    missed = F.array_except(F.array(*[F.lit(g) for g in SUITE]), F.coalesce(
        F.col("gates_passed"), F.array().cast("array<string>")))
    at_gate = (F.col("status") == "failed_quality_gate") & F.col("load_counts").isNotNull()
    runs = records.select(
        "run_id", "started_at", "status",
        F.when(at_gate, F.get(missed, F.lit(0))).alias("failed_gate"),
        *[F.col("transform_counts")[e].cast("bigint").alias(f"{e}_clean")
          for e in ("customers", "products", "orders", "web_events")])
    streak = Window.partitionBy("__successes").orderBy("started_at", "run_id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return (runs.withColumn("__successes", F.count_if(success).over(in_order))
            .withColumn("failures_in_row", F.count_if(~success).over(streak))
            .drop("__successes"))
