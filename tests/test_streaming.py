"""Order-file ingestion over a landing folder the tests write."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from shopwright.plans.state import RunState, write_run_partition
from shopwright.streaming.ingest import ingest_order_files, staged_rows

HEADER = "order_id,customer_id,product_id,quantity,order_date,amount,status\n"


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def land(folder, name, lines, when):
    os.makedirs(local(folder), exist_ok=True)
    path = os.path.join(local(folder), name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + "".join(line + "\n" for line in lines))
    stamp = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def ledger_names(spark, state, gen):
    return sorted(r["filename"] for r in state.read_ledger(spark, gen).collect())


def staged(spark, state, gen):
    return sorted((r["source_file"], r["line_no"], r["order_id"])
                  for r in staged_rows(spark, state, gen).collect())


@pytest.fixture()
def setup(spark, scratch):
    state = RunState(f"{scratch}/state")
    return state, f"{scratch}/landing"


def test_new_file_is_staged_and_seen_file_skipped(spark, setup):
    state, landing = setup
    land(landing, "orders_2024-01-01_000-00.csv", ["O1,C1,P1,1,2024-01-01,5,shipped"],
         dt.datetime(2024, 1, 2))
    gen = ingest_order_files(spark, landing, state)
    assert staged(spark, state, gen) == [("orders_2024-01-01_000-00.csv", 2, "O1")]
    land(landing, "orders_2024-01-02_000-00.csv", ["O2,C1,P1,1,2024-01-02,5,shipped",
                                                  "O3,C1,P1,1,2024-01-02,5,shipped"],
         dt.datetime(2024, 1, 3))
    gen2 = ingest_order_files(spark, landing, state)
    assert gen2 == gen
    assert len(staged(spark, state, gen)) == 3
    assert ingest_order_files(spark, landing, state) == gen
    assert len(staged(spark, state, gen)) == 3
    assert ledger_names(spark, state, gen) == ["orders_2024-01-01_000-00.csv",
                                               "orders_2024-01-02_000-00.csv"]


def test_rewritten_file_is_ignored_and_old_dated_file_loads(spark, setup):
    state, landing = setup
    land(landing, "orders_2024-03-01_000-00.csv", ["O1,C1,P1,1,x,5,a"], dt.datetime(2024, 3, 2))
    gen = ingest_order_files(spark, landing, state)
    time.sleep(1)
    land(landing, "orders_2024-03-01_000-00.csv", ["O9,C1,P1,1,x,5,a"], dt.datetime(2024, 3, 5))
    land(landing, "orders_2023-01-01_000-00.csv", ["O7,C1,P1,1,x,5,a"], dt.datetime(2023, 1, 2))
    ingest_order_files(spark, landing, state)
    assert staged(spark, state, gen) == [("orders_2023-01-01_000-00.csv", 2, "O7"),
                                         ("orders_2024-03-01_000-00.csv", 2, "O1")]


def test_ledger_names_are_skipped(spark, setup):
    state, landing = setup
    gen = state.start_generation(spark)
    old = spark.createDataFrame([("orders_2024-01-01_000-00.csv", dt.datetime(2024, 1, 2, 6))],
                                "filename string, loaded_at timestamp")
    write_run_partition(old, state.ledger(gen), "adopted")
    land(landing, "orders_2024-01-01_000-00.csv", ["O1,C1,P1,1,x,5,a"], dt.datetime(2024, 1, 2))
    land(landing, "orders_2024-01-05_000-00.csv", ["O5,C1,P1,1,x,5,a"], dt.datetime(2024, 1, 6))
    ingest_order_files(spark, landing, state)
    assert staged(spark, state, gen) == [("orders_2024-01-05_000-00.csv", 2, "O5")]


def test_lines_of_known_files_are_not_parsed(spark, setup):
    state, landing = setup
    gen = state.start_generation(spark)
    old = spark.createDataFrame([("orders_2024-01-01_000-00.csv", dt.datetime(2024, 1, 2, 6))],
                                "filename string, loaded_at timestamp")
    write_run_partition(old, state.ledger(gen), "adopted")
    # A line with too few fields, made up for the test: parsing it would end the stream.
    land(landing, "orders_2024-01-01_000-00.csv", ["O1,C1"], dt.datetime(2024, 1, 2))
    land(landing, "orders_2024-01-05_000-00.csv", ["O5,C1,P1,1,x,5,a"], dt.datetime(2024, 1, 6))
    ingest_order_files(spark, landing, state)
    assert staged(spark, state, gen) == [("orders_2024-01-05_000-00.csv", 2, "O5")]


def test_restart_after_a_stop_between_rows_and_ledger(spark, setup):
    state, landing = setup
    for day in range(1, 7):
        land(landing, f"orders_2024-02-0{day}_000-00.csv",
             [f"O{day}{i},C1,P1,1,x,5,a" for i in range(3)], dt.datetime(2024, 2, day + 1))

    def stop(batch_id):
        if batch_id == 1:
            raise RuntimeError("simulated stop")

    with pytest.raises(Exception, match="simulated stop"):
        ingest_order_files(spark, landing, state, max_files_per_trigger=2, after_rows_written=stop)
    gen = ingest_order_files(spark, landing, state, max_files_per_trigger=2)
    got = staged(spark, state, gen)
    assert len(got) == 18 and len(set(got)) == 18
    names = ledger_names(spark, state, gen)
    assert names == sorted(set(names)) and len(names) == 6


def test_reset_replays_everything_into_a_new_generation(spark, setup):
    state, landing = setup
    land(landing, "orders_2024-01-01_000-00.csv", ["O1,C1,P1,1,x,5,a"], dt.datetime(2024, 1, 2))
    gen = ingest_order_files(spark, landing, state)
    gen2 = ingest_order_files(spark, landing, state, reset=True)
    assert gen2 != gen and state.generation(spark) == gen2
    assert staged(spark, state, gen2) == [("orders_2024-01-01_000-00.csv", 2, "O1")]
    assert ledger_names(spark, state, gen2) == ["orders_2024-01-01_000-00.csv"]
    assert staged_rows(spark, state, gen2).where(F.col("file_mtime").isNull()).count() == 0


def test_header_only_files_enter_the_ledger(spark, setup):
    state, landing = setup
    land(landing, "orders_2024-01-01_000-00.csv", [], dt.datetime(2024, 1, 2))
    land(landing, "orders_2024-01-02_000-00.csv", ["O1,C1,P1,1,x,5,a"], dt.datetime(2024, 1, 3))
    gen = ingest_order_files(spark, landing, state)
    assert ledger_names(spark, state, gen) == ["orders_2024-01-01_000-00.csv", "orders_2024-01-02_000-00.csv"]
    assert staged(spark, state, gen) == [("orders_2024-01-02_000-00.csv", 2, "O1")]
    # Rewritten with rows later on, the name is still known.
    land(landing, "orders_2024-01-01_000-00.csv", ["O2,C1,P1,1,x,5,a"], dt.datetime(2024, 1, 5))
    ingest_order_files(spark, landing, state)
    assert len(staged(spark, state, gen)) == 1


def test_a_few_tasks_look_up_many_landed_files(spark, setup):
    state, landing = setup
    cores = spark.sparkContext.defaultParallelism
    files = 8 * cores + 33
    for i in range(files):
        land(landing, f"orders_2024-01-01_000-{i:04}.csv", [f"O{i},C1,P1,1,x,5,a"], dt.datetime(2024, 1, 2))
    tasks = []

    def count_tasks(batch_id):
        tracker = spark.sparkContext.statusTracker()
        for job in tracker.getJobIdsForGroup(spark.streams.active[0].runId):
            stages = map(tracker.getStageInfo, tracker.getJobInfo(job).stageIds)
            tasks.extend(stage.numTasks for stage in stages if stage)

    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    gen = ingest_order_files(spark, landing, state, after_rows_written=count_tasks)
    assert len(staged(spark, state, gen)) == files
    assert tasks and max(tasks) <= 4 * cores
    assert spark.conf.get(setting) == before


def test_a_task_reads_many_small_files(spark, setup):
    state, landing = setup
    cores = spark.sparkContext.defaultParallelism
    files = 8 * cores + 33
    for i in range(files):
        land(landing, f"orders_2024-01-01_000-{i:04}.csv", [f"O{i},C1,P1,1,x,5,a"], dt.datetime(2024, 1, 2))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "4m")
    try:
        gen = ingest_order_files(spark, landing, state)
    finally:
        spark.conf.set(setting, before)
    assert len(staged(spark, state, gen)) == files
    assert len(spark.read.parquet(state.order_staging(gen)).inputFiles()) <= 4 * cores  # each task writes one
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
