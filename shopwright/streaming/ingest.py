"""Stage each new order file exactly once.

The landing folder is read as a file stream (``trigger(availableNow)``:
process everything there, then stop). Spark's file source remembers the
files it has listed in its checkpoint; ``fileNameOnly`` makes a rewritten
file (same name, later time) count as seen, and a very large
``maxFileAge`` keeps files that land long after later-dated ones. There is
no watermark: lateness never drops a file.

Each micro-batch, in ``foreachBatch``:

1. writes the lines of all files once, so that later steps all see the same text and no
   file is opened twice, then numbers them and writes each file's first line by itself;
2. lists the files whose name is not in the ledger, and of each name only its earliest
   version in the batch. That small table is written too, so that Spark knows its size and
   leaves the order rows where they are;
3. binds columns by each file's header and writes the rows of those files as staging
   partition ``run=s<batch>``, then their names with the load time as the same ledger
   partition. A file with only a header line enters the ledger like any other; one
   without any line can't be seen in a stream of lines and doesn't.

Both writes replace only their own partition, so a batch that Spark
replays after a crash -- even one that stopped between the two writes --
rewrites exactly its earlier output, and ledger entries never precede
their rows. The ledger check ignores the batch's own partition for the
same reason.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopwright import schemas
from shopwright.operators.materialize import materialize
from shopwright.plans.state import RunState, write_run_partition
from shopwright.sources.csv_text import (
    MTIME,
    NAME,
    POS,
    bind_by_header,
    with_file_metadata,
    with_lineage,
    write_lines,
)
from shopwright.sources.raw_files import ORDER_FILES as ORDER_FILE_GLOB, numbered_lines, of_kind

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST = "spark.sql.files.openCostInBytes"
LEAST_TASKS = "spark.sql.files.minPartitionNum"


def batch_label(batch_id: int) -> str:
    return f"s{batch_id:010d}"


def new_order_files(numbered: DataFrame, ledger: DataFrame) -> DataFrame:
    """(source_file, file_mtime) of files to stage, from the numbered lines of landed files."""
    known = ledger.select(F.col("filename").alias("source_file"))
    return (numbered.where(F.col(POS) == 0).groupBy(F.col(NAME).alias("source_file"))
            .agg(F.min(MTIME).alias("file_mtime")).join(known, "source_file", "left_anti"))


def rows_of_files(numbered: DataFrame, files: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Order rows, as landed, of the given file versions.

    ``first`` holds the first line of each file, if it is already written by itself. The
    headers of all files are checked, but only the lines of the given ones are parsed.
    """
    first = materialize(numbered.where(F.col(POS) == 0), "first-lines") if first is None else first
    chosen = files.select(F.col("source_file").alias(NAME), F.col("file_mtime").alias(MTIME))
    bound = bind_by_header(numbered.join(chosen, [NAME, MTIME], "left_semi"), schemas.ORDER_COLUMNS,
                           first.where(F.col("value") != ""))  # an empty file has no header
    return with_lineage(bound, schemas.ORDER_COLUMNS).select(*schemas.ORDER_FEED.names)


def stage_numbered_lines(spark: SparkSession, state: RunState, gen: str, numbered: DataFrame, first: DataFrame,
                         batch_id: int, loaded_at: dt.datetime | None = None,
                         after_rows_written: Callable[[int], None] | None = None) -> None:
    """Stage the new files among one micro-batch's numbered lines (see module doc).

    Both the lines and ``first``, the first line of each file, are read from written tables.
    Without ``loaded_at``, the ledger notes when each file landed.
    """
    label = batch_label(batch_id)
    ledger = state.read_ledger(spark, gen).where(F.col("run") != label)
    files = materialize(new_order_files(first, ledger), "order-files")
    write_run_partition(rows_of_files(numbered, files, first), state.order_staging(gen), label)
    if after_rows_written is not None:
        after_rows_written(batch_id)
    loaded = F.col("file_mtime") if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    names = files.select(F.col("source_file").alias("filename"), loaded.alias("loaded_at"))
    write_run_partition(names, state.ledger(gen), label)


def run_to_end(spark: SparkSession, stream: DataStreamWriter) -> None:
    """Process everything available, then stop.

    Spark looks up each file of a batch again, and the last batch's once more after a restart, by
    default in one task per file up to 10,000. Here a few tasks per core share the files.

    Order files are small, some tens of kilobytes. Spark counts opening a file like reading 4 MB, so a task
    would read few of them, and each task's lines become one more small file for every later step to
    open. Here opening counts like 256 KB, so that tasks grow with the bytes landed more than with the
    files; two tasks per core, at least, keep the cores evenly busy with the compressed lines.
    """
    cores = spark.sparkContext.defaultParallelism
    settings = {LISTING_TASKS: str(4 * cores), OPEN_COST: "256k", LEAST_TASKS: str(2 * cores)}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        stream.trigger(availableNow=True).start().awaitTermination()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def ingest_order_files(spark: SparkSession, landing: str, state: RunState,
                       loaded_at: dt.datetime | None = None, reset: bool = False,
                       max_files_per_trigger: int | None = None,
                       after_rows_written: Callable[[int], None] | None = None) -> str:
    """Run the landing-folder stream to the end of what is available.

    With ``reset`` a new order generation starts: empty ledger, empty
    staging and a fresh stream checkpoint, so every file in the folder is
    replayed. Returns the generation staged into.
    ``after_rows_written(batch_id)`` is called between a batch's row write
    and its ledger write, for monitoring.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    gen = None if reset else state.generation(spark)
    if gen is None:
        gen = state.start_generation(spark)
    reader = (spark.readStream.format("text")
              .option("pathGlobFilter", ORDER_FILE_GLOB)
              .option("fileNameOnly", "true")
              .option("maxFileAge", "36500d")
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = with_file_metadata(reader.load(landing))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        stage_numbered_lines(batch.sparkSession, state, gen, *write_lines(batch), batch_id, loaded_at,
                             after_rows_written)

    run_to_end(spark, lines.writeStream.foreachBatch(each_batch)
               .option("checkpointLocation", state.path("orders", gen, "stream")))
    return gen


def ingest_order_texts(spark: SparkSession, source: str, state: RunState,
                       max_files_per_trigger: int | None = None,
                       after_rows_written: Callable[[int], None] | None = None) -> str:
    """Like ``ingest_order_files``, for a growing Parquet table of raw files.

    ``source`` holds ``run_date``, ``file_name`` and ``content``; only order files are
    looked at. Here even a file without any line enters the ledger. Returns the generation.
    """
    gen = state.generation(spark) or state.start_generation(spark)
    reader = spark.readStream.schema("run_date date, file_name string, content string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        texts = of_kind(batch, ORDER_FILE_GLOB).withColumn("landed", F.col("run_date").cast("timestamp"))
        numbered = materialize(numbered_lines(texts), "order-lines")
        first = materialize(numbered.where(F.col(POS) == 0), "first-lines")
        stage_numbered_lines(batch.sparkSession, state, gen, numbered, first, batch_id,
                             after_rows_written=after_rows_written)

    run_to_end(spark, reader.parquet(source).writeStream.foreachBatch(each_batch)
               .option("checkpointLocation", state.path("orders", gen, "stream")))
    return gen


def ledger_report(spark: SparkSession, state: RunState, gen: str) -> DataFrame:
    """file_name, run_date and rows_staged of every file in the ledger; files without rows count 0."""
    rows = (state.read_order_staging(spark, gen).groupBy(F.col("source_file").alias("filename"))
            .agg(F.count(F.lit(1)).alias("n")))
    return (state.read_ledger(spark, gen).join(rows, "filename", "left")
            .select(F.col("filename").alias("file_name"), F.col("loaded_at").cast("date").alias("run_date"),
                    F.coalesce("n", F.lit(0)).alias("rows_staged")))


def staged_rows(spark: SparkSession, state: RunState, gen: str,
                stream_only: bool = True) -> DataFrame:
    """Order staging of a generation, as landed (columns of the feed)."""
    cols = [f.name for f in schemas.ORDER_FEED.fields]
    df = spark.read.parquet(state.order_staging(gen))
    if stream_only:
        df = df.where(F.col("run").startswith("s"))
    return df.select(*cols)
