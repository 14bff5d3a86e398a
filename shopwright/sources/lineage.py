"""Which order file versions are staged, and in what order.

A landing folder can hold several versions of one file name (a file
rewritten after it was loaded). Only the earliest version of each name is
staged; later versions are ignored. Keep-first rules need the order in
which rows were staged: files loaded by earlier runs come first, by the
calendar day (UTC) of the run that loaded them, by run and then by name;
files new in this run follow, by name; within a file, by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.times import utc_day
from shopwright.operators.materialize import materialize
from shopwright.operators.numbering import number_rows
from shopwright.schemas import ORDER_FEED
from shopwright.sources.feeds import order_text

SEQ = "_seq"
# The run that holds files taken over from an earlier ledger.
ADOPTED = "adopted"


def file_versions(order_feed: DataFrame) -> DataFrame:
    """One row per file name: earliest landing time, version count, rows."""
    per_version = (order_feed.groupBy("source_file", "file_mtime")
                   .agg(F.count(F.lit(1)).alias("rows")))
    return (per_version.groupBy("source_file")
            .agg(F.min("file_mtime").alias("first_mtime"),
                 F.count(F.lit(1)).alias("versions"),
                 F.min_by("rows", "file_mtime").alias("data_rows")))


def _first_landed(order_feed: DataFrame) -> DataFrame:
    return order_feed.groupBy("source_file").agg(F.min("file_mtime").alias("file_mtime"))


def earliest_versions(order_feed: DataFrame) -> DataFrame:
    """Rows of each file name's earliest version only.

    The table of files is written first, so that its real size is known when the
    join is planned: it is broadcast and the order rows are not shuffled by file.
    """
    first = materialize(_first_landed(order_feed), "order-files")
    return order_feed.join(first, ["source_file", "file_mtime"], "left_semi")


def staged_orders(order_feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Staged order rows (text after the NA rule) with a ``_seq`` order key.

    ``ledger`` may name the ``run`` that loaded each file. Runs of one day then
    follow each other by time; files adopted from an older ledger form one run
    that comes before them.

    ``_seq`` is a struct (new_in_run, load_day, load_time, source_file, line_no);
    comparing it gives the staged order, so keep-first rules can take
    ``min(_seq)`` without numbering the rows. As in ``earliest_versions``, the
    table of files is written first.
    """
    time = F.lit(None).cast("timestamp")
    if "run" in ledger.columns:
        time = F.when(F.col("run") != ADOPTED, F.col("loaded_at"))
    loaded = (ledger.select(F.col("filename").alias("source_file"),
                            F.struct(utc_day(F.col("loaded_at")).alias("day"),
                                     time.alias("time")).alias("__load"))
              .groupBy("source_file").agg(F.min("__load").alias("__load"))
              .select("source_file", F.col("__load.day").alias("__load_day"),
                      F.col("__load.time").alias("__load_time")))
    files = materialize(_first_landed(order_feed).join(loaded, "source_file", "left"), "order-files")
    rows = (order_text(order_feed).join(files, ["source_file", "file_mtime"])
            .select(*ORDER_FEED.names, "__load_day", "__load_time"))
    seq = F.struct(F.col("__load_day").isNull().alias("new_in_run"),
                   F.col("__load_day").alias("load_day"),
                   F.col("__load_time").alias("load_time"),
                   F.col("source_file").alias("source_file"),
                   F.col("line_no").alias("line_no"))
    return rows.withColumn(SEQ, seq).drop("__load_day", "__load_time")


def scan_with_lineage(order_feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Staged rows numbered 1, 2, 3, ... in staged order as ``staged_pos``."""
    staged = staged_orders(order_feed, ledger)
    order = [F.col(f"{SEQ}.new_in_run"), F.col(f"{SEQ}.load_day"), F.col(f"{SEQ}.load_time"),
             F.col(f"{SEQ}.source_file"), F.col(f"{SEQ}.line_no")]
    cols = [f.name for f in ORDER_FEED.fields] + ["staged_pos"]
    return number_rows(staged, order, "staged_pos").select(*cols)


def pending_files(order_feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """File names in the landing folder that the ledger has not seen."""
    known = ledger.select(F.col("filename").alias("source_file"))
    return file_versions(order_feed).join(known, "source_file", "left_anti")
