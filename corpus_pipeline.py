"""From raw documents to training sequences, in five stages.

``STAGES`` lists the stages as (name, function). Each function takes the Spark
session, the documents that the stage before it kept, and the folder of tables,
and returns a DataFrame; all but the last return documents with the same columns
as they got. ``run`` applies them in order and writes each result as Parquet to
the checkpoint folder before the next stage reads it, so that a lost executor
never costs more than the stage at hand.

1. Quality rules drop documents that fail fixed rules or are unlike trusted text.
2. Of each group of near-equal documents, the one with the smallest id stays.
3. Passages of 20 words or more that occurred before are cut out.
4. Personal data is replaced by its kind, like ``<EMAIL>``.
5. Documents are tokenized and packed into sequences of at most 4,096 tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.llm import jobs, packing, pii, repeats, simhash, target_ratio
from shopwright.operators.materialize import materialize


def _on_texts(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``operator`` to ids and texts; all columns of ``docs`` come back.

    The other columns travel in one struct, so that none can clash with a column
    that the operator adds. ``n_chars``, if there is one, follows the new text.
    """
    own = ("doc_id", "text")
    rest = F.struct(F.lit(0).alias("__"), *[F.col(f"`{c}`") for c in docs.columns if c not in own])
    done = operator(docs.select(*own, rest.alias("__row")))
    size = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return done.select(*[F.col(c) if c in own else (size if c == "n_chars" else F.col("__row")[c]).alias(c)
                         for c in docs.columns])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    marked = jobs.mark_trusted(docs.select("doc_id", "text"), jobs.table(spark, sf_dir, "labels"))
    ratios = target_ratio.fit(marked, "__trusted")
    return _on_texts(docs, lambda d: target_ratio.judge(d, ratios).where("kept"))


def _with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__key``, different for every row and the same whenever it is read.

    An id that no other row has is its row's key. Rows that share an id or have none are
    written to a table of their own first, with random keys above all usual ids.
    """
    shared = materialize(docs.groupBy(F.col("doc_id").alias("__id")).count()
                         .where("count > 1 OR __id IS NULL").select("__id"), "shared-ids")
    if shared.isEmpty():
        return docs.withColumn("__key", F.col("doc_id").cast("long"))
    same = F.col("doc_id").eqNullSafe(F.col("__id"))
    random = F.xxhash64(F.lit("row"), F.monotonically_increasing_id())
    others = docs.join(shared, same, "left_semi") \
        .withColumn("__key", F.shiftrightunsigned(random, 2) + F.lit(1 << 62))
    return (docs.join(shared, same, "left_anti").withColumn("__key", F.col("doc_id").cast("long"))
            .union(materialize(others, "shared-id-rows")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Every row counts for itself: of near duplicates that share an id or have none, one
    stays, and different texts that share an id are judged apart. A row without an id
    stays only if no row of its group has one.
    """
    rows = _with_keys(docs)
    groups = (simhash.near_duplicates(rows.select(F.col("__key").alias("doc_id"), "text"))
              .select(F.col("doc_id").alias("__key"), "component_id"))
    first = (rows.select("__key", "doc_id").join(groups, "__key").groupBy("component_id")
             .agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "__key")).alias("first"))
             .select("first.__key"))
    # Written first, so that Spark knows their size and moves the texts only if they are many.
    copies = materialize(rows.select("__key").join(first, "__key", "left_anti"), "copies")
    return rows.join(copies, "__key", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occurred in a document with a smaller id, or earlier in the same one.

    Rows that share an id or have none are compared like any others, after them.
    """
    return _on_texts(docs, lambda d: repeats.remove_repeats(_with_keys(d), "__key"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return _on_texts(docs, lambda d: pii.find_personal_data(d, replace=True))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into training sequences, one row per piece."""
    return packing.pack(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("personal data", personal_data),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
