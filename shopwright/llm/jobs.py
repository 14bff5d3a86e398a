"""Ready-made jobs over a folder of document tables.

Each takes ``(spark, tables_dir)`` and returns one row per document (or per
piece, or per query and neighbour) for the whole table. Where an operator
returns texts, spans or ids, the job returns digests of them, which are small
and can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.llm import (bpe, chat, cross_entropy, language_id, line_quality, packing, periodic, pii, repeats,
                            simhash, spelling, target_ratio, vector_search)
from shopwright.llm.labelled import held_out, sample
from shopwright.operators.materialize import materialize

#: Labelled documents that the quality rules learn trusted text from, at most.
TRUSTED_ROWS = 20_000
#: Labelled documents that the line model is fitted on, at most.
TRAINING_ROWS = 4_000
#: Documents with at least this score count as good.
GOOD_SCORE = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _trusted(labels: DataFrame) -> DataFrame:
    return labels.where("quality = 1 AND coalesce(toxic, 0) = 0")


def mark_trusted(documents: DataFrame, labels: DataFrame, rows: int = TRUSTED_ROWS) -> DataFrame:
    """``documents`` with a boolean column ``__trusted``: labelled good and not toxic.

    At most ``rows`` labelled documents are marked, so their ids can be broadcast.
    """
    good = (sample(_trusted(labels), rows)
            .select(F.col("doc_id").alias("__id")).distinct().withColumn("__trusted", F.lit(True)))
    return documents.join(F.broadcast(good), F.col("doc_id") == F.col("__id"), "left").drop("__id")


def mark_all_trusted(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Like ``mark_trusted``, for any number of labelled documents.

    One row holds the marks of 64 neighbouring ids as bits. The rows are written
    first, so that Spark knows their size and moves the texts only if they are many.
    """
    marks = materialize(_trusted(labels).where("doc_id IS NOT NULL").groupBy(F.expr("doc_id >> 6").alias("__ids"))
                        .agg(F.expr("bit_or(1L << int(doc_id & 63))").alias("__bits")), "trusted")
    return (documents.join(marks, F.expr("doc_id >> 6") == F.col("__ids"), "left")
            .withColumn("__trusted", F.expr("coalesce((__bits >> int(doc_id & 63)) & 1 = 1, false)"))
            .drop("__ids", "__bits"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and the verdict of the quality rules for every document."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    ratios = target_ratio.fit(mark_trusted(documents, table(spark, tables_dir, "labels")), "__trusted")
    return target_ratio.judge(documents, ratios).drop("text")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near-equal documents for every document."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words in each document, words removed as repeats, and a hash of the words kept."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "), F.lit(" "))
    return (repeats.remove_repeats(documents)
            .select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256")))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, and where it stands."""
    found = pii.find_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text"))
    certain = F.filter("pii_spans", lambda s: s["kind"].isin(*pii.CERTAIN))

    def count(kind: str) -> Column:
        return F.size(F.filter("pii_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, pii.CERTAIN),
                        F.sha2(listed(certain).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("pii_spans")).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "loss_tokens")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a fifth of the labelled ones is kept from learning."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(documents.where(~held_out()))
    found = language_id.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def line_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line model's quality score of every document; a fifth of the labels is kept from learning."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    known = table(spark, tables_dir, "labels").where(~held_out() & F.col("quality").isin(0, 1))
    model = line_quality.fit(documents, sample(known, TRAINING_ROWS))
    return line_quality.score(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    return vector_search.search(table(spark, tables_dir, "embeddings"), "vec_id", "embedding",
                                F.col("vec_id") % 20 == 0)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = bpe.encode(documents, tokenizer_file("byte_bpe_50k.json"), decode=True)
    commas = F.length("ids") - F.length(F.replace("ids", F.lit(",")))
    return coded.select("doc_id", F.when(F.col("ids") == "", 0).otherwise(commas + 1).cast("long").alias("n_tokens"),
                        F.sha2(F.col("ids").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def cross_entropy_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more every document is like trusted text than like the corpus."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return cross_entropy.score(mark_all_trusted(documents, table(spark, tables_dir, "labels")), "__trusted")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Conversations (``conv_id``, ``turn``, ``role``, ``text``) formatted for training, as digests.

    Everything is read back from the training text and its loss mask.
    """
    formatted = chat.format_conversations(turns.withColumn("parts", chat.text_part(F.col("text"))))
    read = (formatted.withColumn("written", chat.joined(F.col("segments")))
            .withColumn("learned", chat.learned_text(F.col("segments")))
            .withColumn("turns", chat.read_turns(F.col("written"))))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                       F.length("written").cast("long").alias("formatted_chars"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Runs of every document, the one with most periods, and a hash of the text without repetitions."""
    found = periodic.find_runs(documents.select("doc_id", "text"))
    best = F.aggregate("runs", F.element_at(F.col("runs"), 1), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("best", F.when(F.size("runs") > 0, best))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Frequent words of all documents with their more frequent spellings."""
    return spelling.variants(documents)
