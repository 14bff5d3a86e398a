"""Made-up documents for the tests, odd ones included."""

from pyspark.sql import DataFrame, SparkSession

SENTENCE = "the quick brown fox jumps over the lazy dog while seven small birds sing in a tall green tree near home"

#: Invented texts: null, empty, blank, tied, repeated, very short, very long and in other scripts.
TEXTS = [None, "", " \n\t ", "A.", SENTENCE, SENTENCE, SENTENCE.upper(), f"{SENTENCE}\n{SENTENCE}",
         "été où naïve — 日本語 \U0001f600 ß", "word " * 30_000, "x" * 50_000, "a\x1cb c  d <|endoftext|> e"]


def documents(spark: SparkSession, texts: list[str | None] = TEXTS) -> DataFrame:
    """Texts with ids from 0, and columns whose names clash with those that operators add."""
    rows = [(i, t, None, i) for i, t in enumerate(texts)] + [(None, "no id", "x", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words int")
