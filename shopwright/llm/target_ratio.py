"""Quality rules: fixed text rules, then likeness to trusted text.

Every text is reduced to hashed one- and two-word grams. Two multinomials
over the hash buckets are counted, one from trusted documents and one from
the whole corpus; a document scores the mean log ratio of the two over its
grams. A fixed threshold on that mean decides, so the same document and
corpus always get the same verdict.

Edge cases: a null or empty text has no words and fails the word minimum;
without any trusted document every ratio is zero and only the fixed rules
decide. Rows are never merged: repeated rows get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwright.llm.texts import (covered, hashed_words, mixed, per_text, pieces, raw_texts,
                                  windows)

#: Hash buckets of the two multinomials; bounds the model to 512 KB.
BUCKETS = 1 << 16
#: Pseudo-count per bucket, so that no ratio is infinite.
SMOOTHING = 1.0
#: Documents whose mean log ratio is below this are rejected.
THRESHOLD = -0.4
#: Fewer words than this fail.
MIN_WORDS = 10
#: More than this share of words in repeated five-word windows fails.
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">")

VERDICT = [("n_words", "long"), ("word_chars", "long"), ("n_symbols", "long"),
           ("n_dup_lines", "long"), ("n_repeat_words", "long"), ("base_failed", "boolean"),
           ("target_ratio", "double"), ("kept", "boolean")]


def _grams(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all one- and two-word grams, and the word each starts at."""
    first, pairs = windows(hashes, bounds, 2)
    keys = mixed(np.concatenate([hashes, pairs]))
    return ((keys >> np.uint64(48)).astype(np.int64),
            np.concatenate([np.arange(len(hashes)), first]))


def fit(documents: DataFrame, trusted: str) -> np.ndarray:
    """Log ratio of trusted to corpus gram frequency per hash bucket.

    Counts cover every document. ``trusted`` names a boolean column. Each
    task sums its own documents first, so at most ``BUCKETS`` rows leave it.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for piece in pieces(batches):
            hashes, bounds = hashed_words(raw_texts(piece["text"]))
            buckets, at = _grams(hashes, bounds)
            marks = np.array([m is True for m in piece["trusted"].to_pylist()], bool)
            of_word = np.repeat(marks, np.diff(bounds))
            totals[0] += np.bincount(buckets, minlength=BUCKETS)
            totals[1] += np.bincount(buckets[of_word[at]], minlength=BUCKETS)
        seen = np.flatnonzero(totals[0])
        yield pa.record_batch([pa.array(seen), pa.array(totals[0][seen]), pa.array(totals[1][seen])],
                              names=["bucket", "corpus", "target"])

    rows = (documents.select("text", F.col(trusted).alias("trusted"))
            .mapInArrow(count, "bucket long, corpus long, target long")
            .groupBy("bucket").agg(F.sum("corpus"), F.sum("target")).collect())
    counts = np.zeros((2, BUCKETS))
    for bucket, corpus, target in rows:
        counts[:, bucket] = corpus, target
    if not counts[1].any():
        return np.zeros(BUCKETS, np.float32)
    logs = np.log(counts + SMOOTHING) - np.log(counts.sum(1, keepdims=True) + SMOOTHING * BUCKETS)
    return (logs[1] - logs[0]).astype(np.float32)


def judge(documents: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with the rule counts, the mean log ratio and ``kept``.

    Existing columns named like one of the added ones are replaced.
    """
    added = [name for name, _ in VERDICT]
    rest = documents.drop(*added)
    schema = T.StructType([*rest.schema.fields,
                           *T._parse_datatype_string(", ".join(f"{n} {t}" for n, t in VERDICT)).fields])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            columns = _verdicts(raw_texts(piece["text"]), ratios, threshold)
            yield pa.RecordBatch.from_arrays([*piece.columns, *map(pa.array, columns)],
                                             names=[*piece.schema.names, *added])

    return rest.mapInArrow(score, schema)


def _verdicts(texts: list[bytes], ratios: np.ndarray, threshold: float) -> list[np.ndarray]:
    hashes, bounds = hashed_words(texts)
    n_words = np.diff(bounds)
    # Code points are the bytes that do not continue a UTF-8 sequence.
    blank = b" \t\n\r\x0b\x0c"
    follow = bytes(range(0x80, 0xC0))
    chars = np.array([len(t.translate(None, blank + follow)) for t in texts], np.int64)
    symbols = np.array([sum(map(t.count, SYMBOLS))
                        for t in texts], np.int64)
    lines = [[x for x in t.split(b"\n") if x and not x.isspace()] for t in texts]
    copies = np.array([len(x) - len(set(x)) for x in lines], np.int64)

    first, keys = windows(hashes, bounds, REPEAT_WINDOW)
    of_text = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)
    keys = keys + mixed(of_text[first] + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    repeated = per_text(covered(first[twice], REPEAT_WINDOW, len(hashes)), bounds).astype(np.int64)

    buckets, at = _grams(hashes, bounds)
    by_word = np.bincount(at, weights=ratios[buckets], minlength=len(hashes))
    grams = np.maximum(1, n_words + np.maximum(0, n_words - 1))
    ratio = per_text(by_word, bounds) / grams

    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    return [n_words, chars, symbols, copies, repeated, failed, ratio, ~failed & (ratio >= threshold)]
