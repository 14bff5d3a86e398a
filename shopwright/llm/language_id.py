"""Language identification with error-correcting output codes.

Every language gets a codeword. For each bit, a binary classifier over hashed
byte trigrams tells the languages with a one from those with a zero. A text's
classifier margins are compared with every codeword: each bit adds a loss,
weighted by how well its classifier separates the languages, and the language
with the least loss wins. Wrong bits are outvoted by the others. When the two
best languages lose nearly alike, the text is flagged as ambiguous.

The classifiers are log-odds of trigram frequencies. Their counts come from all
labelled texts in one pass and take 4,096 numbers per language.

Edge cases: null texts and texts without a letter are ``und`` with score 0, as is
every text when no language was learned; with a single learned language, every
other text is in that language with score 1. Languages that lose alike are taken in
alphabetical order. Every row is judged on its own, so repeated rows get equal results;
in learning, each counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwright.llm.texts import pieces, raw_texts

BUCKETS = 4096
#: Texts whose trigrams are counted together; each takes a row of ``BUCKETS`` numbers.
ROWS = 256
UNKNOWN = "und"
#: Largest number of languages for which all different bits are used.
EXHAUSTIVE = 5
#: Scores of the two best languages closer than this are ambiguous.
AMBIGUOUS = 0.2
#: How sharply losses turn into scores.
SHARPNESS = 3.0


@dataclass
class Model:
    """``codes`` is languages by bits (1 or -1), ``weights`` is buckets by bits."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def trigrams(texts: pa.Array) -> np.ndarray:
    """How often each text has a trigram of each hash bucket: texts by buckets."""
    data = raw_texts(pc.utf8_lower(texts))
    sizes = np.array([len(t) for t in data], np.int64)
    text = np.frombuffer(b"".join(data) + b"\0\0", np.uint8).astype(np.uint32)
    ends = np.repeat(np.cumsum(sizes), sizes)
    keys = (text[:-2] << 16 | text[1:-1] << 8 | text[2:]) * np.uint32(2654435761) >> np.uint32(20)
    inside = np.arange(len(ends)) + 3 <= ends
    rows = np.repeat(np.arange(len(data)) * BUCKETS, sizes)
    return np.bincount((rows + keys)[inside], minlength=len(data) * BUCKETS).reshape(-1, BUCKETS)


def codewords(languages: int) -> np.ndarray:
    """A row of 1 and -1 for each language, with rows far apart."""
    if languages <= EXHAUSTIVE:
        columns = np.arange(1, max(2, 1 << (languages - 1)))
        bits = columns[None, :] >> np.arange(languages)[:, None] & 1
        return np.where(bits, 1, -1)
    random, best = np.random.default_rng(7), None
    for _ in range(50):
        codes = random.choice([-1, 1], (languages, int(np.ceil(10 * np.log2(languages)))))
        codes = codes[:, np.abs(codes.sum(0)) < languages]
        closest = (codes @ codes.T - 10_000 * np.eye(languages)).max() / codes.shape[1]
        if best is None or closest < best[0]:
            best = closest, codes
    return best[1]


def fit(documents: DataFrame, label: str = "lang") -> Model:
    """Learn from every row of ``documents`` whose ``label`` is not null."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for piece in pieces(batches, max_bytes=1 << 20, max_rows=ROWS):
            names = np.array(piece["label"].to_pylist(), object)
            grams = trigrams(piece["text"])
            for name in set(names):
                totals[name] = totals.get(name, 0) + grams[names == name].sum(0)
        for name, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])],
                                  names=["label", "bucket", "n"])

    rows = (documents.select("text", F.col(label).alias("label")).where("label IS NOT NULL")
            .mapInArrow(count, "label string, bucket long, n long")
            .groupBy("label", "bucket").agg(F.sum("n").alias("n")).collect())
    languages = sorted({r.label for r in rows})
    if not languages:
        return Model([], np.empty((0, 0)), np.empty((BUCKETS, 0)), np.empty(0))
    counts = np.ones((len(languages), BUCKETS))
    at = {name: i for i, name in enumerate(languages)}
    for name, bucket, n in rows:
        counts[at[name], bucket] += n
    share = counts / counts.sum(1, keepdims=True)  # every language weighs the same
    codes = codewords(len(languages))
    ones, zeros = codes > 0, codes < 0
    weights = np.log(share.T @ ones / np.maximum(1, ones.sum(0)) + 1e-12) \
        - np.log(share.T @ zeros / np.maximum(1, zeros.sum(0)) + 1e-12)
    # The usual margin of each bit scales its classifier; its worst language sets its weight.
    margins = codes * (share @ weights)
    weights = weights / np.maximum(margins.mean(0), 1e-9)
    trust = np.clip(margins.min(0) / np.maximum(margins.mean(0), 1e-9), 0.05, 1)
    return Model(languages, codes, weights, trust / trust.sum())


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` from 0 to 1 and ``ambiguous``.

    Only ``text`` is looked at. Existing columns of these names are replaced.
    """
    rest = documents.drop("lang_pred", "score", "ambiguous")
    schema = T.StructType([*rest.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())])

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for piece in pieces(batches, max_bytes=1 << 20, max_rows=ROWS):
            known = np.array([any(map(str.isalpha, t or "")) for t in piece["text"].to_pylist()], bool)
            if len(model.languages) > 1:
                best, score, second = decode(trigrams(piece["text"]), model)
            else:
                known &= bool(model.languages)
                best, score, second = np.zeros(len(known), int), np.ones(len(known)), np.zeros(len(known))
            columns = [pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
                       pa.array(np.where(known, score, 0.0)), pa.array(~known | (score - second < AMBIGUOUS))]
            yield pa.RecordBatch.from_arrays([*piece.columns, *columns], names=schema.names)

    return rest.mapInArrow(predict, schema)


def decode(grams: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest language of each text, its score, and the score of the next best."""
    margins = grams @ model.weights / np.maximum(1, grams.sum(1))[:, None]
    losses = np.exp(-np.clip(margins[:, None, :] * model.codes, -4, 4)) @ model.trust
    scores = np.exp(-SHARPNESS * (losses - losses.min(1, keepdims=True)))
    scores /= scores.sum(1, keepdims=True)
    order = np.argsort(-scores, axis=1, kind="stable")
    rows = np.arange(len(scores))
    return order[:, 0], scores[rows, order[:, 0]], scores[rows, order[:, 1]]
