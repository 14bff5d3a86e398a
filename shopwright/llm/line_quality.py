"""Document quality from a conditional random field over lines.

Each line has features of its own, like the share of symbols, capitals and
repeated words, and those of the lines before and after it. A linear chain with
two states, good and bad, is fitted to labelled documents, whose lines all take
the document's label. Forward-backward then gives the chance that each line is
good, and a document's score is their mean, weighted by line length.

Lines are what newline characters separate, so an empty or null text is one empty
line and gets a score like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwright.llm.texts import pieces, raw_texts

#: Labelled documents with more lines than this are not learned from.
MAX_TRAINING_LINES = 2_000
#: Cells of the padded table of lines that are worked on at once.
BLOCK_CELLS = 500_000
FEATURES = 10

_SYMBOLS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) not in ".,;:'-")
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = b"0123456789"


@dataclass
class Model:
    """``weights`` has a row per feature of a line and its neighbours, then the bias."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    moves: np.ndarray


def line_features(text: bytes) -> tuple[np.ndarray, list[int]]:
    """Features (lines by ``FEATURES``) and lengths of a text's lines."""
    rows, sizes, seen = [], [], set()
    for line in text.split(b"\n"):
        words, size = line.split(), max(1, len(line))
        n = max(1, len(words))
        rows.append((len(line) > 0, np.log1p(len(words)), len(line) / n / 10,
                     (len(line) - len(line.translate(None, _SYMBOLS))) / size,
                     (len(line) - len(line.translate(None, _CAPITALS))) / size,
                     (len(line) - len(line.translate(None, _DIGITS))) / size,
                     len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
                     bool(words) and line in seen, line.rstrip()[-1:] in (b".", b"!", b"?")))
        seen.add(line)
        sizes.append(len(line) + 1)
    return np.array(rows, np.float32), sizes


def _with_neighbours(lines: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each line's features, those before and after it within its text, and a one."""
    before, after = np.roll(lines, 1, axis=0), np.roll(lines, -1, axis=0)
    before[bounds[:-1]] = 0
    after[bounds[1:] - 1] = 0
    return np.hstack([lines, before, after, np.ones((len(lines), 1), lines.dtype)])


def chain(evidence: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of "good" per line, and expected counts of moves between states.

    ``evidence`` is the log-odds of each line, ``moves`` the two-by-two log
    weights from one line's state to the next; states are bad and good. Chains
    of like length are worked on together.
    """
    sizes = np.diff(bounds)
    result, counts = np.empty(len(evidence)), np.zeros((2, 2))
    order, done, step = np.argsort(sizes, kind="stable"), 0, np.exp(moves)
    while done < len(order):
        upto = done + 1
        while upto < len(order) and (upto + 1 - done) * sizes[order[upto]] <= BLOCK_CELLS:
            upto += 1
        some = order[done:upto]
        done, length = upto, int(sizes[some].max())
        place = np.arange(length)
        inside = place < sizes[some][:, None]
        at = np.where(inside, bounds[some][:, None] + place, 0)
        half = np.clip(evidence[at] / 2, -30, 30)
        local = np.exp(np.stack([-half, half], -1))
        forward, backward = np.empty_like(local), np.ones_like(local)
        now = local[:, 0] / local[:, 0].sum(1, keepdims=True)
        forward[:, 0] = now
        for t in range(1, length):
            now = now @ step * local[:, t]
            now /= now.sum(1, keepdims=True)
            forward[:, t] = now
        now = np.ones((len(some), 2))
        for t in range(length - 2, -1, -1):
            now = (local[:, t + 1] * now) @ step.T
            now /= now.sum(1, keepdims=True)
            now = np.where(inside[:, t + 1, None], now, 1.0)
            backward[:, t] = now
        both = forward * backward
        result[at[inside]] = (both[..., 1] / both.sum(-1))[inside]
        pairs = forward[:, :-1, :, None] * step * (local * backward)[:, 1:, None, :]
        pairs /= pairs.sum((2, 3), keepdims=True)
        counts += pairs[inside[:, 1:]].sum(0)
    return result, counts


def fit(documents: DataFrame, labels: DataFrame, rounds: int = 60, rate: float = 0.2,
        penalty: float = 1e-4) -> Model:
    """Learn from ``labels`` (doc_id, quality 0 or 1), a sample that fits the Spark driver."""
    def lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = [line_features(t)[0] for t in raw_texts(piece["text"])]
            yield pa.record_batch([piece["quality"], pa.array([f.tobytes() for f in found], pa.binary())],
                                  names=["quality", "lines"])

    sample = F.broadcast(labels.select(F.col("doc_id").alias("__id"), F.col("quality").cast("long")))
    rows = (documents.join(sample, F.col("doc_id") == F.col("__id")).where("quality IN (0, 1)")
            .select("quality", "text").mapInArrow(lines, "quality long, lines binary")
            .where(F.length("lines") <= 4 * FEATURES * MAX_TRAINING_LINES)
            .orderBy(F.xxhash64("lines"), "quality").collect())
    size = 3 * FEATURES + 1
    weights, moves = np.zeros(size), np.zeros((2, 2))
    if not rows:
        return Model(np.zeros(size), np.ones(size), weights, moves)
    texts = [np.frombuffer(r.lines, np.float32).reshape(-1, FEATURES) for r in rows]
    bounds = np.cumsum([0, *map(len, texts)])
    data = _with_neighbours(np.concatenate(texts), bounds).astype(np.float64)
    mean, spread = data.mean(0), np.maximum(data.std(0), 1e-3)
    mean[-1], spread[-1] = 0, 1
    data = (data - mean) / spread
    good = np.repeat([r.quality for r in rows], np.diff(bounds)).astype(np.float64)
    inner = np.diff(bounds) - 1
    quality = np.array([r.quality for r in rows])
    seen = np.diag([inner[quality == 0].sum(), inner[quality == 1].sum()]).astype(np.float64)
    state = [np.zeros(size + 4), np.zeros(size + 4)]
    for k in range(1, rounds + 1):
        chance, counts = chain(data @ weights, bounds, moves)
        slope = np.concatenate([data.T @ (good - chance), (seen - counts).ravel()]) / len(data)
        slope -= penalty * np.concatenate([weights, moves.ravel()])
        state = [0.9 * state[0] + 0.1 * slope, 0.99 * state[1] + 0.01 * slope ** 2]
        step = rate * state[0] / (1 - 0.9 ** k) / (np.sqrt(state[1] / (1 - 0.99 ** k)) + 1e-8)
        weights, moves = weights + step[:size], moves + step[size:].reshape(2, 2)
    return Model(mean, spread, weights, moves)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``score``: the chance, from 0 to 1, that the text is good.

    Only ``text`` is looked at. An existing column ``score`` is replaced.
    """
    rest = documents.drop("score")
    schema = T.StructType([*rest.schema.fields, T.StructField("score", T.DoubleType())])

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = [line_features(t) for t in raw_texts(piece["text"])]
            bounds = np.cumsum([0, *(len(sizes) for _, sizes in found)])
            data = (_with_neighbours(np.concatenate([f for f, _ in found]), bounds) - model.mean) / model.spread
            chance, _ = chain(data @ model.weights, bounds, model.moves)
            sizes = np.concatenate([sizes for _, sizes in found])
            mean = np.add.reduceat(chance * sizes, bounds[:-1]) / np.add.reduceat(sizes, bounds[:-1])
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(np.clip(mean, 0.0, 1.0))], names=schema.names)

    return rest.mapInArrow(scored, schema)
