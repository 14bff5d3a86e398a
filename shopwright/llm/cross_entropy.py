"""Scoring documents by cross-entropy difference of two language models.

Two word-bigram models, one of trusted target text and one of the whole corpus,
have the same order, the same smoothing and the same vocabulary. A document's
score is the mean, over its words, of the target model's loss minus the corpus
model's, in nats: the lower, the more the text is like the target.

Bigram probabilities are interpolated with word probabilities (Dirichlet smoothing),
and those with an even spread over the vocabulary, whose size is estimated to about one
percent. Words keep their 64-bit hashes, and all counts grow with the corpus, so they
stay in Spark. Texts are cut into blocks of a few megabytes, which are written once. A
block asks for the counts of its different words and bigrams: it sends its own counts,
packed, to groups dealt by hash, which add them up over all blocks and send the sums
back. However frequent a bigram is, a group gets it once per block. Counts leave out the
document that is being scored, so that target documents do not look good for having
been learned.

Edge cases: a text without words has no score (null); rows without a ``doc_id``
count for the models but have no score; every row is scored by its own text, also
where rows repeat an id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.llm.texts import BASE, groups, hashed_words, mixed, per_text, pieces, raw_texts
from shopwright.operators.materialize import materialize

#: Weight, in observations, of the word model in each bigram probability.
PRIOR = 20.0
BLOCK_BYTES = 8 << 20
#: Stands before the first word of every text; no word is a space.
START = np.uint64(xxhash.xxh3_64_intdigest(b" "))
#: Bytes of its hash that a gram is known by within a group. A group has about a million
#: grams, at any corpus size, so that one in a million shares these bytes with another.
KEY_BYTES = 5
#: Bytes of a count within a block, and of one over all blocks.
BLOCK_COUNT_BYTES, COUNT_BYTES = 4, 6


def _packed(numbers: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of all numbers, compressed: those of equal weight stand together."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return len(numbers).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes, width: int) -> np.ndarray:
    size = int.from_bytes(data[:4], "little")
    wide = np.zeros((size, 8), np.uint8)
    planes = pa.decompress(data[4:], size * width, "zstd", asbytes=True)
    wide[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, size).T
    return wide.view("<u8").ravel()


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: their different words, and which of these stands at each place."""
    task = TaskContext.get().partitionId()
    for number, piece in enumerate(pieces(batches, max_bytes=BLOCK_BYTES)):
        # Words as Python objects take far more memory than their hashes: few texts at a time.
        parts = [hashed_words(raw_texts(part["text"])) for part in pieces([piece], max_bytes=BLOCK_BYTES >> 3)]
        hashes = np.concatenate([part[0] for part in parts])
        lengths = np.concatenate([np.diff(part[1]) for part in parts])
        words, places, times = np.unique(hashes, return_inverse=True, return_counts=True)
        # Frequent words get small numbers, which compress well.
        order = np.argsort(-times, kind="stable")
        places = np.argsort(order)[places]
        marks = piece["target"].to_numpy(zero_copy_only=False)
        yield pa.record_batch({
            "block": pa.array([(task << 32) + number], pa.int64()),
            "ids": pa.array([piece["doc_id"].to_pylist()], pa.list_(pa.int64())),
            "marks": pa.array([marks.tobytes()]), "lengths": pa.array([lengths.tobytes()]),
            "words": pa.array([words[order].view(np.int64)], pa.list_(pa.int64())),
            "places": pa.array([_packed(places, 4)]),
            "n": pa.array([int(lengths.sum())]), "n_target": pa.array([int(lengths[marks].sum())])})


class _Grams:
    """The words and bigrams of one block, numbered: words, the start, then bigrams."""

    def __init__(self, block: dict, buckets: int) -> None:
        words = np.append(np.array(block["words"], np.int64).view(np.uint64), START)
        start = len(words) - 1
        self.marks = np.frombuffer(block["marks"], bool)
        self.lengths = np.frombuffer(block["lengths"], np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(self.lengths)])
        self.first = self.bounds[:-1][self.lengths > 0]
        self.word = _unpacked(block["places"], 4).astype(np.int32)
        self.before = np.roll(self.word, 1)
        self.before[self.first] = start
        pairs, pair = np.unique(self.before.astype(np.int64) * len(words) + self.word, return_inverse=True)
        self.pair = (pair + len(words)).astype(np.int32)
        left, right = np.divmod(pairs, len(words))
        self.hashes = np.concatenate([words, mixed(words[left] * np.uint64(BASE) + words[right])])
        self.bucket = (mixed(self.hashes) % np.uint64(buckets)).astype(np.int64)
        self.keys = self.hashes & np.uint64((1 << 8 * KEY_BYTES) - 1)
        #: Grams as they are dealt: one bucket after another, each by ascending key.
        self.dealt = np.lexsort((self.keys, self.bucket))

    def counts(self, target: bool) -> np.ndarray:
        """How often each gram occurs in the block's texts, or in its target texts."""
        words, texts = slice(None), slice(None)
        if target:
            words, texts = np.repeat(self.marks, self.lengths), self.marks[self.lengths > 0]
        return np.bincount(np.concatenate([self.word[words], self.before[self.first][texts], self.pair[words]]),
                           minlength=len(self.hashes))

    def own(self, grams: np.ndarray) -> np.ndarray:
        """At each place, how often its gram occurs in the same text."""
        text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        _, where, times = np.unique(text * len(self.hashes) + grams, return_inverse=True, return_counts=True)
        return times.astype(np.int32)[where]


def _sums(group: pa.Table) -> pa.Table:
    """Add up the counts of one group's grams over all blocks; answer every block in its own order."""
    keys = [np.cumsum(_unpacked(k, KEY_BYTES)) for k in group["keys"].to_pylist()]
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    _, where = np.unique(np.concatenate(keys), return_inverse=True)
    answers = []
    for name in ("corpus", "target"):
        counts = np.concatenate([_unpacked(c, BLOCK_COUNT_BYTES) for c in group[name].to_pylist()])
        total = np.bincount(where, weights=counts)[where]
        answers.append(pa.array([_packed(part, COUNT_BYTES) for part in np.split(total, cuts)], pa.binary()))
    return pa.table([group["block"], group["bucket"], *answers], names=["block", "bucket", "corpus", "target"])


def score(documents: DataFrame, target: str) -> DataFrame:
    """(doc_id, n_words, score) of every document; ``target`` names a boolean column."""
    blocks = materialize(
        documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col(target), F.lit(False)).alias("target"))
        .mapInArrow(_blocks, "block long, ids array<long>, marks binary, lengths binary, words array<long>, "
                             "places binary, n long, n_target long"), "word-blocks")
    size = blocks.agg(F.sum("n"), F.sum("n_target")).first()
    n_words = {"corpus": size[0] or 0, "target": size[1] or 0}
    vocabulary = blocks.select(F.explode("words").alias("word")).agg(F.approx_count_distinct("word", 0.01)).first()[0]
    buckets = groups(documents.sparkSession, n_words["corpus"])

    def asked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                grams = _Grams(block, buckets)
                cuts = np.flatnonzero(np.diff(grams.bucket[grams.dealt])) + 1
                # Ascending keys travel as their differences, which are short.
                keys = [np.diff(part, prepend=np.uint64(0)) for part in np.split(grams.keys[grams.dealt], cuts)]
                counts = [np.split(grams.counts(target)[grams.dealt], cuts) for target in (False, True)]
                parts = [[_packed(part, KEY_BYTES) for part in keys],
                         *([_packed(part, BLOCK_COUNT_BYTES) for part in c] for c in counts)]
                used = grams.bucket[grams.dealt][np.concatenate([[0], cuts])]
                yield pa.record_batch([pa.array(used), pa.array([block["block"]] * len(used), pa.int64()),
                                       *(pa.array(p, pa.binary()) for p in parts)],
                                      names=["bucket", "block", "keys", "corpus", "target"])

    def scored(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        grams = _Grams(row, buckets)
        answers = answers.sort_by("bucket")
        own_word, own_pair = grams.own(grams.word), grams.own(grams.pair)
        own_before = np.roll(own_word, 1)
        own_before[grams.first] = 1
        total = np.zeros(len(grams.lengths))
        for model, sign in (("target", 1), ("corpus", -1)):
            counts = np.empty(len(grams.hashes))
            counts[grams.dealt] = np.concatenate([_unpacked(part, COUNT_BYTES) for part in answers[model].to_pylist()])
            learned = np.repeat(grams.marks | (model == "corpus"), grams.lengths)
            others = n_words[model] - learned * np.repeat(grams.lengths, grams.lengths)
            share = (counts[grams.word] - learned * own_word + 1) / (others + vocabulary)
            loss = np.log(counts[grams.before] - learned * own_before + PRIOR)
            loss -= np.log(counts[grams.pair] - learned * own_pair + PRIOR * share)
            total += sign * per_text(loss, grams.bounds)
        known = np.array([i is not None for i in row["ids"]], bool)
        empty = (grams.lengths == 0) | ~known
        return pa.table({"doc_id": pa.array(row["ids"], pa.int64()), "n_words": grams.lengths,
                         "score": pa.array(total / np.maximum(grams.lengths, 1), mask=empty)})

    answers = (blocks.select("block", "marks", "lengths", "words", "places")
               .mapInArrow(asked, "bucket long, block long, keys binary, corpus binary, target binary")
               .groupBy("bucket").applyInArrow(_sums, "block long, bucket long, corpus binary, target binary"))
    return (blocks.select("block", "ids", "marks", "lengths", "words", "places").groupBy("block")
            .cogroup(answers.groupBy("block")).applyInArrow(scored, "doc_id long, n_words long, score double"))
