"""Grouping words that are likely misspellings of a more frequent one.

Two words are near when one inserted, deleted or replaced letter turns one into the
other. A word's form is its most frequent near word, if that is frequent enough; its
root is where the forms lead in the end.

Letters are dealt into groups. One changed letter leaves a surplus of one in one group at
most and a deficit of one in another. So words are arranged in a trie by how many letters
of each group they have, group after group. A depth-first search takes a set of words down
the trie; each may spend a surplus and a deficit of one on the way, and drops out of the
branches that it can't afford. Words that reach a leaf together are compared letter by letter.

The upper levels of the trie are spread over Spark tasks: each branch is a group of rows,
and a word visits all branches that it can afford. The larger the vocabulary, the more
levels are spread. Frequent words cost no more than rare ones.

Edge cases: null texts have no words; equally frequent near words are taken in code-point
order; a word without a frequent near word has no form (null) and is its own root.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.llm.texts import pieces, raw_texts
from shopwright.operators.materialize import materialize

LEAST_LETTERS = 6
LEAST_COUNT = 5
#: How many times as frequent as a word its form must be.
TIMES = 5
GROUPS = 16
#: Different words that a task counts before it passes them on.
COUNTED = 500_000
#: Words that a branch dealt to a task has at most, roughly.
BRANCH_WORDS = 20_000
#: A branch with this many words or fewer is a leaf.
LEAF_WORDS = 16
#: Pairs of words compared at once, which bounds working memory.
PAIRS = 500_000
#: Letters that are compared at once; longer words are compared one by one.
WIDTH = 48


def word_counts(documents: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """(word, n): how often each run of Latin-1 letters occurs, A to Z in lower case."""
    letters = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def batch(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                               names=["word", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for piece in pieces(batches):
            for text in raw_texts(piece["text"]):
                counts.update(letters.findall(text.lower().decode()))  # bytes have only A to Z lowered
            if len(counts) > COUNTED:
                yield batch(counts)
                counts = Counter()
        yield batch(counts)

    return (documents.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def letter_groups(words: DataFrame) -> np.ndarray:
    """The group of each Latin-1 letter; the most frequent letters are in different ones."""
    letters = (words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
               .orderBy(F.desc("count"), "letter").collect())
    groups = np.zeros(256, np.int64)
    for i, row in enumerate(letters):
        groups[ord(row["letter"])] = i % GROUPS
    return groups


def group_counts(words: list[bytes], groups: np.ndarray) -> np.ndarray:
    """How many letters of each group every word has."""
    rows = np.repeat(np.arange(len(words)), [len(w) for w in words])
    of = groups[np.frombuffer(b"".join(words), np.uint8)]
    return np.bincount(rows * GROUPS + of, minlength=len(words) * GROUPS).reshape(-1, GROUPS).astype(np.int32)


def affordable(levels: int) -> np.ndarray:
    """All differences over ``levels`` groups with a surplus and a deficit of one at most."""
    one = np.eye(levels, dtype=np.int32)
    both = (one[:, None] - one[None]).reshape(-1, levels)
    return np.unique(np.concatenate([one, -one, both]), axis=0)


class Letters:
    """Words in rows of equal width, from the left and from the right."""

    def __init__(self, words: list[bytes]):
        self.words = words
        self.sizes = np.array([len(w) for w in words], np.int64)
        width = int(min(WIDTH, self.sizes.max(initial=1)))
        self.left = np.array([w[:width] for w in words], f"S{width}").view(np.uint8).reshape(-1, width)
        self.right = np.array([w[:-width - 1:-1] for w in words], f"S{width}").view(np.uint8).reshape(-1, width)

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs differ by exactly one letter; sizes must differ by one at most."""
        size = np.maximum(self.sizes[a], self.sizes[b])
        same = np.zeros(len(a), np.int64)
        for side in (self.left, self.right):
            differs = side[a] != side[b]
            same += np.where(differs.any(axis=1), differs.argmax(axis=1), size)
        result = (same >= size - 1) & (same < 2 * size)
        for i in np.flatnonzero(size > WIDTH):
            result[i] = one_letter_apart(self.words[a[i]], self.words[b[i]])
        return result


def one_letter_apart(a: bytes, b: bytes) -> bool:
    if len(a) < len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and a[at + 1:] == b[at + (len(a) == len(b)):]


def search(tree: np.ndarray, visitors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (visitor, word) that reach a leaf of the trie together.

    ``tree`` and ``visitors`` are group counts of words; rows of ``tree`` are sorted.
    """
    everyone = np.arange(len(visitors))
    ahead = [(0, len(tree), 0, everyone, np.ones_like(everyone), np.ones_like(everyone))]
    while ahead:
        start, stop, level, some, surplus, deficit = ahead.pop()
        if level == GROUPS or stop - start <= LEAF_WORDS:
            step = max(1, PAIRS // (stop - start))
            for at in range(0, len(some), step):
                part = slice(at, at + step)
                more = visitors[some[part], None, level:] - tree[None, start:stop, level:]
                fits = (np.maximum(more, 0).sum(axis=2) <= surplus[part, None]) \
                    & (np.maximum(-more, 0).sum(axis=2) <= deficit[part, None])
                visitor, word = np.nonzero(fits)
                yield some[part][visitor], word + start
            continue
        counts = tree[start:stop, level]
        edges = np.concatenate([[0], np.flatnonzero(np.diff(counts)) + 1, [stop - start]])
        for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
            more = visitors[some, level] - counts[low]
            left, lack = surplus - np.maximum(more, 0), deficit - np.maximum(-more, 0)
            go = np.flatnonzero((left >= 0) & (lack >= 0))
            if len(go):
                ahead.append((start + low, start + high, level + 1, some[go], left[go], lack[go]))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best): each word's near words, how many and the most frequent (less_n, word).

    ``words`` has different words and their counts ``n``; ``less_n`` is the count below zero.
    """
    groups = letter_groups(words)
    levels = min(GROUPS, max(1, math.ceil(math.log(max(1, words.count() / BRANCH_WORDS), 2.5))))
    steps = affordable(levels)

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top = group_counts([w.encode("latin-1") for w in batch["word"].to_pylist()], groups)[:, :levels]
            branches = top[:, None] + steps
            row, step = np.nonzero((branches >= 0).all(axis=2))
            keys = np.ascontiguousarray(branches[row, step]).view(f"V{4 * levels}").ravel().tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(~steps.any(axis=1)[step]), *(batch[c].take(pa.array(row))
                                                                                  for c in ("word", "n"))],
                names=["branch", "own", "word", "n"])

    def compared(branch: pa.Table) -> pa.Table:
        own = branch["own"].to_numpy()
        words = [w.encode("latin-1") for w in branch["word"].to_pylist()]
        n, counts = branch["n"].to_numpy(), group_counts(words, groups)
        tree = np.flatnonzero(own)
        tree = tree[np.lexsort(counts[tree].T[::-1])]
        letters, pairs, held = Letters(words), [], 0
        near = [(np.empty(0, np.int64),) * 2]

        def confirm() -> None:
            a, b = (np.concatenate(side) for side in zip(*pairs))
            yes = letters.near(a, b)
            near.append((a[yes], b[yes]))

        for visitor, word in search(counts[tree], counts) if len(tree) else ():
            pairs.append((visitor, tree[word]))
            held += len(word)
            if held >= PAIRS:
                confirm()
                pairs, held = [], 0
        if pairs:
            confirm()
        a, b = (np.concatenate(side) for side in zip(*near))
        # The most frequent near word comes first; of equally frequent ones, the first by code points.
        place = np.empty(len(words), np.int64)
        place[np.array(sorted(range(len(words)), key=words.__getitem__), np.int64)] = np.arange(len(words))
        order = np.lexsort((place[b], -n[b], a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.diff(a, prepend=-1))
        taken = [branch["word"].take(pa.array(side[first])) for side in (a, b)]
        return pa.table([taken[0], pa.array(np.diff(np.append(first, len(a)))), pa.array(-n[b[first]]), taken[1]],
                        names=["word", "n_near", "less_n", "form"])

    found = (words.select("word", "n").mapInArrow(dealt, "branch binary, own boolean, word string, n long")
             .groupBy("branch").applyInArrow(compared, "word string, n_near long, less_n long, form string"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct("less_n", F.col("form").alias("word"))).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where each word of ``forms`` (word, form) leads in the end.

    Forms must not lead in a circle. Each round doubles how far a row has come.
    """
    now = forms.select("word", F.col("form").alias("root"))
    while True:
        now = materialize(now, "roots")
        further = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = now.join(further, "root", "left")
        if moved.where("further IS NOT NULL").isEmpty():
            return now
        now = moved.select("word", F.coalesce("further", "root").alias("root"))


def variants(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
             times: int = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word that is long and frequent enough.

    ``times`` must be over 1.
    """
    words = materialize(word_counts(documents, least_letters).where(F.col("n") >= least_count), "words")
    near = words.join(near_words(words), "word", "left")
    form_n = -F.col("best.less_n")
    known = materialize(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(form_n >= times * F.col("n"), F.struct(F.col("best.word").alias("form"), form_n.alias("form_n")))
        .alias("best")).select("word", "n", "n_near", "best.form", "best.form_n"), "forms")
    return (known.join(roots(known.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
