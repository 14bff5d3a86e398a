"""Byte-pair encoding with an automaton compiled from the merge rules.

The automaton reads tokens. It starts with one state in which every byte is an
arc. Merge rules are applied in their order, each as a small change (a "gadget"):
the state behind the left token loses its arc for the right one, and every state
that had the left arc gains an arc for the merged token, which leads to a copy of
the state behind the right one. In the end, the automaton accepts exactly the
token sequences that merging would have left.

A token names the state that it leads to, so the automaton is a table of bits: which
token may follow which. Most states are copies of others, and most arcs stand in the
same states as others. So the table has one row for each group of equal states and one
column for each group of equal arcs; a gadget takes a state or an arc out of its group
when it changes that one alone. That makes about 20 MB for 50,000 tokens, built in
seconds by each worker.

For each text only one sequence is accepted. A word is encoded from left to right: the
longest token that may follow the last one, by the table. Where none may follow, the last
one gives way to a shorter one. As each part of a word from its start has only one sequence
too, no place is reached twice. Decoding writes out the bytes on each token's arc.

Edge cases: a null text has no tokens; special tokens in a text become their own ids,
as the tokenizers library has it by default.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shopwright.llm.texts import byte_letters, pieces

#: Words and chunks that a worker remembers, each.
REMEMBERED = 500_000

#: How byte-level vocabularies of this family cut text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space between two characters that are no white space always starts a word.
_SPACE = regex.compile(r"(?<=\S) (?=\S)")
_SPACES = re.compile(r"\s\s")


class _Table:
    """Which arcs each state has, in groups of equal states (0) and of equal arcs (1)."""

    def __init__(self, tokens: int):
        self.group = [0] * tokens, [0] * tokens
        self.sizes = [tokens], [tokens]
        self.bits = np.full((1024, 128), 1, np.uint8)
        self.used = [1, 1]
        self.made: set[int] = set()

    def gadget(self, left: int, right: int, merged: int) -> None:
        """Apply one merge rule."""
        new = merged not in self.made
        self.made.add(merged)
        if new:
            self._move(0, merged, self.group[0][right])
        row, column = self._alone(0, left), self._alone(1, right)
        self.bits[row, column >> 3] &= 255 ^ (1 << (column & 7))
        if new:
            self._move(1, merged, self.group[1][left])

    def _move(self, side: int, token: int, to: int) -> None:
        self.sizes[side][self.group[side][token]] -= 1
        self.sizes[side][to] += 1
        self.group[side][token] = to

    def _alone(self, side: int, token: int) -> int:
        """The row or column of ``token``, which shares it with no other one."""
        old, new = self.group[side][token], self.used[side]
        if self.sizes[side][old] == 1:
            return old
        if new == self.bits.shape[side] * (1, 8)[side]:
            self.bits = np.concatenate([self.bits, np.zeros_like(self.bits)], axis=side)
        if side:
            bit = self.bits[:, old >> 3] >> (old & 7) & 1
            self.bits[:, new >> 3] &= 255 ^ (1 << (new & 7))
            self.bits[:, new >> 3] |= bit << (new & 7)
        else:
            self.bits[new] = self.bits[old]
        self.sizes[side].append(0)
        self.used[side] += 1
        self._move(side, token, new)
        return new


class Automaton:
    """Tokens by their bytes, and which token may follow which."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        back = {letter: byte for byte, letter in byte_letters().items()}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.ids = {bytes(back[c] for c in token): i for token, i in vocabulary.items()
                    if token not in self.special}
        self.labels = {i: token for token, i in self.ids.items()}
        self.labels.update((i, token.encode()) for token, i in self.special.items())
        #: The length of the longest token by its first three bytes.
        self.reach: dict[bytes, int] = {}
        for token in self.ids:
            if len(token) > 2:
                self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 0))
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in content["model"]["merges"]]
        table = _Table(max(vocabulary.values()) + 1)
        for left, right in merges:
            table.gadget(vocabulary[left], vocabulary[right], vocabulary[left + right])
        #: The table's bits row by row, where each state's row starts, and each arc's column.
        self.bits = table.bits[:table.used[0]].tobytes()
        self.row = [r * table.bits.shape[1] * 8 for r in table.group[0]]
        self.column = table.group[1]

    def encode(self, word: bytes) -> list[int]:
        """The tokens of one word."""
        ids, bits, row, column, reach = self.ids, self.bits, self.row, self.column, self.reach.get
        tokens, starts, start, size = [], [], 0, len(word)
        end = min(size, reach(word[:3], 2))
        while start < size:
            while end > start:
                token = ids.get(word[start:end])
                if token is not None:
                    if not tokens:
                        break
                    at = row[tokens[-1]] + column[token]  # the bit for this arc of the state behind the last token
                    if bits[at >> 3] >> (at & 7) & 1:
                        break
                end -= 1
            if end > start:
                tokens.append(token)
                starts.append(start)
                start, end = end, min(size, end + reach(word[end:end + 3], 2))
            else:  # no token may follow: the last one was too long
                tokens.pop()
                start, end = starts.pop(), start - 1
        return tokens


class Encoder:
    """Whole texts to ids and back, remembering words."""

    def __init__(self, path: str):
        self.automaton = Automaton(path)
        self.labels = {str(i): label for i, label in self.automaton.labels.items()}
        special = sorted(self.automaton.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.words = _Words(self)
        self.chunks = _Chunks(self)

    def encode(self, text: str) -> str:
        """Ids as decimal numbers, joined by commas."""
        if not text:
            return ""
        parts = self.special.split(text) if self.special else [text]
        return ",".join([str(self.automaton.special[p]) if i % 2 else self._plain(p)
                         for i, p in enumerate(parts) if p])

    def _plain(self, text: str) -> str:
        # Split where words are sure to start; the marks that stay tell " word" from "word".
        chunks = _SPACE.split(text) if _SPACES.search(text) or text[0].isspace() or text[-1].isspace() \
            else text.split(" ")
        return ",".join([self.words.of(chunks[0]), *map(self.chunks.__getitem__, chunks[1:])])

    def decode(self, ids: str) -> str:
        """The text of ids as ``encode`` gives them."""
        return b"".join(map(self.labels.__getitem__, ids.split(","))).decode("utf-8", "replace") if ids else ""


class _Words(dict):
    def __init__(self, encoder: Encoder):
        super().__init__()
        self.automaton = encoder.automaton

    def __missing__(self, word: str) -> str:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids = ",".join(map(str, self.automaton.encode(word.encode())))
        return ids

    def of(self, text: str) -> str:
        return ",".join(map(self.__getitem__, WORD.findall(text)))


class _Chunks(dict):
    """Ids of text that follows a space."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.words = encoder.words

    def __missing__(self, chunk: str) -> str:
        if len(self) >= REMEMBERED:
            self.clear()
        self[chunk] = ids = self.words.of(" " + chunk)
        return ids


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def encode(documents: DataFrame, tokenizer: str, decode: bool = False) -> DataFrame:
    """``documents`` with ``ids``, decimal numbers joined by commas; with ``decode``, also ``decoded``.

    ``tokenizer`` is the path of a byte-level vocabulary with merges. Existing columns
    of these names are replaced.
    """
    added = ["ids", "decoded"][:1 + decode]
    rest = documents.drop(*added)
    schema = T.StructType([*rest.schema.fields, *[T.StructField(c, T.StringType()) for c in added]])

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for piece in pieces(batches):
            ids = [own.encode(t or "") for t in piece["text"].to_pylist()]
            columns = [ids, [own.decode(i) for i in ids]][:1 + decode]
            yield pa.RecordBatch.from_arrays([*piece.columns, *[pa.array(c, pa.string()) for c in columns]],
                                             names=schema.names)

    return rest.mapInArrow(encoded, schema)
