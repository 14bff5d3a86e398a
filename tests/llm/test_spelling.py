"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

import pytest

from shopwright.llm import spelling
from tests.llm.rows import TEXTS, documents


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("branch_words", [20_000, 10])
def test_variants_match_all_pairs(spark, monkeypatch, branch_words):
    monkeypatch.setattr(spelling, "BRANCH_WORDS", branch_words)
    monkeypatch.setattr(spelling, "PAIRS", 50)
    # Made-up words with typing errors, rarer the more errors they have.
    random.seed(5)
    words = []
    for base in ["harbour", "Straße" + "nbahn", "éclairer", "banana" * 12, "ababab", "bababa"]:
        word = list(base)
        for times in [130, 25, 5, 4]:
            words += ["".join(word)] * times + ["".join(word[1:])] * 7
            at = random.randrange(len(word))
            word[at:at + 1] = random.choice([["e"], [word[at], "n"]])
    random.shuffle(words)
    texts = [*TEXTS, *(" ".join(words[i::7]) for i in range(7))]
    counts = Counter(w for t in [*texts, "no id"] for w in re.findall(
        "[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    near = {w: sorted((v for v in counts if one_edit_apart(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] for w, v in near.items() if v and counts[v[0]] >= 5 * counts[w]}
    got = {r.word: tuple(r)[1:] for r in spelling.variants(documents(spark, texts)).collect()}
    assert len(form) > 5 and any(v in form for v in form.values())
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        assert got.pop(word) == (form.get(word), root, n, len(near[word]), counts.get(form.get(word)))
    assert not got


def test_no_words(spark):
    assert spelling.variants(documents(spark, [None, "", "short"])).count() == 0
