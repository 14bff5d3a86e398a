"""Periodic runs against a search over all periods."""

import random
import re

import numpy as np
import pytest

from shopwright.llm import periodic
from tests.llm.rows import TEXTS, documents


def plain_runs(words, least, times):
    """Every maximal stretch for every period, smallest periods only."""
    found = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if stop > start and length >= max(least, times * period) and not any(
                    all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period)):
                found.append((start, length, period))
            start = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least,times", [(2, 2), (6, 3), (12, 3)])
def test_runs_match_a_plain_search(least, times):
    random.seed(least)
    for _ in range(400):
        words = random.choices(range(random.choice([1, 2, 3])), k=random.randrange(60))
        start, period = random.randrange(60), random.randrange(1, 12)
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        hashes = periodic.mixed(np.array(words, np.uint64) + np.uint64(5))
        want = plain_runs(words, least, times)
        assert [tuple(r) for r in periodic.runs(hashes, least, times).tolist()] == want
        repeated = periodic.repeated_stretches(hashes, np.array([0, len(words)]), least, times)
        assert [tuple(r) for r in periodic.text_runs(hashes, repeated, least, times).tolist()] == want


def test_documents_keep_the_first_period(spark):
    # Invented texts: phrases of one to nine words, repeated inside other text.
    random.seed(1)
    texts = [*TEXTS]
    for period in range(1, 10):
        phrase = " ".join(f"p{i}" for i in range(period))
        texts.append(f"some words\tbefore {phrase} " + f"{phrase}\n" * random.randrange(2, 30) + " p0 after it")
    got = {r.doc_id: r for r in periodic.find_runs(documents(spark, texts)).collect()}
    assert len(got) == len(texts) + 1 and got[None].runs == []
    for i, text in enumerate(texts):
        words = re.findall("[^ \t-\r]+", text or "")
        # The very long text of one word has one run; the plain search would take too long.
        runs = [(0, len(words), 1)] if len(words) > 5000 else plain_runs(words, 24, 3)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert periodic.find_runs(documents(spark).where("false")).count() == 0
