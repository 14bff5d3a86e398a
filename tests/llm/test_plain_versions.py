"""Operators against plain versions that work text by text."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shopwright.llm import cross_entropy, language_id, packing, simhash, target_ratio, vector_search
from shopwright.llm.texts import mixed
from tests.llm.rows import SENTENCE, TEXTS, documents

WORD = re.compile("[^ \t-\r]+")


def test_log_ratios_match_a_plain_count(spark):
    texts = [*[t for t in TEXTS if len(t or "") < 500], "trusted words here", "trusted words there", "other words here"]
    trusted = {len(texts) - 3, len(texts) - 2}

    def buckets(text):
        words = [xxhash.xxh3_64_intdigest(w.encode()) for w in WORD.findall(text or "")]
        base = 0x9E3779B97F4A7C15
        keys = words + [(a + b * base) % 2**64 for a, b in zip(words, words[1:])]
        return (mixed(np.array(keys, np.uint64)) >> np.uint64(48)).tolist()

    rows = documents(spark, texts)
    ratios = target_ratio.fit(rows.withColumn("good", F.col("doc_id").isin(*trusted)), "good")
    corpus = Counter(b for t in [*texts, "no id"] for b in buckets(t))
    target = Counter(b for i in trusted for b in buckets(texts[i]))
    size = target_ratio.BUCKETS
    found = {r.doc_id: r.target_ratio for r in target_ratio.judge(rows, ratios).collect()}
    for i, text in enumerate(texts):
        logs = [math.log((target[b] + 1) / (target.total() + size)) - math.log((corpus[b] + 1) / (corpus.total() + size))
                for b in buckets(text)]
        assert found[i] == pytest.approx(sum(logs) / max(1, len(logs)), abs=1e-5)


def test_pieces_hold_the_ids_of_their_texts(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack(documents(spark).where("doc_id IS NOT NULL"), path, max_tokens=64, max_segments=9,
                          max_loss_tokens=64).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == want
        assert all(len(p.ids) == 4 * p.length for p in own)


def test_fingerprints_take_the_majority_of_shingles():
    for text in [t for t in TEXTS if t and t.strip() and len(t) < 500]:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = WORD.findall(words)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert int(simhash.fingerprint([text.encode()])[0]) == want


def test_links_join_all_close_fingerprints(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (30, 6, 3), dtype=np.uint64), axis=2)
    values = np.unique(np.append(base[:, None] ^ flips, base))
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 3

    def groups(pairs):
        root = list(range(len(values)))
        for _ in values:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    at = {int(v): i for i, v in enumerate(values.view(np.int64))}
    prints = spark.createDataFrame([(v,) for v in at], "fingerprint long")
    found = [(at[r.a], at[r.b]) for r in simhash.links(prints).collect()]
    assert all(near[a, b] for a, b in found if a == b) and groups(found) == groups(np.argwhere(near).tolist())


def test_languages_match_a_plain_decoder(spark):
    # Invented sentences of three made-up languages, one letter frequency each.
    texts = [" ".join(f"{a}{b}{a} {b}{a}{c}" for _ in range(n)) for a, b, c in ("abc", "xyz", "kéo") for n in (1, 3, 9)]
    rows = documents(spark, [*texts, None, "12 !"]).withColumn(
        "lang", F.element_at(F.array(*map(F.lit, ("aa", "xx", "ké"))), (F.least("doc_id", F.lit(8)) / 3).cast("int") + 1))
    model = language_id.fit(rows.where("doc_id < 9"))

    def plain(text):
        data = text.lower().encode()
        keys = [(data[i] << 16 | data[i + 1] << 8 | data[i + 2]) * 2654435761 % 2**32 >> 20 for i in range(len(data) - 2)]
        margins = sum(model.weights[k] for k in keys) / max(1, len(keys))
        losses = [sum(t * math.exp(-min(4, max(-4, m * c))) for t, m, c in zip(model.trust, margins, code))
                  for code in model.codes]
        return model.languages[int(np.argmin(losses))]

    many = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(100)))).drop("copy")
    got = {(r.doc_id, r.lang_pred) for r in language_id.identify(many, model).collect() if r.doc_id is not None}
    assert got == {*((i, plain(t)) for i, t in enumerate(texts)), (9, "und"), (10, "und")}
    assert {p for i, p in got if i < 9} == {"aa", "xx", "ké"}


def test_pieces_are_bounded_by_rows():
    import pyarrow as pa
    from shopwright.llm.texts import pieces
    batch = pa.record_batch([pa.array(["a"] * 1000)], names=["text"])
    sizes = [p.num_rows for p in pieces([batch], max_rows=256)]
    assert sizes == [256, 256, 256, 232]


def test_few_usable_vectors_are_all_found(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=8).tolist() if i % 300 == 0 else [0.0] * 8) for i in range(4500)]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>")
    found = vector_search.search(table, "vec_id", "v", F.lit(True)).groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [14] * 15


def test_search_finds_most_neighbours_by_default(spark, tables_root):
    table = spark.read.parquet(os.path.join(tables_root, "sf0.01", "embeddings.parquet"))
    found = vector_search.search(table, "vec_id", "embedding", F.col("vec_id") % 20 == 0).toPandas()
    rows = table.where("embedding IS NOT NULL").orderBy("vec_id").toPandas()
    data, ids = np.array(rows.embedding.tolist(), np.float64), rows.vec_id.to_numpy()
    hits = total = 0
    for query, own in found.groupby("query_id"):
        scores = data @ data[ids == query][0]
        scores[ids == query] = -np.inf
        best = ids[np.argsort(-scores, kind="stable")[:20]]
        hits, total = hits + len(set(best) & set(own.vec_id)), total + len(best)
    assert hits / total >= 0.9


@pytest.mark.parametrize("block_bytes,group_words", [(8 << 20, 1_000_000), (60, 7)])
def test_cross_entropies_match_a_plain_count(spark, monkeypatch, block_bytes, group_words):
    """The same scores from one block and group as from many; a frequent bigram is in most texts."""
    monkeypatch.setattr(cross_entropy, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr("shopwright.llm.texts.GROUP_WORDS", group_words)
    texts = [*[t for t in TEXTS if len(t or "") < 500], *[f"of the {i} of the {i % 3}" for i in range(30)]]
    trusted = {4, 12, 13, 14}
    words = [WORD.findall(t or "") for t in [*texts, "no id"]]

    def grams(own):
        return Counter(own) + Counter(zip([None, *own], own)) + Counter([None] * bool(own))

    every = [grams(own) for own in words]
    vocabulary = len({w for own in words for w in own})
    rows = documents(spark, texts).withColumn("good", F.col("doc_id").isin(*trusted))
    found = {r.doc_id: r for r in cross_entropy.score(rows, "good").collect()}
    assert len(found) == len(texts) + 1 and found[None].score is None
    for i, own in enumerate(words[:-1]):
        loss = {}
        for model, members in (("corpus", range(len(words))), ("target", trusted)):
            counts = sum((every[j] for j in members if j != i), Counter())
            total = sum(len(words[j]) for j in members if j != i)
            loss[model] = -sum(math.log((counts[a, b] + 20 * (counts[b] + 1) / (total + vocabulary)) / (counts[a] + 20))
                               for a, b in zip([None, *own], own))
        assert found[i].n_words == len(own)
        assert found[i].score == (pytest.approx((loss["target"] - loss["corpus"]) / len(own), abs=1e-9) if own else None)
