"""Each operator against a plain version of itself, and on odd rows and empty tables."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shopwright.llm import (bpe, cross_entropy, language_id, line_quality, packing, pii, repeats, simhash,
                            target_ratio, vector_search)
from shopwright.operators.components import components
from tests.llm.rows import SENTENCE, TEXTS, documents

WORD = re.compile("[^ \t-\r]+")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def operators():
    ratios = np.zeros(target_ratio.BUCKETS, np.float32)

    def lines(d):
        labels = d.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).where("doc_id < 8")
        return line_quality.score(d, line_quality.fit(d, labels, rounds=2))

    return {
        "rules": lambda d: target_ratio.judge(d, ratios),
        "simhash": simhash.near_duplicates,
        "repeats": repeats.remove_repeats,
        "pii": pii.find_personal_data,
        "pack": lambda d: packing.pack(d, tokenizer("word_bpe_49k.json")),
        "language": lambda d: language_id.identify(d, language_id.fit(d.withColumn("lang", F.lit("en")))),
        "lines": lines,
        "bpe": lambda d: bpe.encode(d, tokenizer("byte_bpe_50k.json"), decode=True),
        "entropy": lambda d: cross_entropy.score(d.withColumn("good", F.col("doc_id") == 4), "good"),
    }


@pytest.mark.parametrize("name", operators())
def test_odd_rows_and_empty_tables(spark, name):
    rows = documents(spark)
    result = operators()[name](rows).select("doc_id").collect()
    assert {r.doc_id for r in result} == {*range(len(TEXTS)), None}
    assert operators()[name](rows.where("doc_id > 1000")).count() == 0


@pytest.mark.parametrize("group_words", [8_000_000, 300])
def test_repeats_match_a_plain_scan(spark, monkeypatch, group_words):
    monkeypatch.setattr("shopwright.llm.texts.GROUP_WORDS", group_words)
    other = " ".join(f"w{i}" for i in range(40))
    texts = [*TEXTS, other, f"start {other} end", f"{other} {other}", other]
    found = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            gone.update(range(k, k + 20) if window in seen else ())
            seen.add(window)
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
        assert WORD.findall(found[i].text or "") == [w for k, w in enumerate(words) if k not in gone]


def test_simhash_groups_match_all_pairs():
    """Anchors lose no link: forests over anchors join what all pairs join."""
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (40, 20, 3), dtype=np.uint64), axis=2)
    values = np.unique(base[:, None] ^ flips)
    for part in (0, 32):
        half = (values >> np.uint64(part)) & np.uint64(0xFFFFFFFF)
        around, valid = simhash.anchors(half)
        near = np.bitwise_count(half[:, None] ^ half[None]) <= 1
        meets = np.array([[(valid[j] & (around[j] == around[i, 0])).any() for j in range(len(half))]
                          for i in range(len(half))])
        assert meets[near].all()


def test_simhash_components(spark):
    texts = [None, "", SENTENCE, SENTENCE + "\n", "entirely different words stand here in this text", SENTENCE]
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [rows[i].component_id for i in range(6)] == [0, 0, 2, 2, 4, 2]
    assert rows[0].fingerprint == 0
    one = np.uint64(xxhash.xxh64_intdigest("two words", 42))
    assert simhash.fingerprint([b"Two  WORDS"])[0] == one


def test_one_near_duplicate_stays_whatever_the_ids(spark):
    import corpus_pipeline
    other, third = "entirely different words stand here in this text", "and a third text that is like none of the others"
    rows = [(5, SENTENCE), (5, SENTENCE), (None, SENTENCE), (3, SENTENCE), (3, other), (None, third), (None, third)]
    kept = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, SENTENCE), (3, other), (None, third)], key=str)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 102), (101, 102), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in components(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, 101: 100, 102: 100}


def test_personal_data():
    # Invented addresses and numbers; the card number is a public test number.
    text = ("123-45-6788 mail a.b@mail.example.com or x@y, host 10.0.0.256 10.0.0.25, card 4111 1111 1111 1111 1, "
            "card 4111-1111-1111-1111; call +1 (017) 555-7713. IBAN GB82 WEST 1234 5698 7654 32, "
            "GB83WEST12345698765432, ssn 123-45-6789")
    spans = pii.find(text)
    assert [(k, text[a:b]) for k, a, b, _ in spans] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111-1111-1111-1111"),
        ("phone", "+1 (017) 555-7713"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "123-45-6789")]
    assert pii.redact("to a@b.c now", pii.find("to a@b.c now")) == "to <EMAIL> now"


def test_every_iban_is_found():
    # Published example numbers of the IBAN registry, none of them a real account.
    ibans = ["DE89370400440532013000", "GB82WEST12345698765432", "LC55HEMM000100010012001200023015",
             "SC18SSCB11010000000000001497USD", "EG380019000500000000263180002", "VA59001123000012345678",
             "NO9386011117947", "RU0304452522540817810538091310419"]
    for text in (" ".join(ibans), "".join(ibans), "DE00 " + " ".join(ibans)):
        assert [text[a:b] for kind, a, b, _ in pii.find(text) if kind == "iban"] == ibans
    assert pii.redact(" ".join(ibans[:2]), pii.find(" ".join(ibans[:2]))) == "<IBAN> <IBAN>"


def scrambled(alphabet, n=1500, seed=5):
    """Made-up strings of random characters, to reach cases that nobody thinks of."""
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list(alphabet), rng.integers(0, 60))) for _ in range(n)]


def test_certain_kinds_match_their_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "card": r"[0-9]([ -]?[0-9])+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        doubled = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return {"email": True, "card": 14 <= len(digits) <= 19 and doubled % 10 == 0,
                "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
                "phone": 10 <= len(digits) <= 15}[kind]

    hits = dict.fromkeys(plain, 0)
    for text in scrambled("@@.a1-") + scrambled("0123.. ") + scrambled("0123456789012345 -") + scrambled("+012345678901 (.٣"):
        spans = pii.find(text)
        for kind, pattern in plain.items():
            wanted = [m.span() for m in re.finditer(pattern, text) if valid(kind, m[0])]
            assert [(a, b) for k, a, b, _ in spans if k == kind] == wanted, text
            hits[kind] += len(wanted)
    assert min(hits.values()) > 20


def test_rule_counts_match_a_plain_count(spark):
    texts = TEXTS + scrambled("ab#| \n\n\té\u2003", 300)
    ratios = np.zeros(target_ratio.BUCKETS, np.float32)
    found = {r.doc_id: r for r in target_ratio.judge(documents(spark, texts), ratios).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = Counter(runs)
        repeated = len({k + j for k, run in enumerate(runs) if times[run] > 1 for j in range(5)})
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        assert tuple(found[i])[-8:] == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
                                        len(lines) - len(set(lines)), repeated, failed, 0.0, not failed)


def test_quality_rules_prefer_trusted_text(spark):
    good = [" ".join(f"good{(i * k) % 53}" for k in range(1, 40)) for i in range(1, 30)]
    bad = [" ".join(f"bad{(i * k) % 53}" for k in range(1, 40)) for i in range(1, 30)]
    rows = documents(spark, good + bad)
    ratios = target_ratio.fit(rows.withColumn("ok", F.col("doc_id") < 20), "ok")
    kept = {r.doc_id: r.target_ratio for r in target_ratio.judge(rows, ratios).collect()}
    assert min(kept[i] for i in range(29)) > max(kept[i] for i in range(29, 58))


@pytest.mark.parametrize("limits", [(64, 5, 64), (64, 50, 30), (4096, 256, 4096)])
def test_packing_keeps_every_token_and_limit(spark, limits):
    rows = documents(spark, [*TEXTS, *[SENTENCE[:k] for k in range(90)]]).where("doc_id IS NOT NULL")
    pieces = packing.pack(rows.withColumn("ask", F.lit("a question")), tokenizer("word_bpe_49k.json"), prompt="ask",
                          max_tokens=limits[0], max_segments=limits[1], max_loss_tokens=limits[2]).toPandas()
    for _, own in pieces.sort_values("start").groupby("doc_id"):
        assert (own.start + own.length).tolist() == [*own.start[1:], own.doc_tokens.iloc[0]]
        assert own.loss_tokens.sum() == own.doc_tokens.iloc[0] - 2
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() <= limits[0] and len(own) <= limits[1] and own.loss_tokens.sum() <= limits[2]


def test_encoding_equals_the_tokenizers_library():
    from tokenizers import Tokenizer
    path = tokenizer("byte_bpe_50k.json")
    own, library = bpe.Encoder(path), Tokenizer.from_file(path)
    words = packing.Encoder(tokenizer("word_bpe_49k.json"))
    other = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    for text in [t for t in TEXTS if t] + ["I'd've 'Sand'  \n x", "aaaaaaa ------- ", "ÀÉ 12³ ½ é İΣ"]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ",".join(map(str, ids))
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)
        assert np.frombuffer(words.ids(text.encode()), "<u4").tolist() == other.encode(text, add_special_tokens=False).ids


def test_invented_words_take_few_looks_into_the_vocabulary():
    from tokenizers import Tokenizer

    class Counted(dict):
        looks = 0

        def get(self, key):
            self.looks += 1
            return super().get(key)

    path = tokenizer("byte_bpe_50k.json")
    automaton, library = bpe.Automaton(path), Tokenizer.from_file(path)
    automaton.ids = Counted(automaton.ids)
    rng = np.random.default_rng(1)
    most = 0
    for size in [*range(1, 30)] * 20 + [100] * 5:
        word = "".join(rng.choice([*"aeinrstlo", "th", "er", "ing"], size))
        assert automaton.encode(word.encode()) == library.encode(word, add_special_tokens=False).ids
        most += len(word) ** 2 / 4
    assert automaton.ids.looks < most


def test_codewords_are_far_apart():
    for n in (2, 3, 4, 5, 12):
        codes = language_id.codewords(n)
        apart = [(codes[i] != codes[j]).sum() for i in range(n) for j in range(i)]
        assert min(apart) >= (1 if n == 2 else codes.shape[1] // 4)


def test_line_model_equals_enumeration():
    rng = np.random.default_rng(2)
    evidence, moves = rng.normal(size=4), rng.normal(size=(2, 2))
    total, good = 0.0, np.zeros(4)
    for states in np.ndindex(2, 2, 2, 2):
        weight = np.exp(sum(e * (s - 0.5) for e, s in zip(evidence, states))
                        + sum(moves[a, b] for a, b in zip(states, states[1:])))
        total += weight
        good += weight * np.array(states)
    chance, counts = line_quality.chain(np.append(evidence, 1.0), np.array([0, 4, 5]), moves)
    assert np.allclose(chance[:4], good / total) and np.isclose(counts.sum(), 3)


def test_vector_search(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(400, 8))
    data[50:90] = data[50]  # one very common vector
    rows = [(i, v) for i, v in enumerate(data.tolist())]
    rows += [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] * 8), (1080, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>")
    found = vector_search.search(table, "vec_id", "v", F.col("vec_id") % 20 == 0, neighbours=10, share=1.0).toPandas()
    assert set(found.query_id) == set(range(0, 400, 20))
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = (data * data[query]).sum(1)
        scores[query] = -np.inf
        assert own.vec_id.tolist() == np.lexsort((np.arange(400), -scores))[:10].tolist()
    assert vector_search.search(table.where("vec_id > 5000"), "vec_id", "v", F.lit(True)).count() == 0


def test_cross_entropy_prefers_the_target(spark, monkeypatch):
    texts = [f"alpha beta gamma {i} delta alpha beta" for i in range(20)] + [f"one two three {i} four one two" for i in range(20)]
    rows = documents(spark, texts).withColumn("good", F.col("doc_id") < 10)
    scores = {r.doc_id: r.score for r in cross_entropy.score(rows, "good").collect()}
    assert max(scores[i] for i in range(20)) < min(scores[i] for i in range(20, 40))
    assert scores[None] is None
    monkeypatch.setattr("shopwright.llm.texts.GROUP_WORDS", 5)
    for r in cross_entropy.score(rows, "good").collect():
        assert r.score == pytest.approx(scores[r.doc_id])


def test_target_model_learns_from_all_trusted_documents(spark, scratch, monkeypatch):
    from shopwright.llm import jobs
    rows = spark.range(25_000).selectExpr("id AS doc_id", "'a b' AS text", "int(id % 25 > 0) AS quality", "0 AS toxic")
    for name in ("documents", "labels"):
        rows.write.parquet(f"{scratch}/{name}.parquet")
    monkeypatch.setattr(cross_entropy, "score", lambda documents, target: documents.where(target))
    marked = jobs.cross_entropy_scores(spark, scratch)
    assert {r.doc_id for r in marked.collect()} == {i for i in range(25_000) if i % 25}


def test_jobs_hash_what_was_kept(spark, tables_root):
    from shopwright.llm import jobs
    folder = os.path.join(tables_root, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in jobs.table(spark, folder, "documents").collect()}
    for r in jobs.repeated_passages(spark, folder).where("n_removed = 0").collect():
        assert r.kept_sha256 == hashlib.sha256(" ".join(WORD.findall(texts[r.doc_id])).encode()).hexdigest()
