"""The corpus pipeline and its stages on made-up documents."""

import random

import pytest

import corpus_pipeline

random.seed(11)


def prose(words=60):
    return " ".join("".join(random.choices("abcdefgh", k=random.randrange(2, 9))) for _ in range(words))


A, B, C, D, SHARED = prose(), prose(), prose(), prose(), prose(30)
#: (doc_id, text, lang): ids that repeat or lack, copies, a shared passage, empty and null texts.
ROWS = [(1, A, "en"), (2, A, "en"), (2, B, None), (3, f"{C} {SHARED}", "de"), (4, f"{SHARED} {D}", "de"),
        (None, B, "en"), (None, f"{D} {SHARED} {C}", "en"), (5, None, "en"), (6, "", None), (7, "mail me@example.org", "en")]
COLUMNS = "doc_id long, text string, lang string, __row int, n_chars int"


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(*row, 7, len(row[1] or "")) for row in ROWS], COLUMNS)


@pytest.fixture()
def folder(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(1, 1, 0), (3, 1, 0), (6, 0, 1), (None, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_the_columns_of_documents(spark, docs, folder, name, stage):
    assert stage(spark, docs, folder).schema == docs.schema
    assert stage(spark, docs.where("false"), folder).count() == 0


def test_quality_rules_drop_short_texts(spark, docs, folder):
    kept = corpus_pipeline.quality_rules(spark, docs, folder).collect()
    assert {(r.doc_id, r.text, r.lang) for r in kept} <= {row for row in ROWS if len(row[1] or "") > 50}
    assert (1, A) in {(r.doc_id, r.text) for r in kept}  # labelled good


def test_one_of_each_group_of_near_duplicates_stays(spark, docs, folder):
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.near_duplicates(spark, docs, folder).collect()]
    assert sorted(t for _, t in kept if t) == sorted({t for _, t, _ in ROWS if t})
    assert (1, A) in kept and (2, A) not in kept
    assert len([t for _, t in kept if not t]) == 1  # null and empty texts are near duplicates


def test_texts_that_share_an_id_are_cut_apart(spark, docs, folder):
    got = sorted((r.doc_id or 0, r.text, r.n_chars) for r in corpus_pipeline.repeated_passages(
        spark, docs.where("text <> ''"), folder).collect())
    texts = {doc_id: [t for i, t, _ in got if i == doc_id] for doc_id, _, _ in got}
    assert texts[1] == [A] and texts[3] == [f"{C} {SHARED}"] and texts[4] == [D]
    # One of the two equal texts B stays, whichever comes first; nothing else of these rows is unique.
    assert sorted(texts[2] + texts[0]) == ["", "", "", B]
    assert all(size == len(text) for _, text, size in got)


def test_personal_data_is_replaced(spark, docs, folder):
    got = {(r.doc_id, r.text) for r in corpus_pipeline.personal_data(spark, docs, folder).collect()}
    assert (7, "mail <EMAIL>") in got and {(i, t) for i, t, _ in ROWS if i != 7} <= got


def test_whole_run_packs_what_the_stages_keep(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {1} <= {p.doc_id for p in pieces} <= {1, 2, 3, 4, None}
    assert all(p.offset + p.length <= 4096 for p in pieces)
    own = [p for p in pieces if p.doc_id == 1]
    assert sum(p.length for p in own) == own[0].doc_tokens
