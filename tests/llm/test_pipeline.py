"""Stages of the corpus pipeline on odd rows made up here: nulls, blanks, copies and columns of other names."""

import pytest

import corpus_pipeline as stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string"
LONG = " ".join(f"word{i} is told once" for i in range(40))
BLOCK = "first shared line here\nsecond shared line here\nthird shared line here"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), "x") for i, t in enumerate(texts)], SCHEMA)


def kept(frame):
    return {r.doc_id: r.text for r in frame.collect()}


def test_documents_of_repeated_lines_alone_go_and_blank_ones_stay(spark):
    texts = [f"{BLOCK}\nown end", f"{BLOCK}\n\n", f"own start\n{BLOCK}", None, "", "\n"]
    rows = stages.drop_repeated_passages(spark, docs(spark, texts), "")
    assert rows.columns == docs(spark, texts).columns
    assert {i: t and t.strip() for i, t in kept(rows).items()} == {0: f"{BLOCK}\nown end", 2: "own start", 3: None, 4: "", 5: ""}


def test_one_of_similar_documents_stays(spark):
    texts = [LONG, LONG, LONG + " and a bit more", "something else entirely, with words of its own", None, ""]
    left = kept(stages.keep_one_of_similar(spark, docs(spark, texts), ""))
    assert len({0, 1, 2} & set(left)) == 1 and 3 in left


def test_personal_data_is_masked_and_other_texts_stay_whole(spark):
    texts = ["write to ann@example.org today", LONG, None, ""]
    left = kept(stages.mask_private(spark, docs(spark, texts), ""))
    assert "ann@" not in left.pop(0) and {i: t or "" for i, t in left.items()} == {1: LONG, 2: "", 3: ""}


def test_every_document_is_packed(spark):
    rows = stages.pack_sequences(spark, docs(spark, [LONG, None, "", LONG]), "").collect()
    assert sorted({r.doc_id for r in rows}) == [0, 1, 2, 3]


@pytest.mark.parametrize("stage", [stages.drop_repeated_passages, stages.keep_one_of_similar, stages.mask_private, stages.pack_sequences])
def test_no_documents_give_no_rows(spark, stage):
    assert stage(spark, docs(spark, []), "").collect() == []
