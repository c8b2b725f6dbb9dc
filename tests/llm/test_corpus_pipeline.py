"""Stages of the corpus pipeline on small made-up documents with clashing columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vigil.llm.language import identify, train

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key string, score string, kept string, removed string, rejected string"


def sentence(seed, letters, n):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice(letters) for _ in range(5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Two made-up languages; document 50 copies document 0, and 51 and 52 share a passage."""
    texts = [(i, sentence(i, "aeklm" if i % 2 else "ourst", 60), f"l{i % 2}") for i in range(50)]
    shared = sentence(99, "ourst", 60)
    texts += [(50, texts[0][1], None), (51, sentence(51, "ourst", 200) + shared, None), (52, shared + sentence(52, "ourst", 200), None), (53, None, "l0"), (54, "½ ② 12", "l0")]
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), "k", "x", "y", "z", "w") for i, t, lang in texts], SCHEMA)


def others(rows):
    return {tuple(r)[5:] for r in rows}


def test_languages_keep_unlabelled_documents_and_all_columns(spark, docs):
    found = corpus_pipeline.known_languages(spark, docs, "")
    rows = found.collect()
    assert found.columns == docs.columns and others(rows) == {("k", "x", "y", "z", "w")}
    assert {50, 51, 52} <= {r.doc_id for r in rows} and not {53, 54} & {r.doc_id for r in rows}
    assert len(rows) >= 50
    with pytest.raises(ValueError):
        corpus_pipeline.known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")


def test_numbers_are_no_letters(docs):
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify(docs, train(docs)).collect()}
    assert found[54] == found[53] == ("und", 0.0)


def test_one_document_of_each_group_stays(spark, docs):
    found = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns and {r.doc_id for r in found.collect()} == set(range(55)) - {50}


def test_shared_passages_go(spark, docs):
    found = corpus_pipeline.without_repeats(spark, docs.where("doc_id <> 50"), "")
    rows = {r.doc_id: r for r in found.collect()}
    assert found.columns == docs.columns and others(rows.values()) == {("k", "x", "y", "z", "w")}
    assert rows[51].text == sentence(51, "ourst", 200) and rows[52].text == sentence(52, "ourst", 200)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows.values())
    assert rows[53].text is None and rows[3].text == sentence(3, "aeklm", 60)


def test_whole_pipeline(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert {1, 2, 3, 51, 52} <= ids and not {50, 53, 54} & ids
