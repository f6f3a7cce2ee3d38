"""Operators keep columns of their input whatever these are called, and train on nothing without failing."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import boilerplate, language, near_duplicates

NAMES = ["_site", "_boilerplate", "_lines", "_kept", "_salt", "_part", "_id", "_hash", "_language", "_text", "_Before"]


@pytest.fixture(scope="module")
def docs(spark):
    # Made up: pages of one site with a common line, two of them equal.
    rows = [(i, "s", "en", f"menu\nown words of page number {i // 2 * 2} and more of them") for i in range(20)]
    found = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    return found.withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in NAMES})


def _kept(found):
    rows = found.select("doc_id", *NAMES).collect()
    return rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in NAMES)


@pytest.mark.parametrize("lines", [10**6, 0])
def test_boilerplate(docs, monkeypatch, lines):
    monkeypatch.setattr(boilerplate, "_BROADCAST_LINES", lines)
    found = boilerplate.drop_boilerplate(docs)
    assert _kept(found) and found.where("text like 'menu%'").count() == 0


def test_near_duplicates(docs):
    repeated = docs.unionByName(docs.where("doc_id < 3"))
    found = near_duplicates.keep_representatives(repeated, near_duplicates.near_duplicates(repeated, shingle=4, radius=0))
    assert _kept(found) and found.count() == 10


def test_language(docs):
    assert _kept(language.identify(docs, language.learn(docs)))


def test_decontamination(spark, docs, tmp_path):
    spark.createDataFrame([(1, "own words of page number 4 and more of them")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert _kept(corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)))


def test_empty_texts_train_nothing(spark):
    assert language.train([("", "en"), ("", "de")]) is None
    docs = spark.createDataFrame([(1, "en", ""), (2, "en", "words")], "doc_id long, lang string, text string")
    assert language.learn(docs.where("text = ''")) is None
    assert language.learn(docs) is not None
