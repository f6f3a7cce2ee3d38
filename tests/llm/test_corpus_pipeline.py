"""The whole pipeline over documents made up here, with repeated, odd and missing values."""

import hashlib
import random

import corpus_pipeline


def _text(rng, words=60):
    return " ".join("".join(rng.choices("ba be bi bo bu bra bre bri".split(), k=3)) for _ in range(words))


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(4)
    item = _text(rng, 30)
    clean = [_text(rng) for _ in range(40)]
    rows = [(i, t + "\nsite menu", "xa", "a", 1, "kept") for i, t in enumerate(clean)]
    rows += [(100, rows[3][1] + " end", "xa", "b", 1, "near copy"), (101, clean[5] + " " + item, "xa", "b", 1, "leak")]
    rows += [(102, "12 34", "xa", "b", 1, "no letters"), (103, None, None, None, None, None), (0, rows[0][1], "xa", "a", 1, "repeated")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    seen = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        seen = stage(spark, seen, str(tmp_path))
        assert seen.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in seen.collect()) == list(enumerate(clean))
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in tokens) == list(range(40)) and all(r.n_tokens for r in tokens)
    assert all(r.decoded_sha256 == hashlib.sha256(clean[r.doc_id].encode()).hexdigest() for r in tokens)


def test_documents_without_any_language_are_kept(spark, tmp_path):
    rows = [(1, "ba be", None), (2, "12 34", None), (3, None, None), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_identified_languages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
