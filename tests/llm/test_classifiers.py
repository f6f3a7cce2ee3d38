"""Language, quality and toxicity on small texts made up for these tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import language, quality, toxicity
from starmart.llm.common import class_sample

WORDS = {"xa": "ba be bi bo bu bra bre bri".split(), "yo": "zok zek wuk wik vok vek zuk".split()}
DOCS = "doc_id long, text string, lang string, score string"


def _sentence(rng, lang, n):
    return " ".join("".join(rng.choices(WORDS[lang], k=2)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return [(i, _sentence(rng, lang := ("xa", "yo")[i % 2], rng.randint(3, 120)), lang, "clash") for i in range(120)]


def test_language_of_unseen_and_odd_texts(spark, texts):
    docs = spark.createDataFrame(texts, DOCS)
    net = language.learn(docs.where("doc_id < 80"))
    odd = [(900, None, None, ""), (901, "", "xa", ""), (902, "123 !?\n", "xa", ""), (903, texts[0][1] * 300, "xa", ""), (None, texts[1][1], None, "")]
    found = language.identify(docs.where("doc_id >= 80").unionByName(spark.createDataFrame(odd * 2, DOCS)), net)
    assert found.columns == ["doc_id", "text", "lang", "score", "lang_pred"]
    rows = found.collect()
    assert len(rows) == 50
    for r in rows:
        expected = "und" if r.doc_id in (900, 901, 902) else "yo" if r.doc_id is None else r.lang
        assert r.lang_pred == expected and 0 <= r.score <= 1


def test_language_without_labels_or_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    assert language.learn(empty) is None
    assert language.identify(empty, None).count() == 0


def test_copies_do_not_fill_the_sample(spark, texts):
    docs = spark.createDataFrame(texts, DOCS).select("text", "lang")
    # The text with the lowest hash is in every sample.
    first = docs.where("lang = 'xa'").orderBy(F.pmod(F.xxhash64("text"), F.lit(1 << 30))).limit(1)
    copies = first.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(200)))).drop("n")
    found = [tuple(r) for r in class_sample(copies.unionByName(docs), "lang", 20, "text").collect()]
    assert len(found) == len(set(found)) and tuple(first.first()) in found
    assert all(8 <= sum(lang == x for _, lang in found) <= 40 for x in WORDS)


def test_windows_cover_every_byte():
    texts = [b"", b"a" * 256, b"b" * 257, b"c"]
    data = np.frombuffer(b"".join(texts), np.uint8)
    flat, per_text, filled = language.windows(data, np.cumsum([0, *map(len, texts)]))
    assert per_text.tolist() == [1, 1, 2, 1] and filled.tolist() == [0, 256, 256, 1, 1]
    assert bytes(flat[flat > 0]) == b"".join(texts)


def test_quality_separates_clean_from_garbled(spark, texts):
    def garbled(t):
        return " ".join(w + "$$%%" for w in t.split())

    rows = [(i, t if i % 3 else garbled(t)) for i, t, _, _ in texts] + [(None, "ba"), (500, None), (501, ""), (7, texts[7][1])]
    labels = [(i, int(i % 3 > 0)) for i in range(80)] + [(3, 0), (None, 1), (9, None), (10, 5)]
    scored = quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, label int"))
    found = scored.collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in found if r.doc_id is not None and 80 <= r.doc_id < 500)


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "ba")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    assert [r.score for r in quality.score_quality(docs, none).collect()] == [0.5]
    assert quality.score_quality(docs.limit(0), none).count() == 0


def test_discriminant_matches_gaussian_densities():
    rng = np.random.default_rng(0)
    a, b = rng.normal(0, 1, (500, 2)), rng.normal(1, 2, (300, 2))
    model = quality.fit({k: (len(x), x.sum(axis=0), x.T @ x) for k, x in enumerate((a, b))}, shrinkage=0)
    x = rng.normal(0, 2, (50, 2))

    def density(p, own):
        lean = 2 / (2 + len(own))
        pooled = (len(a) * np.cov(a.T, bias=True) + len(b) * np.cov(b.T, bias=True)) / 800
        c = (1 - lean) * np.cov(own.T, bias=True) + lean * pooled + 1e-4 * np.eye(2)
        o = p - own.mean(axis=0)
        return len(own) / 800 * np.exp(-0.5 * np.einsum("ni,ij,nj->n", o, np.linalg.inv(c), o)) / np.sqrt(np.linalg.det(c))

    assert np.allclose(model.score(x), density(x, b) / (density(x, a) + density(x, b)))


def test_toxicity_from_lexicons_and_mined_words(spark, texts):
    # "grumpelwort" is an invented insult that only labelled texts can teach.
    def insulting(i, t):
        return t + (" you stupid idiot" if i % 2 else " grumpelworte grumpelworti")

    rows = [(i, insulting(i, t) if i % 3 == 0 else t) for i, t, _, _ in texts * 4]
    rows = [(n, t) for n, (_, t) in enumerate(rows)]
    docs = spark.createDataFrame([*rows, (None, None), (9000, ""), (3, rows[3][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, label int")
    found = toxicity.score_toxicity(docs, toxicity.learn(docs, labels)).collect()
    assert len(found) == len(rows) + 3 and all(0 <= r.score <= 1 for r in found)
    assert all(r.predicted == int(r.doc_id is not None and r.doc_id % 3 == 0 and r.doc_id < 9000) for r in found)


def test_phrases_of_address_need_no_insult():
    evidence = toxicity.Evidence(toxicity.mine_lexicons([]))
    found = {t: evidence.counts(t)[5] for t in ("Oh, shut up!", "drop dead and get lost", "you moron, get lost", "shut the door, lost one")}
    assert list(found.values()) == [1, 2, 2, 0]


def test_every_voter_has_its_evidence():
    # Insults made up for this test.
    evidence = toxicity.Evidence(toxicity.mine_lexicons([]))
    names = [name for name, _, _ in toxicity.VOTERS]

    def toxic_votes(text):
        ballot = toxicity.votes(np.array([evidence.counts(text)], float))[0]
        return {name for name, vote in zip(names, ballot) if vote > 0}

    assert toxic_votes("Du bist ein Trottel und ein Versager") == {"insults: de", "address in other languages"}
    assert toxic_votes("espèce de crétin, pauvre abruti") == {"insults: fr", "address in other languages"}
    assert toxic_votes("eres un payaso patético") == {"insults: es", "address in other languages"}
    assert toxic_votes("scum SCUM scum!") == {"insults used again", "insults shouted"}
    assert toxic_votes("a stupid thing") == toxic_votes("WHAT a fine day!") == toxic_votes("") == toxic_votes(None) == set()
    assert toxic_votes("a fine day " * 100_000 + "you idiot, you moron") == {"English insults", "English address"}


def test_label_model_matches_gaussian_densities_and_finds_the_hidden_label():
    rng = np.random.default_rng(5)
    hidden = rng.random(2000) < 0.3
    # Two voters of 90% accuracy, and three that repeat one another at 70%.
    good = [np.where(rng.random(2000) < 0.9, hidden, ~hidden) for _ in range(2)]
    weak = np.where(rng.random(2000) < 0.7, hidden, ~hidden)
    ballot = np.stack([*good, weak, weak, weak], axis=1) * 2.0 - 1
    model = toxicity.LabelModel.fit(ballot)
    covariance = np.linalg.inv(model.precision)

    def density(vote, mean):
        off = vote - mean
        return np.exp(-0.5 * off @ np.linalg.solve(covariance, off))

    for vote in np.unique(ballot, axis=0):
        clean, toxic = (density(vote, m) for m in model.means)
        odds = toxic / clean * np.exp(model.log_odds)
        assert np.isclose(model.posterior(vote[None])[0], odds / (1 + odds))


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "you are a stupid idiot, moron"), (2, "a fine day")], "doc_id long, text string")
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert [r.predicted for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()] == [1, 0]
