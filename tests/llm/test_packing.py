"""Packing against the tokenizer library's own ids, and the laws every packing keeps."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import packing

FILE = packing.default_tokenizer_file()
ODD = [
    "", " ", "\n\n  x", "a" * 3000, "It's they'll  <|endoftext|>  y", "ÀÉ é ́x ΣΑΣ İ", "你好 123 !!!", "😀😀" * 50,
    "a\x1cb !\x1c! \x85 \t tab wide\r\nline", "word " * 900,
]


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(FILE)
    found.encode_special_tokens = True
    return found


def _random_texts(n):
    rng = random.Random(3)
    return ["".join(rng.choice("ab é́Σ\n1!t'sTHE ") for _ in range(rng.randint(0, 400))) for _ in range(n)]


@pytest.mark.parametrize("stretch", [7, 10**6])
def test_words_encode_as_the_whole_text_does(library, monkeypatch, stretch):
    monkeypatch.setattr(packing, "_TEXT_CHARS", stretch)
    monkeypatch.setattr(packing, "_REMEMBERED_CHARS", 500)
    encoder = packing.WordEncoder(FILE)
    for text in [*ODD, *_random_texts(150)]:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("open_windows", [3, 4096])
def test_every_token_lies_in_one_full_sequence(spark, library, monkeypatch, open_windows):
    monkeypatch.setattr(packing, "_OPEN_WINDOWS", open_windows)
    texts = [*ODD, *_random_texts(200), None, None]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id")], "doc_id long, text string").repartition(2)
    # Names that the result has too, and a column that is not asked for.
    docs = docs.withColumn("ids", F.lit(1)).withColumn("start", F.lit("x"))
    windows, found = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, FILE, length=64).collect():
        windows[r.sequence_id].append((r["offset"], r["length"]))
        found[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.length, r.doc_tokens))
    for pieces in windows.values():
        assert [o for o, _ in sorted(pieces)] == np.cumsum([0, *[n for _, n in sorted(pieces)]])[:-1].tolist()
        total = sum(n for _, n in pieces)
        assert 0 < total <= 64 and total & (total - 1) == 0
    for doc_id, text in [*enumerate(texts), (None, "no id")]:
        tokens = [*library.encode(text or "", add_special_tokens=False).ids, packing.END]
        pieces = sorted(found.pop(doc_id))
        assert sum((p[1] for p in pieces), []) == tokens
        assert [p[0] for p in pieces] == np.cumsum([0, *[p[2] for p in pieces]])[:-1].tolist()
        assert {p[3] for p in pieces} == {len(tokens)}
    assert not found


def test_documents_go_where_the_sum_of_squares_stays_smallest():
    rng = random.Random(4)
    windows, levels = packing.Windows(12), defaultdict(int)
    for doc in range(400):
        size = rng.choice([2, 3, 5, 7])

        def squares(level):
            after = dict(levels)
            if level:
                after[level] -= 1
            if level + size < 12:
                after[level + size] = after.get(level + size, 0) + 1
            return sum(n * n for n in after.values()), -level

        level = min((h for h in range(13 - size) if not h or levels[h]), key=squares)
        if level:
            levels[level] -= 1
        if level + size < 12:
            levels[level + size] += 1
        windows.add((doc, size), np.zeros(size, np.int64))
        assert [len(w) for w in windows.open[1:]] == [levels[h] for h in range(1, 12)]


def test_no_documents(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
