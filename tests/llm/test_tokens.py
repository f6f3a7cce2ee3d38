"""Encoding against a tokenizer library, decoding as a round trip, and shards read back from disk."""

import glob
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from starmart.llm import byte_pairs, training_order

RANKS = byte_pairs.default_rank_file()
ODD = ["", " ", "\n\n  x", "a" * 5000, "ab" * 777 + "é", "你好 123 !!!", "😀😀" * 50, "it's they'll<|endoftext|>"]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("t", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(RANKS), special_tokens={})


def _random_texts(n):
    rng = random.Random(5)
    return ["".join(rng.choice("ab é😀\n1!t'sTHE") for _ in range(rng.randint(0, 150))) for _ in range(n)]


def test_encoding_matches_the_library_and_decodes_back(spark, library):
    texts = [*ODD, *_random_texts(200), None, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # The encoder's result has a column of this name too.
    docs = docs.withColumn("decoded", F.col("doc_id"))
    rows = byte_pairs.encode_texts(docs, RANKS).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.token_digests(byte_pairs.encode_texts(docs, RANKS)).count() == 0


@pytest.mark.parametrize("count", [1, 2, 3, 17, 1000, 4097])
def test_permutation_hits_every_slot_once(count):
    slots = training_order.permute(np.arange(count), count, key=9)
    assert sorted(slots.tolist()) == list(range(count))
    if count > 100:
        assert slots.tolist() != training_order.permute(np.arange(count), count, key=10).tolist()


def test_shards_hold_every_token_at_its_slot(spark, library, tmp_path):
    texts = [*ODD, *_random_texts(60), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    length, rows = 16, 50
    places = training_order.write_training_order(docs, str(tmp_path / "out"), RANKS, length=length, shard_rows=rows).collect()
    assert sorted(p.slot for p in places) == list(range(len(places)))
    stride, found = 2 * length + 1, {}
    for p in places:
        (file,) = glob.glob(f"{tmp_path}/out/shard={p.shard}/part-*")
        with open(file, "rb") as shard:
            shard.seek(p.offset)
            record = shard.read(stride)
        assert record[-1:] == b"\n" and p.offset == (p.slot - p.shard * rows) * stride
        found[p.slot] = np.frombuffer(record[:-1], "<u2").tolist()
    end = library.n_vocab
    # Documents lie whole and in order over the sequences of a partition, so each one's tokens can be found again.
    tokens = [t for seq in found.values() for t in seq if t != end]
    assert sorted(tokens) == sorted(t for text in texts for t in library.encode_ordinary(text or ""))
    assert {d for p in places for d in p.doc_ids} == set(range(len(texts)))


def test_no_sequences(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert training_order.write_training_order(docs, str(tmp_path / "none"), RANKS).count() == 0
