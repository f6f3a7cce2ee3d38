"""Top-k search against all scores computed one by one."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import vector_search


@pytest.mark.parametrize("groups", [(10**6, 10**6), (70, 5)])
def test_search_matches_all_scores(spark, monkeypatch, groups):
    monkeypatch.setattr(vector_search, "CANDIDATES_PER_GROUP", groups[0])
    monkeypatch.setattr(vector_search, "QUERIES_PER_GROUP", groups[1])
    rng = random.Random(1)
    rows = [(i, [rng.choice([-1.0, -0.3, 0.0, 0.5, 1.0]) for _ in range(4)]) for i in range(300)]
    rows += [(310, None), (320, [1.0, None, 0.0, 0.0]), (330, [math.nan, 0.0, 0.0, 0.0]), (340, [math.inf, 0.0, 0.0, 0.0]), (350, [1.0, 2.0]), (20, rows[20][1])]
    found = vector_search.search(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect()
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for q, (query_id, a) in enumerate(usable):
        if query_id % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for c, (i, b) in enumerate(usable) if c != q and len(a) == len(b))
            expected += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == sorted(expected)


def test_the_result_can_be_counted_and_narrowed(spark):
    rows = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(60)], "vec_id long, embedding array<float>")
    found = vector_search.search(rows, F.col("vec_id") % 20 == 0)
    assert found.count() == 15
    for column in found.columns:
        assert len(found.select(column).collect()) == 15


def test_large_components_stay_exact():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-(2**28), 2**28, (40, 6))
    best, where = vector_search.top_k(vectors[:5], np.arange(5), vectors, np.arange(40), np.arange(40), 3)
    for q in range(5):
        scores = sorted((-int(sum(int(a) * int(b) for a, b in zip(vectors[q], vectors[c]))), c) for c in range(40) if c != q)[:3]
        assert list(zip((-best[q]).tolist(), where[q].tolist())) == scores


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.search(empty, F.lit(True)).count() == 0
