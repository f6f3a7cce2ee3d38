"""Hard negatives against all scores computed one by one."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import hard_negatives


def _expected(rows):
    usable = [
        (i, [math.floor(256 * float(np.float32(x))) for x in v], label)
        for i, v, label in rows
        if i is not None and v and label is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for a, (anchor, x, label) in enumerate(usable):
        if anchor % 10:
            continue
        scored = sorted(
            (-sum(p * q for p, q in zip(x, y)), i, c, other) for c, (i, y, other) in enumerate(usable) if c != a and len(y) == len(x)
        )
        for positive, positive_id, _, _ in [s for s in scored if s[3] == label][:5]:
            fit = [s for s in scored if s[3] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:5]
            out += [(anchor, positive_id, rank, s[1], -positive, -s[0]) for rank, s in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("groups", [(4096, 65536), (3, 40)])
def test_matches_all_scores(spark, monkeypatch, groups):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_GROUP", groups[0])
    monkeypatch.setattr(hard_negatives, "CANDIDATES_PER_GROUP", groups[1])
    rng = random.Random(1)
    rows = [(i, [rng.choice([-1.0, -0.3, 0.0, 0.5, 1.0]) for _ in range(11)], rng.choice([0, 0, 1, 2])) for i in range(300)]
    rows += [
        (310, None, 1), (320, [1.0, None] + [0.0] * 9, 1), (330, [math.nan] + [0.0] * 10, 1), (340, [math.inf] * 11, 1), (350, rows[0][1], None),
        (None, rows[0][1], 1), (360, [1.0, 2.0], 1), (361, [1.0, 2.0], 1), (362, [0.9, 2.0], 2), (370, [], 1), (380, [0.0] * 11, 2), rows[20], rows[20], rows[21],
    ]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    vectors = vectors.withColumn("row", F.lit("x")).withColumn("width", F.lit(None))
    found = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0)
    got = sorted(map(tuple, found.collect()))
    assert got == _expected(rows)
    assert found.select("negative_id").count() == len(got)


def test_table_scores_are_inner_products():
    rng = np.random.default_rng(2)
    for low, high, width in [(-256, 256, 64), (-1, 1, 3), (0, 1, 8), (-(2**24), 2**24, 17)]:
        anchors, others = rng.integers(low, high, (5, width)), rng.integers(low, high, (90, width))
        bits = int(max(others.max(), -others.min() - 1)).bit_length() + 1
        planes = hard_negatives.packed_planes(others, bits)
        found = np.vstack([s.T for _, s in hard_negatives._scores(anchors, planes)])
        assert (found == anchors @ others.T).all()


def test_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine(empty, F.lit(True)).count() == 0


def test_the_result_can_be_counted_and_narrowed(spark):
    rows = spark.createDataFrame([(i, [float(i % 7), 1.0], i % 2) for i in range(60)], "vec_id long, embedding array<float>, label int")
    found = hard_negatives.mine(rows, F.col("vec_id") % 20 == 0)
    count = found.count()
    assert count
    for column in found.columns:
        assert len(found.select(column).collect()) == count
