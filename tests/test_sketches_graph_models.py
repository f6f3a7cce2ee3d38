"""Sketches, connected components and models against exact or held-out answers."""

import random

import duckdb
import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from starmart.operators import components
from starmart.operators.components import connected_components
from starmart.operators.sketches import heavy_hitters
from starmart.plans import graph, models, purchases, sales
from starmart.operators.star import sales_rows
from starmart.sources.staging import load_table


def test_heavy_hitters_match_exact_counts(spark, medium_dir):
    staging = load_table(spark, medium_dir, "staging_ecomm")
    found = {r.product_id: r.estimated_rows for r in purchases.approx_top_products(staging).collect()}
    exact = dict(
        duckdb.sql(
            f"SELECT product_id, count(*) FROM '{medium_dir}/staging_ecomm.parquet' "
            "WHERE product_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    n = sum(exact.values())
    for product, count in exact.items():
        if count >= 0.011 * n:
            assert product in found
        if count < 0.009 * n:
            assert product not in found
    for product, estimate in found.items():
        assert abs(estimate - exact[product]) <= 0.001 * n


def test_heavy_hitters_with_a_dominant_value_and_tiny_counters(spark):
    # Made-up values: one value holds a third of the rows, the rest are spread thin.
    values = ["hot"] * 3000 + [f"v{i % 900}" for i in range(6000)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "x string").repartition(7)
    found = {r.x: r.estimated_rows for r in heavy_hitters(df, "x", 0.2, counters=50).collect()}
    assert set(found) == {"hot"}
    assert 3000 - 9000 / 51 <= found["hot"] <= 3000


def test_approx_distinct_within_bounds(spark, medium_dir):
    staging = load_table(spark, medium_dir, "staging_ecomm")
    estimate = purchases.approx_total_customers(staging).first()[0]
    exact = purchases.total_customers(staging).first()[0]
    assert abs(estimate - exact) <= 0.02 * exact
    per_category = purchases.approx_distinct_products_by_category(staging).collect()
    exact_rows = dict(
        duckdb.sql(
            f"SELECT category, count(DISTINCT product_id) FROM '{medium_dir}/staging_ecomm.parquet' GROUP BY 1"
        ).fetchall()
    )
    for row in per_category:
        assert abs(row.estimated_products - exact_rows[row.category]) <= 0.05 * max(exact_rows[row.category], 1)


def test_approx_median_rank_bound(spark, medium_dir):
    rows = sales_rows(load_table(spark, medium_dir, "staging_sales"))
    medians = sales.approx_median_amount_by_category(rows).collect()
    amounts = {}
    for r in rows.select("category", "amount").collect():
        amounts.setdefault(r.category, []).append(r.amount)
    for row in medians:
        values = sorted(amounts[row.category])
        assert row.lines == len(values)
        assert row.median_amount in values
        lo = values.index(row.median_amount)
        hi = len(values) - 1 - values[::-1].index(row.median_amount)
        middle = len(values) / 2
        assert lo - 0.01 * len(values) - 1 <= middle <= hi + 0.01 * len(values) + 1


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    # Made-up graph: a chain, a star, a lone self-loop and a long path.
    pairs = [("a", "b"), ("b", "c"), ("x", "y"), ("x", "z"), ("x", "w"), ("q", "q")]
    pairs += [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(40)]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.node: r.label for r in connected_components(edges).collect()}
    assert got == _union_find(pairs)


def test_components_match_union_find_on_random_graphs(spark):
    # Made-up random graphs: sparse forests, a dense tangle, and ids whose order
    # runs against the path so labels must travel the whole way.
    rng = random.Random(7)
    graphs = [
        [(f"n{rng.randrange(300):03d}", f"n{rng.randrange(300):03d}") for _ in range(200)],
        [(f"m{rng.randrange(40):02d}", f"m{rng.randrange(40):02d}") for _ in range(400)],
        [(f"r{99 - i:02d}", f"r{98 - i:02d}") for i in range(99)],
    ]
    for pairs in graphs:
        edges = spark.createDataFrame(pairs, "src string, dst string")
        got = {r.node: r.label for r in connected_components(edges).collect()}
        assert got == _union_find(pairs)


def test_components_send_only_few_rows_whole(spark, monkeypatch):
    # Made-up graph: long paths, whose rounds move many nodes.
    pairs = [(f"p{i:04d}", f"p{i + 1:04d}") for i in range(300) if i % 50]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    sent = []
    broadcast = components.F.broadcast
    monkeypatch.setattr(components.F, "broadcast", lambda rows: sent.append(rows.count()) or broadcast(rows))
    monkeypatch.setattr(components, "_BROADCAST_ROWS", 100)
    assert {r.node: r.label for r in connected_components(edges).collect()} == _union_find(pairs)
    assert sent and max(sent) <= 100


def test_user_product_components_on_real_tables(spark, small_dir):
    ecomm = load_table(spark, small_dir, "staging_ecomm")
    reviews = load_table(spark, small_dir, "staging_reviews")
    result = {(r.node_kind, r.node_id): r.component for r in graph.user_product_components(ecomm, reviews).collect()}
    pairs = []
    for df, u, p in ((ecomm, "user_id", "product_id"), (reviews, "userid", "productid")):
        for r in df.select(u, p).collect():
            if r[0] is not None:
                pairs.append((("0", r[0]), ("0", r[0])))
            if r[1] is not None:
                pairs.append((("1", r[1]), ("1", r[1])))
            if r[0] is not None and r[1] is not None:
                pairs.append((("0", r[0]), ("1", r[1])))
    expected = _union_find(pairs)
    kinds = {"0": "user", "1": "product"}
    assert len(result) == len(expected)
    for (kind, node), root in expected.items():
        assert result[(kinds[kind], node)] == root[1]


@pytest.fixture(scope="module")
def reviews_pdf(spark, medium_dir):
    staging = load_table(spark, medium_dir, "staging_reviews")
    pdf = staging.where("score IS NOT NULL").select("id", "userid", "productid", "score").distinct().toPandas()
    pdf["score"] = pdf["score"].astype(float)
    pdf["held"] = pdf["id"].astype(int) % 5 == 0
    return staging, pdf


def test_rating_prediction_beats_the_mean(spark, reviews_pdf):
    staging, pdf = reviews_pdf
    predictions = models.rating_prediction(staging).toPandas()
    held = pdf[pdf.held].merge(predictions[["id", "predicted_score"]], on="id")
    assert len(held) == int(pdf.held.sum())
    assert predictions.predicted_score.between(1, 5).all()
    mean = pdf[~pdf.held].score.mean()
    rmse = np.sqrt(((held.score - held.predicted_score) ** 2).mean())
    baseline = np.sqrt(((held.score - mean) ** 2).mean())
    assert rmse < baseline


def test_review_score_from_text_beats_the_mode(spark, medium_dir):
    staging = load_table(spark, medium_dir, "staging_reviews")
    predictions = models.review_score_from_text(staging).toPandas()
    truth = staging.where("score IS NOT NULL AND text IS NOT NULL").select("id", "score").distinct().toPandas()
    truth["score"] = truth["score"].astype(int)
    held = truth[truth.id.astype(int) % 5 == 0].merge(predictions, on="id")
    assert len(held) == int((truth.id.astype(int) % 5 == 0).sum())
    assert held.predicted_score.between(1, 5).all()
    mode = truth[truth.id.astype(int) % 5 != 0].score.mode()[0]
    assert (held.score - held.predicted_score).abs().mean() <= 0.8 * (held.score - mode).abs().mean()


def test_customer_segments_cover_every_customer(spark, small_dir):
    staging = load_table(spark, small_dir, "staging_ecomm")
    segments = models.customer_segments(staging)
    assert segments.count() == purchases.customer_rfm(staging).count()
    assert segments.select(F.countDistinct("segment")).first()[0] >= 2


def test_saved_review_scorer_scores_new_reviews(spark, small_dir):
    scored = {r.id: r.predicted_score for r in models.review_score_from_text_job(spark, small_dir).collect()}
    kept = PipelineModel.load(models.review_scorer_path(spark))
    again = models.score_reviews(kept, load_table(spark, small_dir, "staging_reviews")).collect()
    assert scored and all(r.predicted_score == scored[r.id] for r in again if r.id in scored)
