"""Later extracts, strict loads and forecasts: reruns, interruptions and quality."""

import os
from datetime import date

import handmade
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from starmart import model
from starmart.plans import forecasts, refresh, warehouse
from starmart.session import new_folder
from starmart.sources.staging import load_table
from starmart.sources.warehouse import Warehouse


def _sources(spark, folder):
    return {n: load_table(spark, folder, n) for n in model.STAGING}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_later_extracts_apply_once_and_have_sql_names(spark, small_dir):
    wh = warehouse.build_warehouse(spark, _sources(spark, small_dir), new_folder(spark, "refresh-test"))
    later = load_table(spark, small_dir, "staging_ecomm_next"), load_table(spark, small_dir, "staging_sales_next")
    reviews = warehouse.fact(wh, "fact_reviews")
    earlier = _rows(reviews)
    refresh.apply_later_extracts(wh, *later, "next")
    once = _rows(refresh.stored_reports(wh))
    refresh.apply_later_extracts(wh, *later, "next")
    assert _rows(refresh.stored_reports(wh)) == once
    now = warehouse.fact(wh, "fact_reviews")
    assert now.select("review_id").distinct().count() == now.count() > len(earlier)
    assert set(earlier) <= set(_rows(now))
    wh.publish()
    for layer, name in warehouse.STORED_TABLES:
        assert spark.table(f"{layer}.{name}").count() == wh.table(layer, name).count()
    # A refresh starts over, and the same extracts apply to it again.
    warehouse.build_warehouse(spark, _sources(spark, small_dir), wh.root)
    refresh.apply_later_extracts(wh, *later, "next")
    assert _rows(refresh.stored_reports(wh)) == once


def test_reviews_matched_through_several_extracts_enter_once(spark, small_dir):
    wh = warehouse.build_warehouse(spark, _sources(spark, small_dir), new_folder(spark, "refresh-test"))
    later = load_table(spark, small_dir, "staging_ecomm_next")
    half = F.pmod(F.xxhash64("user_id", "product_id"), F.lit(2))
    for batch, part in (("a", later.where(half == 0)), ("b", later.where(half == 1))):
        warehouse.apply_purchase_increment(wh, part, batch)
    refresh.add_late_reviews(wh, "b")
    refresh.add_late_reviews(wh, "a")
    got = warehouse.fact(wh, "fact_reviews")
    products, users = warehouse.dimension(wh, "dim_products"), warehouse.dimension(wh, "dim_users")
    full = refresh.star.build_fact_reviews(load_table(spark, small_dir, "staging_reviews"), products, users, with_keys=False)
    assert _rows(got.drop("review_id")) == _rows(full)


def test_corrections_replace_whole_lines_in_order_of_arrival(spark):
    # Made up: line 1 is reported three times, line 2 loses its channel, line 3 is new.
    def report(*lines):
        columns = model.columns(model.SALES_DDL)
        rows = [tuple({"fulfilment": "Merchant", **line}.get(c) for c in columns) for line in lines]
        return spark.createDataFrame(rows, model.schema(model.SALES_DDL))

    D = handmade.D
    wh = Warehouse(spark, new_folder(spark, "refresh-test"))
    first = report(*[dict(index_col=D(i), sales_channel="Web", status="Pending", amount=D("5.00")) for i in (1, 1, 2)])
    warehouse.load_fact_sales(wh, warehouse.stage(wh, "staging_sales", first))
    refresh.apply_sales_report(wh, report(dict(index_col=D(1), sales_channel="Store", status="Shipped"), dict(index_col=D(2))), "monday")
    second = report(dict(index_col=D(1), sales_channel="Web", status="Returned"), dict(index_col=D(3), sales_channel="Web"))
    result = refresh.apply_sales_report(wh, second, "tuesday")
    got = [tuple(r) for r in result.select("index_col", "status", "sales_channel", "amount").orderBy("index_col").collect()]
    assert got == [(D(1), "Returned", "Web", D("0.00")), (D(3), None, "Web", D("0.00"))]
    assert warehouse.fact(wh, "fact_sales").count() == 2
    channels = {r.sales_channel: r.channel_key for r in warehouse.dimension(wh, "dim_sales_channel").collect()}
    assert channels["Web"] == 1 and len(set(channels.values())) == len(channels) == 3


def test_first_corrections_write_the_lines_once(spark, small_dir):
    wh = Warehouse(spark, new_folder(spark, "refresh-test"))
    warehouse.load_fact_sales(wh, warehouse.stage(wh, "staging_sales", load_table(spark, small_dir, "staging_sales")))
    refresh.apply_sales_report(wh, load_table(spark, small_dir, "staging_sales_next"), "next")
    assert len(os.listdir(f"{wh.root.removeprefix('file:')}/{model.RAW}/{model.SALES_LINES}")) == 1
    keys = [r.sales_id for r in warehouse.fact(wh, "fact_sales").select("sales_id").collect()]
    assert len(set(keys)) == len(keys)


def test_strict_load_replaces_all_tables_or_none(spark, small_dir):
    root = new_folder(spark, "strict-test")
    ecomm, reviews, sales = handmade.frames(spark)
    clean = {"staging_ecomm": ecomm, "staging_reviews": reviews, "staging_sales": sales}
    assert {r.loaded for r in refresh.load_strictly(spark, clean, root).collect()} == {True}
    wh = Warehouse(spark, root)
    before = _rows(warehouse.stored_row_counts(wh))
    assert before == _rows(warehouse.stored_row_counts(warehouse.build_warehouse(spark, clean, new_folder(spark, "strict-test"))))
    refused = refresh.load_strictly(spark, _sources(spark, small_dir), root).collect()
    assert {r.loaded for r in refused} == {False} and sum(r.unreadable_dates for r in refused) > 0
    assert _rows(warehouse.stored_row_counts(wh)) == before


def test_repurchase_chances_beat_the_overall_share(spark, medium_dir):
    ecomm, path = load_table(spark, medium_dir, "staging_ecomm"), new_folder(spark, "repurchase-test")
    rows = forecasts.repurchase_prediction(ecomm, path).collect()
    assert len({r.user_id for r in rows}) == len(rows)
    share = sum(r.bought_again for r in rows) / len(rows)
    error = sum((r.probability - r.bought_again) ** 2 for r in rows) / len(rows)
    assert 0 < share < 1 and error < 0.97 * share * (1 - share)
    today = forecasts.customer_habits(ecomm, date(2024, 12, 31))
    scored = forecasts.score_customers(PipelineModel.load(path), today)
    assert scored.where("probability between 0 and 1").count() == today.count() >= len(rows)
    assert forecasts.repurchase_prediction(ecomm.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["small_dir", "medium_dir", "odd_dir"])
def test_sales_forecast_beats_the_mean(spark, request, scale):
    sales = refresh.star.sales_rows(load_table(spark, request.getfixturevalue(scale), "staging_sales"))
    rows = forecasts.sales_forecast(sales).orderBy("date").collect()
    held, later = rows[:56], rows[56:]
    assert len(later) == 56 and all(r.actual is None and r.forecast >= 0 for r in later)
    assert (rows[-1].date - rows[0].date).days == 111
    history = sales.where(F.col("date") < held[0].date)
    first, total = history.agg(F.min("date"), F.sum("amount")).first()
    mean = float(total) / (held[0].date - first).days
    assert sum((r.forecast - float(r.actual)) ** 2 for r in held) < sum((mean - float(r.actual)) ** 2 for r in held)


def test_sales_forecast_without_history(spark, small_dir):
    sales = refresh.star.sales_rows(load_table(spark, small_dir, "staging_sales"))
    assert forecasts.sales_forecast(sales.limit(0)).collect() == []
    with pytest.raises(ValueError):
        forecasts.sales_forecast(sales.where(F.col("date") >= F.lit(date(2024, 12, 1))))


def test_lines_of_a_part_meet_in_several_tasks(spark):
    """A whole part of wide lines would not fit the memory of one task; all that is known of one line still meets."""
    lines = spark.range(4000).select((F.col("id") % 2000).alias("index_col"), F.lit(None).cast("long").alias("_own"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        met = refresh._sliced(lines, 1).select("index_col", F.spark_partition_id().alias("task")).distinct().collect()
    finally:
        spark.conf.set(merging, before)
    assert len(met) == 2000 and len({r.task for r in met}) > 1


def test_tasks_that_bring_lines_together_grow_with_the_parts(spark):
    """Merged into fewer tasks, wide lines would spill where they are sorted."""
    lines = spark.range(4000).select((F.col("id") % 2000).alias("index_col"), F.lit(None).cast("long").alias("_own"))
    met = refresh._sliced(lines, 3).select("index_col", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(met) == 2000 and len({r.task for r in met}) == 3 * refresh.SLICES
