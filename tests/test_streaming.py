"""Streams in several micro-batches, restarted from their checkpoints, equal the batch answers."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from oracle import compare, data_dir
from starmart.plans import reviews, sales, warehouse
from starmart.operators.star import sales_rows
from starmart.sources.staging import load_table
from starmart.streaming import jobs


def split_into_files(table: str, folder_from: str, parts: int, out_dir: str | None = None, order_by: str | None = None) -> list[str]:
    """Write one staging table as a folder of ``parts`` Parquet files, one per future micro-batch."""
    data = pq.read_table(os.path.join(folder_from, f"{table}.parquet"))
    if order_by:
        data = data.sort_by([(order_by, "descending")])
    out_dir = os.path.join(out_dir or tempfile.mkdtemp(prefix="starmart-stream-in-"), f"{table}.parquet")
    os.makedirs(out_dir)
    size = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * size, size), path)
        paths.append(path)
    return paths


def folder_of_table(part: str) -> str:
    return os.path.dirname(os.path.dirname(part))


def test_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.streaming_payment_totals(spark, str(tmp_path), *folders())


def folders():
    base = tempfile.mkdtemp(prefix="starmart-stream-")
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def test_sales_by_category_over_many_batches(spark, small_dir):
    source = folder_of_table(split_into_files("staging_sales", small_dir, 5)[0])
    result = jobs.streaming_sales_by_category(spark, source, *folders(), max_files_per_trigger=1)
    assert compare(result, small_dir, jobs.STREAMING_SALES_BY_CATEGORY_SQL) is None


def test_restart_from_checkpoint_finishes_the_stream(spark, small_dir):
    staging_dir = tempfile.mkdtemp(prefix="starmart-stream-all-")
    paths = split_into_files("staging_sales", small_dir, 4, staging_dir)
    source = tempfile.mkdtemp(prefix="starmart-stream-in-")
    arriving = os.path.join(source, "staging_sales.parquet")
    os.mkdir(arriving)
    out, checkpoint = folders()
    for path in paths[:2]:
        os.link(path, os.path.join(arriving, os.path.basename(path)))
    jobs.streaming_sales_by_category(spark, source, out, checkpoint, max_files_per_trigger=1)
    for path in paths[2:]:
        os.link(path, os.path.join(arriving, os.path.basename(path)))
    result = jobs.streaming_sales_by_category(spark, source, out, checkpoint, max_files_per_trigger=1)
    assert compare(result, small_dir, jobs.STREAMING_SALES_BY_CATEGORY_SQL) is None
    totals = {r.category: r.total_sales for r in result.collect()}
    batch = {r.category: r.total_sales for r in sales.sales_by_category(sales_rows(load_table(spark, small_dir, "staging_sales"))).collect()}
    assert totals == batch


@pytest.mark.parametrize(
    "table,job,query",
    [
        ("staging_ecomm", jobs.streaming_payment_totals, jobs.STREAMING_PAYMENT_TOTALS_SQL),
        ("staging_ecomm", jobs.streaming_dim_users_growth, jobs.STREAMING_DIM_USERS_GROWTH_SQL),
        ("staging_reviews", jobs.streaming_daily_review_stats, jobs.STREAMING_DAILY_REVIEW_STATS_SQL),
        ("staging_reviews", jobs.streaming_review_dedup, jobs.STREAMING_REVIEW_DEDUP_SQL),
    ],
    ids=["payments", "users", "daily", "dedup"],
)
def test_streams_equal_batch_answers_out_of_order(spark, small_dir, table, job, query):
    order = "time" if table == "staging_reviews" else "purchase_date"
    source = folder_of_table(split_into_files(table, small_dir, 4, order_by=order)[0])
    result = job(spark, source, *folders(), max_files_per_trigger=1)
    assert compare(result, small_dir, query) is None


def test_daily_stats_equal_batch_volume(spark, small_dir):
    source = folder_of_table(split_into_files("staging_reviews", small_dir, 3)[0])
    streamed = jobs.streaming_daily_review_stats(spark, source, *folders(), max_files_per_trigger=1)
    batch = reviews.daily_review_volume(load_table(spark, small_dir, "staging_reviews")).select("day", "reviews", "average_score")
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))


def test_watermarked_days_are_final_and_bounded(spark, small_dir):
    source = folder_of_table(split_into_files("staging_reviews", small_dir, 4)[0])
    result = jobs.streaming_daily_ratings_watermarked(spark, source, *folders(), max_files_per_trigger=1)
    days = result.collect()
    assert len({r.day for r in days}) == len(days)
    batch = {r.day: r.reviews for r in reviews.daily_review_volume(load_table(spark, small_dir, "staging_reviews")).collect()}
    for r in days:
        assert 0 < r.reviews <= batch[r.day]


def test_streamed_increment_invariants(spark, small_dir):
    source = folder_of_table(split_into_files("staging_ecomm_next", small_dir, 3)[0])
    base = tempfile.mkdtemp(prefix="starmart-stream-inc-")
    initial = load_table(spark, small_dir, "staging_ecomm")
    result = jobs.streaming_purchase_increment(
        spark, initial, source, os.path.join(base, "wh"), os.path.join(base, "ck"), max_files_per_trigger=1
    ).collect()
    ids = [r.sales_id for r in result]
    assert len(ids) == len(set(ids))
    nxt = load_table(spark, small_dir, "staging_ecomm_next")
    listed = {
        (r.product_id, r.category)
        for r in initial.unionByName(nxt).select("product_id", "category").distinct().collect()
    }
    assert all((r.product_id, r.category) in listed for r in result)
    eligible = nxt.where("user_id IS NOT NULL AND product_id IS NOT NULL AND payment_method IS NOT NULL").count()
    assert len(result) >= eligible

    single = tempfile.mkdtemp(prefix="starmart-stream-inc-")
    one_batch = jobs.streaming_purchase_increment(
        spark, initial, data_dir("sf0.001"), os.path.join(single, "wh"), os.path.join(single, "ck")
    ).drop("sales_id")
    batch_wh = tempfile.mkdtemp(prefix="starmart-inc-")
    from starmart.sources.warehouse import Warehouse

    wh = Warehouse(spark, batch_wh)
    warehouse.load_fact_ecomm_sales(wh, initial)
    batch = warehouse.apply_purchase_increment(wh, nxt, "next").drop("sales_id")
    assert sorted(map(repr, one_batch.collect())) == sorted(map(repr, batch.collect()))


def test_streamed_increment_restart_matches_uninterrupted_run(spark, small_dir):
    parts = split_into_files("staging_ecomm_next", small_dir, 3)
    initial = load_table(spark, small_dir, "staging_ecomm")

    whole = tempfile.mkdtemp(prefix="starmart-stream-inc-")
    uninterrupted = jobs.streaming_purchase_increment(
        spark, initial, folder_of_table(parts[0]), os.path.join(whole, "wh"), os.path.join(whole, "ck"),
        max_files_per_trigger=1,
    )
    expected = sorted(map(repr, uninterrupted.collect()))

    base = tempfile.mkdtemp(prefix="starmart-stream-inc-")
    source = tempfile.mkdtemp(prefix="starmart-stream-in-")
    arriving = os.path.join(source, "staging_ecomm_next.parquet")
    os.mkdir(arriving)
    root, checkpoint = os.path.join(base, "wh"), os.path.join(base, "ck")
    for path in parts[:2]:
        os.link(path, os.path.join(arriving, os.path.basename(path)))
    jobs.streaming_purchase_increment(spark, initial, source, root, checkpoint, max_files_per_trigger=1)
    os.link(parts[2], os.path.join(arriving, os.path.basename(parts[2])))
    resumed = jobs.streaming_purchase_increment(spark, initial, source, root, checkpoint, max_files_per_trigger=1)
    assert sorted(map(repr, resumed.collect())) == expected


def test_streams_over_an_empty_folder_return_no_rows(spark):
    empty = tempfile.mkdtemp(prefix="starmart-stream-empty-")
    for table in ("staging_sales", "staging_ecomm", "staging_reviews"):
        os.mkdir(os.path.join(empty, f"{table}.parquet"))
    assert jobs.streaming_sales_by_category(spark, empty, *folders()).count() == 0
    assert jobs.streaming_payment_totals(spark, empty, *folders()).count() == 0
    assert jobs.streaming_daily_review_stats(spark, empty, *folders()).count() == 0
    assert jobs.streaming_dim_users_growth(spark, empty, *folders()).count() == 0
    assert jobs.streaming_review_dedup(spark, empty, *folders()).count() == 0
    assert jobs.streaming_daily_ratings_watermarked(spark, empty, *folders()).count() == 0
