"""Spans of active customers, and one period for every purchase and review."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from starmart.plans import activity, periods
from starmart.session import new_folder
from starmart.sources.staging import load_table
from starmart.sources.warehouse import Warehouse


def test_any_span_is_counted_from_the_stored_gaps(spark, small_dir):
    purchases = load_table(spark, small_dir, "staging_ecomm")
    gaps = activity.activity_gaps(purchases).cache()
    bought = purchases.select("user_id", activity.parse_day_first("purchase_date").alias("day")).dropna().distinct().collect()
    for start, days in [(date(2022, 1, 1), 1), (date(2023, 2, 27), 5), (date(2023, 5, 1), 200), (date(2020, 1, 1), 3000), (date(2030, 1, 1), 9)]:
        end = start + timedelta(days - 1)
        expected = len({r.user_id for r in bought if start <= r.day <= end})
        assert activity.active_between(gaps, str(start), str(end)).first().customers == expected


def test_each_purchase_and_review_has_one_period(spark, odd_dir):
    purchases = periods.dated_purchases(load_table(spark, odd_dir, "staging_ecomm"), load_table(spark, odd_dir, "staging_ecomm_next"))
    stored = periods.store_periods(Warehouse(spark, new_folder(spark, "periods-test")), purchases)
    assert stored.select("period_key").distinct().count() == stored.count()
    keyed = periods.with_period_key(purchases, stored, "product_id", "purchase_date").join(stored.drop("category", "product_id"), "period_key")
    assert keyed.count() == purchases.count()
    assert keyed.where("purchase_date < valid_from or purchase_date > valid_to").count() == 0
    revenue = periods.period_report(stored, purchases, load_table(spark, odd_dir, "staging_reviews")).agg(F.sum("revenue")).first()[0]
    assert revenue == purchases.agg(F.sum("final_price")).first()[0]
