"""Plan shape: pushed filters, pruned columns, no Python in reports, no cartesian products."""

import pytest

from starmart.operators import profile
from starmart.operators.profile import duplicate_rows
from starmart.plans import dashboard, purchases, quality, reviews, sales
from starmart.sources.staging import load_table

REPORT_JOBS = [
    sales.sales_by_category_job,
    sales.cumulative_daily_revenue_job,
    sales.top_cities_by_revenue_job,
    sales.revenue_reconciliation_job,
    sales.order_outcomes_by_category_job,
    purchases.sales_by_payment_method_job,
    purchases.customer_rfm_job,
    purchases.product_sales_and_rating_job,
    purchases.customer_cohorts_job,
    purchases.product_category_history_job,
    reviews.avg_score_by_product_job,
    reviews.average_product_rating_job,
    reviews.reviews_by_month_and_score_job,
    dashboard.dashboard_kpis_job,
    quality.fact_row_counts_job,
    quality.dropped_rows_by_lookup_job,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORT_JOBS, ids=[j.__name__ for j in REPORT_JOBS])
def test_reports_stay_in_the_jvm_without_cartesian_products(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_sales_report_scan_is_pruned_and_filtered(spark, small_dir):
    df = sales.sales_by_category_job(spark, small_dir)
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(fulfilment), IsNotNull(sales_channel)]" in plan
    schema_part = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema_part == (
        "struct<fulfilment:string,sales_channel:string,category:string,amount:decimal(38,2)>"
    )


def test_payment_report_aggregates_before_the_product_join(spark, small_dir):
    df = purchases.sales_by_payment_method_job(spark, small_dir)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join Inner")
    assert join_at != -1
    below_join = plan[join_at:]
    assert "Aggregate [product_id" in below_join


def test_category_history_scans_are_pruned_and_filtered(spark, small_dir):
    plan = plan_text(purchases.product_category_history_job(spark, small_dir))
    scans = plan.count("ReadSchema: ")
    assert scans == 2
    assert plan.count("PushedFilters: [IsNotNull(product_id)]") == 2
    for schema_part in [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]:
        assert schema_part == "struct<product_id:string,category:string,purchase_date:string>"


def test_order_outcomes_scan_reads_only_its_columns(spark, small_dir):
    plan = plan_text(sales.order_outcomes_by_category_job(spark, small_dir))
    schema_part = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema_part == "struct<status:string,fulfilment:string,sales_channel:string,category:string>"


def test_whole_rows_are_grouped_only_after_their_copies_met(spark, small_dir):
    """A task that reads a large file split would otherwise hold all its rows."""
    lines = load_table(spark, small_dir, "staging_ecomm")
    for df in (purchases.distinct_purchases(lines, lines), duplicate_rows(lines, "staging_ecomm")):
        before_shuffle = plan_text(df).rsplit("Exchange hashpartitioning", 1)[1]
        assert "Aggregate" not in before_shuffle


def test_partitions_of_whole_rows_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(profile, "ROWS_PER_TASK", 10)
    assert profile.copies_together(spark.range(1000)).rdd.getNumPartitions() == 100
