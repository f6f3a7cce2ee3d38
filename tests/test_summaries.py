"""Reports from partial sums equal those from whole facts, and only new rows are summed."""

from starmart import model
from starmart.plans import refresh, summaries, warehouse
from starmart.session import new_folder
from starmart.sources.staging import load_table


def _rows(df):
    return sorted((r.report, str(r.subject), None if r.value is None else round(r.value, 6)) for r in df.collect())


def test_sums_follow_every_change(spark, small_dir):
    wh = warehouse.build_warehouse(spark, {n: load_table(spark, small_dir, n) for n in model.STAGING}, new_folder(spark, "sums-test"))
    assert summaries.update_summaries(wh) == {"fact_sales": 1, "fact_ecomm_sales": 1, "fact_reviews": 1}
    before = _rows(summaries.current_reports(wh))
    assert before == _rows(refresh.stored_reports(wh))
    warehouse.apply_purchase_increment(wh, load_table(spark, small_dir, "staging_ecomm_next"), "next")
    refresh.add_late_reviews(wh, "next")
    assert summaries.update_summaries(wh) == {"fact_sales": 0, "fact_ecomm_sales": 1, "fact_reviews": 1}
    assert _rows(summaries.current_reports(wh)) == _rows(refresh.stored_reports(wh)) != before
    refresh.apply_sales_report(wh, load_table(spark, small_dir, "staging_sales_next"), "next")
    assert summaries.update_summaries(wh)["fact_sales"] == len(wh.parts(model.TRANSFORMED, "fact_sales")) > 1
    line = wh.table(model.RAW, model.SALES_LINES).where("fulfilment is not null and sales_channel is not null").limit(1).drop("sales_id")
    refresh.apply_sales_report(wh, line.selectExpr("* except (amount)", "cast(7 as decimal(38,2)) as amount").select(*line.columns), "one")
    assert summaries.update_summaries(wh) == {"fact_sales": 1, "fact_ecomm_sales": 0, "fact_reviews": 0}
    assert _rows(summaries.current_reports(wh)) == _rows(refresh.stored_reports(wh))
    wh.restore(1)
    summaries.update_summaries(wh)
    assert _rows(summaries.current_reports(wh)) == before
