"""Changes of the whole warehouse: current together or not at all, readable afterwards, and undone."""

import os
from concurrent.futures import ThreadPoolExecutor

import handmade
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart import model
from starmart.plans import refresh, warehouse
from starmart.session import new_folder
from starmart.sources.staging import load_table
from starmart.sources.warehouse import ChangedMeanwhile, Warehouse


def _contents(wh):
    return {f"{layer}.{name}": sorted(map(tuple, wh.table(layer, name).collect()), key=repr) for layer, name in warehouse.STORED_TABLES}


def _folders(wh):
    root = wh.root.removeprefix("file:")
    return {f"{layer}/{t}/{f}" for layer in (model.RAW, model.TRANSFORMED) for t in os.listdir(f"{root}/{layer}") for f in os.listdir(f"{root}/{layer}/{t}")}


@pytest.fixture(scope="module")
def loaded(spark):
    ecomm, reviews, sales = handmade.frames(spark)
    sources = {"staging_ecomm": ecomm, "staging_reviews": reviews, "staging_sales": sales}
    return warehouse.build_warehouse(spark, sources, new_folder(spark, "versions-test")), sources


def test_a_load_that_fails_late_leaves_every_table(spark, loaded):
    wh, sources = loaded
    before, version, folders = _contents(wh), wh.version, _folders(wh)
    # Made up: a score that its column cannot hold; every date can be read.
    bad = {**sources, "staging_reviews": sources["staging_reviews"].withColumn("score", F.lit(4.5))}
    with pytest.raises(PySparkException):
        refresh.load_strictly(spark, {**bad, "staging_ecomm": sources["staging_ecomm"].limit(1)}, wh.root)
    assert _contents(wh) == before and wh.version == version and _folders(wh) == folders


@pytest.mark.parametrize("step", ["extend_dimension", "_land_report", "_split_lines", "_store_lines"])
def test_a_refresh_stopped_at_any_step_leaves_every_table(spark, loaded, small_dir, monkeypatch, step):
    wh, _ = loaded
    before, version = _contents(wh), wh.version

    def stopped(*args, **kwargs):
        raise KeyboardInterrupt

    monkeypatch.setattr(refresh, step, stopped)
    with pytest.raises(KeyboardInterrupt):
        refresh.apply_later_extracts(wh, load_table(spark, small_dir, "staging_ecomm_next"), load_table(spark, small_dir, "staging_sales_next"), "next")
    assert _contents(wh) == before and wh.version == version and not wh.applied("next", "purchase_increment")


def test_a_refresh_is_one_version_and_can_be_undone(spark, loaded, small_dir):
    wh, _ = loaded
    before, version = _contents(wh), wh.version
    refresh.apply_later_extracts(wh, load_table(spark, small_dir, "staging_ecomm_next"), load_table(spark, small_dir, "staging_sales_next"), "next")
    after = _contents(wh)
    assert wh.version == version + 1 and after != before and _contents(wh.at(version)) == before
    for name in model.DIMENSION_DDL:
        assert set(before[f"{model.TRANSFORMED}.{name}"]) <= set(after[f"{model.TRANSFORMED}.{name}"])
    assert wh.restore(version) == version + 2
    assert _contents(wh) == before and _contents(wh.at(version + 1)) == after and not wh.applied("next", "purchase_increment")
    # What only the undone version used may go; nothing that is current is named.
    unused = wh.superseded_folders(wh.version)
    assert unused and not set(unused) & set(wh._folders(wh.version))


def test_writers_do_not_overwrite_each_other(spark):
    root = new_folder(spark, "versions-test")
    one, other = Warehouse(spark, root), Warehouse(spark, root)
    row = spark.createDataFrame([(1,)], "n int")
    with pytest.raises(ChangedMeanwhile):
        with one.change():
            one.replace("raw_data", "a", row)
            other.replace("raw_data", "b", row)
    assert not other.exists("raw_data", "a") and other.table("raw_data", "b").count() == 1
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: one.replace("raw_data", f"t{i}", row), range(8)))
    assert all(other.exists("raw_data", f"t{i}") for i in range(8))
    with pytest.raises(ValueError):
        one.at().append("raw_data", "b", row)


def test_a_one_line_report_rewrites_one_part(spark, small_dir):
    wh = Warehouse(spark, new_folder(spark, "parts-test"))
    warehouse.load_fact_sales(wh, warehouse.stage(wh, "staging_sales", load_table(spark, small_dir, "staging_sales")))
    keys = {r.index_col: r.sales_id for r in wh.table(model.TRANSFORMED, model.SALES_LINE_KEYS).orderBy(F.desc("sales_id")).collect()}
    refresh.apply_sales_report(wh, load_table(spark, small_dir, "staging_sales_next"), "next")
    lines = {r.index_col: r for r in wh.table(model.RAW, model.SALES_LINES).collect()}
    assert all(lines[i].sales_id == key for i, key in keys.items())
    entering = [r.sales_id for r in lines.values() if r.fulfilment is not None and r.sales_channel is not None]
    facts = {r.sales_id: r for r in warehouse.fact(wh, "fact_sales").collect()}
    assert sorted(entering) == sorted(facts) and len(facts) == warehouse.fact(wh, "fact_sales").count()
    parts, line = wh.parts(model.TRANSFORMED, "fact_sales"), next(r for r in lines.values() if r.sales_id in facts)
    # Made up: one line gets a new status, another is stated as it was.
    other = next(r for r in lines.values() if r.index_col != line.index_col)
    report = wh.table(model.RAW, model.SALES_LINES).where(F.col("index_col").isin(line.index_col, other.index_col)).drop("sales_id")
    refresh.apply_sales_report(wh, report.withColumn("status", F.when(F.col("index_col") == line.index_col, "Lost").otherwise(F.col("status"))), "one")
    now = wh.parts(model.TRANSFORMED, "fact_sales")
    assert len(parts) > 1 and sum(parts[p] != now[p] for p in parts) == 1
    changed = {r.sales_id: r for r in warehouse.fact(wh, "fact_sales").collect()}
    assert changed.pop(line.sales_id).status == "Lost" and changed == {k: r for k, r in facts.items() if k != line.sales_id}
