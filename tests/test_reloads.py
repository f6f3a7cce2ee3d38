"""Reloading a warehouse: refreshes, increments, interrupted runs, empty tables and misfit values."""

import glob

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart import model
from starmart.plans import warehouse
from starmart.session import new_folder, shared_dir
from starmart.sources import staging
from starmart.sources.staging import load_table
from starmart.sources.warehouse import Warehouse


def _sources(spark, folder):
    return {n: load_table(spark, folder, n) for n in model.STAGING}


def test_refresh_forgets_earlier_increments(spark, small_dir):
    root, nxt = new_folder(spark, "reload-test"), load_table(spark, small_dir, "staging_ecomm_next")
    wh = warehouse.build_warehouse(spark, _sources(spark, small_dir), root)
    first = warehouse.fact(wh, "fact_ecomm_sales").count()
    added = warehouse.apply_purchase_increment(wh, nxt, "next").count()
    wh.publish()
    assert spark.sql("SELECT count(*) FROM transformed_data.fact_ecomm_sales").first()[0] == first + added
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        warehouse.build_warehouse(spark, _sources(spark, small_dir), root)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert warehouse.fact(wh, "fact_ecomm_sales").count() == first
    assert warehouse.apply_purchase_increment(wh, nxt, "next").count() == added > 0


def test_interrupted_batch_keeps_its_keys(spark, small_dir):
    wh = Warehouse(spark, new_folder(spark, "reload-test"))
    warehouse.load_fact_ecomm_sales(wh, load_table(spark, small_dir, "staging_ecomm"))
    nxt = load_table(spark, small_dir, "staging_ecomm_next")
    for spec in (model.DIM_USERS, model.DIM_PRODUCTS, model.DIM_PAYMENT_METHODS):
        warehouse.extend_dimension(wh, nxt, spec, "a")
    # Extract "b" is made up: the same purchases by users nobody has seen.
    warehouse.apply_purchase_increment(wh, nxt.withColumn("user_id", F.concat(F.lit("B"), "user_id")), "b")
    warehouse.apply_purchase_increment(wh, nxt, "a")
    fact = warehouse.fact(wh, "fact_ecomm_sales")
    for spec in (model.DIM_USERS, model.DIM_PRODUCTS, model.DIM_PAYMENT_METHODS):
        members = warehouse.dimension(wh, spec.name)
        assert members.select(spec.key).distinct().count() == members.select(*spec.natural).distinct().count() == members.count()
        assert fact.join(members, spec.key, "left_anti").count() == 0


def test_tables_may_stay_empty(spark, small_dir):
    sources = _sources(spark, small_dir)
    sources["staging_reviews"] = sources["staging_reviews"].withColumn("productid", F.lit("never sold"))
    sources["staging_sales"] = sources["staging_sales"].limit(0)
    wh = warehouse.build_warehouse(spark, sources, new_folder(spark, "reload-test"))
    counts = {r.table_name: r.total_rows for r in warehouse.stored_row_counts(wh).collect()}
    assert counts["fact_reviews"] == counts["fact_sales"] == counts["dim_fulfillment"] == 0 < counts["fact_ecomm_sales"]
    assert warehouse.fact(wh, "fact_reviews").limit(5).collect() == []


def test_loads_leave_no_intermediate_keys(spark, small_dir):
    def left():
        return set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/dense-keys-*"))

    before = left()
    wh = warehouse.build_warehouse(spark, _sources(spark, small_dir), new_folder(spark, "reload-test"))
    warehouse.apply_purchase_increment(wh, load_table(spark, small_dir, "staging_ecomm_next"), "next")
    assert left() == before


def test_strict_dates_stop_a_full_load(spark, odd_dir):
    with pytest.raises(PySparkException):
        warehouse.build_warehouse(spark, _sources(spark, odd_dir), new_folder(spark, "reload-test"), strict_dates=True)


# Prices and discounts made up to fit, or just not fit, decimal(38,2) and decimal(38,0).
@pytest.mark.parametrize("price,discount,fits", [("12.30", "10", True), ("12.3400", "10.0", True), ("12.345", "10", False), ("12.30", "10.6", False)])
def test_misfit_decimals_stop_the_load(spark, tmp_path, price, discount, fits):
    path = tmp_path / "purchases.csv"
    path.write_text(f"user_id,product_id,category,price,discount,final_price,payment_method,purchase_date\nu,p,c,{price},{discount},1.00,UPI,1/2/2023\n")
    text = spark.read.option("header", True).csv(str(path))
    numbers = text.withColumns({c: F.col(c).cast("decimal(20,6)") for c in ("price", "discount")})
    numbers.write.parquet(str(tmp_path / "purchases.parquet"))
    for source in (str(path), str(tmp_path / "purchases.parquet"), text, numbers, numbers.withColumn("price", F.col("price").cast("double"))):
        if fits:
            row = staging.stage_ecomm(spark, source).first()
            assert float(row.price) == float(price) and row.discount == 10
        else:
            with pytest.raises(PySparkException):
                staging.stage_ecomm(spark, source).collect()
