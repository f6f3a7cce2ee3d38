"""Loading extracts, full refreshes, reruns and increments."""

import os
import tempfile
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart import model
from starmart.plans import warehouse
from starmart.session import new_folder
from starmart.sources import staging
from starmart.sources.staging import load_table
from starmart.sources.warehouse import Warehouse


def _write_text(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="starmart-csv-")
    path = os.path.join(folder, "extract.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def test_review_csv_keeps_free_text_whole(spark):
    # Made-up review rows: a comma, doubled quotes, a line break, emoji and edge spaces.
    text = (
        "id,productid,userid,profilename,helpfulnessnumerator,helpfulnessdenominator,score,time,summary,text\n"
        '1,P1,U1,Zoë,1,2,5,1641125030,"Great, really","He said ""wow""\nsecond line 😀 "\n'
        "2,P2,U2,,0,0,,1641125031,Fine,  padded  \n"
    )
    rows = staging.stage_reviews(spark, _write_text(text)).orderBy("id").collect()
    assert rows[0].summary == "Great, really"
    assert rows[0].text == 'He said "wow"\nsecond line 😀 '
    assert rows[0].profilename == "Zoë"
    assert rows[1].score is None and rows[1].profilename is None
    assert rows[1].text == "  padded  "


def test_sales_csv_types_and_booleans(spark):
    header = ",".join(model.columns(model.SALES_DDL))
    line = "7,O1,03/04/2024,Shipped,Merchant,Web,S1,SKU1,Shirt,M,A1,Shipped,2,INR,10.50,Pune,MH,411001.0,IN,TRUE\n"
    row = staging.stage_sales(spark, _write_text(header + "\n" + line)).first()
    assert row.amount == D("10.50") and row.ship_postal_code == D("411001.0") and row.b2b is True
    assert row.date == "03/04/2024"


def test_malformed_csv_stops_the_load(spark):
    header = ",".join(model.columns(model.ECOMM_DDL))
    # Made-up row with text where a price belongs.
    bad = "U1,P1,Books,not-a-price,10,9.00,Card,03/04/2024\n"
    with pytest.raises(Exception):
        staging.stage_ecomm(spark, _write_text(header + "\n" + bad)).collect()


def test_parquet_and_dataframe_sources_bind_by_position(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/staging_ecomm.parquet")
    renamed = raw.toDF(*[f"c{i}" for i in range(len(raw.columns))])
    staged = staging.stage_ecomm(spark, renamed)
    assert staged.columns == model.columns(model.ECOMM_DDL)
    assert staged.exceptAll(load_table(spark, small_dir, "staging_ecomm")).count() == 0
    with pytest.raises(ValueError):
        staging.stage_ecomm(spark, raw.drop("category"))


def _stored(wh: Warehouse):
    return {
        name: sorted((tuple(r) for r in wh.table(layer, name).drop("load_batch").collect()), key=repr)
        for layer, name in warehouse.STORED_TABLES
    }


def test_full_refresh_is_repeatable_and_keys_resolve(spark, small_dir):
    sources = warehouse.source_paths(small_dir)
    first = warehouse.build_warehouse(spark, sources, new_folder(spark, "wh-test"))
    root = new_folder(spark, "wh-test")
    second = warehouse.build_warehouse(spark, sources, root)
    again = warehouse.build_warehouse(spark, sources, root)
    a, b, c = _stored(first), _stored(second), _stored(again)
    for name in a:
        assert a[name] == b[name] == c[name], name
    for fact_name, column, dim_name, dim_key in model.FOREIGN_KEYS:
        fact = warehouse.fact(first, fact_name)
        dim = warehouse.dimension(first, dim_name)
        assert fact.join(dim, fact[column] == dim[dim_key], "left_anti").count() == 0
    for layer, name in warehouse.STORED_TABLES:
        file = pq.read_metadata(first.table(layer, name).inputFiles()[0].removeprefix("file://"))
        assert file.num_row_groups == 0 or file.row_group(0).column(0).compression == "ZSTD", name
    clean = warehouse.fact(first, "fact_sales")
    assert clean.where(F.col("amount").isNull() | F.col("ship_country").isNull()).count() == 0
    for name in ("dim_users", "dim_products", "fact_ecomm_sales"):
        table = first.table(model.TRANSFORMED, name)
        key = table.columns[0]
        assert table.select(key).distinct().count() == table.count()


def test_increment_adds_new_members_once(spark, small_dir):
    wh = Warehouse(spark, new_folder(spark, "inc-test"))
    warehouse.load_fact_ecomm_sales(wh, load_table(spark, small_dir, "staging_ecomm"))
    users_before = {r.user_id: r.user_key for r in warehouse.dimension(wh, "dim_users").collect()}
    max_sales = wh.table(model.TRANSFORMED, "fact_ecomm_sales").agg(F.max("sales_id")).first()[0]
    nxt = load_table(spark, small_dir, "staging_ecomm_next")
    appended = warehouse.apply_purchase_increment(wh, nxt, "next")
    users_after = {r.user_id: r.user_key for r in warehouse.dimension(wh, "dim_users").collect()}
    assert all(users_after[u] == k for u, k in users_before.items())
    assert len(set(users_after.values())) == len(users_after)
    ids = [r.sales_id for r in appended.collect()]
    assert ids and min(ids) > max_sales and len(set(ids)) == len(ids)
    expected = (
        nxt.where("user_id IS NOT NULL AND product_id IS NOT NULL AND payment_method IS NOT NULL")
        .drop("category")
        .join(warehouse.dimension(wh, "dim_products").select("product_id", "category"), "product_id")
        .count()
    )
    assert len(ids) == expected
    total = wh.table(model.TRANSFORMED, "fact_ecomm_sales").count()
    assert warehouse.apply_purchase_increment(wh, nxt, "next").count() == 0
    assert wh.table(model.TRANSFORMED, "fact_ecomm_sales").count() == total


def test_increment_rerun_after_interruption_does_not_double(spark, small_dir):
    wh = Warehouse(spark, new_folder(spark, "inc-test"))
    warehouse.load_fact_ecomm_sales(wh, load_table(spark, small_dir, "staging_ecomm"))
    nxt = load_table(spark, small_dir, "staging_ecomm_next")
    # An interrupted run: dimensions extended, fact batch written, ledger not yet recorded.
    for spec in (model.DIM_USERS, model.DIM_PRODUCTS, model.DIM_PAYMENT_METHODS):
        warehouse.extend_dimension(wh, nxt, spec, "next")
    rerun = warehouse.apply_purchase_increment(wh, nxt, "next")
    fresh = Warehouse(spark, new_folder(spark, "inc-test"))
    warehouse.load_fact_ecomm_sales(fresh, load_table(spark, small_dir, "staging_ecomm"))
    clean = warehouse.apply_purchase_increment(fresh, nxt, "next")
    assert sorted(map(repr, rerun.collect())) == sorted(map(repr, clean.collect()))
    for name in ("dim_users", "dim_products", "dim_payment_methods"):
        assert sorted(map(repr, warehouse.dimension(wh, name).collect())) == sorted(
            map(repr, warehouse.dimension(fresh, name).collect())
        )


def test_warehouse_from_csv_extracts_equals_parquet(spark, small_dir):
    csv_root = tempfile.mkdtemp(prefix="starmart-csv-extracts-")
    sources = {}
    for name in ("staging_ecomm", "staging_reviews", "staging_sales"):
        folder = os.path.join(csv_root, name)
        (
            load_table(spark, small_dir, name)
            .write.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(folder)
        )
        sources[name] = folder
    from_csv = warehouse.build_warehouse(spark, sources, new_folder(spark, "wh-csv"), fmt="csv")
    from_parquet = warehouse.build_warehouse(spark, warehouse.source_paths(small_dir), new_folder(spark, "wh-pq"))
    for layer, name in warehouse.STORED_TABLES:
        got = from_csv.table(layer, name)
        want = from_parquet.table(layer, name)
        if layer == model.RAW:
            # An empty CSV field reads as NULL, so empty texts come back as NULL.
            want = want.select(
                *[
                    F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                    for c, t in want.dtypes
                ]
            )
            assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, name
        else:
            assert got.count() == want.count(), name


def test_increment_with_no_new_members(spark, small_dir):
    wh = Warehouse(spark, new_folder(spark, "inc-test"))
    first = load_table(spark, small_dir, "staging_ecomm")
    warehouse.load_fact_ecomm_sales(wh, first)
    sizes = {n: warehouse.dimension(wh, n).count() for n in ("dim_users", "dim_products", "dim_payment_methods")}
    appended = warehouse.apply_purchase_increment(wh, first, "redelivery").count()
    assert appended == warehouse.fact(wh, "fact_ecomm_sales").count() // 2
    assert sizes == {n: warehouse.dimension(wh, n).count() for n in sizes}


def test_dataframe_source_that_does_not_fit_stops_the_load(spark):
    # Made-up extract with text where the list price belongs.
    bad = spark.createDataFrame(
        [("U1", "P1", "Books", "ten", "10", "9.00", "Card", "03/04/2024")],
        "a string, b string, c string, d string, e string, f string, g string, h string",
    )
    with pytest.raises(Exception):
        staging.stage_ecomm(spark, bad).collect()
