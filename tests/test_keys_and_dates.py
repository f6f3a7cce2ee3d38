"""Dense keys and date parsing."""

import datetime

import pytest
from pyspark.sql import functions as F

from starmart import model
from starmart.functions.dates import parse_day_first, parse_month_first, unix_seconds_to_utc_date
from starmart.operators.keys import DIGEST, row_digests, with_dense_key
from starmart.sources.staging import load_table


def test_dense_keys_cover_one_to_n_with_duplicates_and_nulls(spark):
    data = [(i % 7 if i % 5 else None, f"v{i % 3}") for i in range(200)]
    df = spark.createDataFrame(data, "a int, b string")
    keyed = with_dense_key(df, "k", ["a", "b"])
    keys = sorted(r.k for r in keyed.collect())
    assert keys == list(range(1, 201))
    assert keyed.drop("k").exceptAll(df).count() == 0 and df.exceptAll(keyed.drop("k")).count() == 0


def test_dense_keys_do_not_depend_on_partitioning(spark, small_dir):
    staging = load_table(spark, small_dir, "staging_ecomm")
    first = with_dense_key(staging, "row_key", staging.columns)
    second = with_dense_key(staging.repartition(5).sortWithinPartitions("price"), "row_key", staging.columns, partitions=3)
    joined = first.alias("x").join(second.alias("y"), "row_key")
    same = F.lit(True)
    for c in staging.columns:
        same = same & F.col(f"x.{c}").eqNullSafe(F.col(f"y.{c}"))
    assert joined.where(~same).count() == 0
    assert joined.count() == staging.count()


def test_keys_start_where_asked(spark):
    df = spark.createDataFrame([("x",), ("y",)], "v string")
    assert sorted(r.k for r in with_dense_key(df, "k", ["v"], start=11).collect()) == [11, 12]


TEXTS = {
    "03/04/2024": (datetime.date(2024, 4, 3), datetime.date(2024, 3, 4)),
    "3/4/2024": (datetime.date(2024, 4, 3), datetime.date(2024, 3, 4)),
    "29/02/2024": (datetime.date(2024, 2, 29), None),
    "31/02/2024": (None, None),
    "03-04-2024": (None, None),
    "03/04/24": (None, None),
    "": (None, None),
    " 03/04/2024": (None, None),
    "03/04/2024 ": (None, None),
    "12/03/20234": (None, None),
    "1/13/2024": (None, datetime.date(2024, 1, 13)),
    None: (None, None),
}


def test_lenient_parsing(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = {r.t: (r.d, r.m) for r in df.select("t", parse_day_first("t").alias("d"), parse_month_first("t").alias("m")).collect()}
    assert got == TEXTS


def test_strict_parsing_stops_on_bad_text(spark):
    good = spark.createDataFrame([("03/04/2024",), (None,)], "t string")
    assert good.select(parse_day_first("t", strict=True).alias("d")).count() == 2
    bad = spark.createDataFrame([("03/04/2024",), ("31/02/2024",)], "t string")
    with pytest.raises(Exception, match="invalid date text"):
        bad.select(parse_day_first("t", strict=True).alias("d")).collect()


def test_unix_seconds_to_utc_day(spark):
    df = spark.createDataFrame([(0,), (86399,), (86400,), (1641125030,)], "s long").select(
        F.col("s").cast("decimal(38,0)").alias("s")
    )
    days = [r.d for r in df.select(unix_seconds_to_utc_date("s").alias("d")).collect()]
    assert days == [datetime.date(1970, 1, 1), datetime.date(1970, 1, 1), datetime.date(1970, 1, 2), datetime.date(2022, 1, 2)]


def test_declared_schema_types(spark, small_dir):
    assert [t for _, t in load_table(spark, small_dir, "staging_sales").dtypes][-3:] == ["decimal(38,1)", "string", "boolean"]
    assert model.columns(model.FACT_SALES_DDL)[0] == "sales_id"


def test_dense_keys_on_empty_input(spark):
    empty = spark.createDataFrame([], "a string, b int")
    keyed = with_dense_key(empty, "k", ["a", "b"])
    assert keyed.columns == ["k", "a", "b"] and keyed.count() == 0


def test_copies_holding_a_third_of_rows_are_spread_across_partitions(spark):
    from starmart.operators.keys import COPY_ID, copy_ids

    # Made-up rows: one row repeated 3000 times among 6000 distinct rows.
    rows = [("same", 0)] * 3000 + [(f"v{i:05d}", i) for i in range(6000)]
    df = spark.createDataFrame(rows, "a string, b int").repartition(6)
    keyed = with_dense_key(copy_ids(df), "k", ["a", "b"], partitions=8, tiebreak=COPY_ID)
    assert keyed.columns == ["k", "a", "b"]
    assert sorted(r.k for r in keyed.collect()) == list(range(1, 9001))
    written = spark.read.parquet(*keyed.inputFiles())
    sizes = [r["count"] for r in written.groupBy("_part").count().collect()]
    assert max(sizes) < 2 * 9000 / 8


def test_strict_parsing_of_the_purchase_extract_stops_on_its_bad_dates(spark, small_dir):
    from starmart.plans.warehouse import parse_date_day_first, parse_date_month_first

    ecomm = load_table(spark, small_dir, "staging_ecomm")
    assert parse_date_day_first(ecomm).where("parsed_date IS NULL AND purchase_date IS NOT NULL").count() > 0
    with pytest.raises(Exception, match="invalid date text"):
        parse_date_day_first(ecomm, strict=True).collect()
    with pytest.raises(Exception, match="invalid date text"):
        parse_date_month_first(load_table(spark, small_dir, "staging_sales"), strict=True).collect()


def test_digests_are_short_and_sort_like_their_text(spark):
    rows = row_digests(spark.range(50), ["id"]).withColumn("text", F.md5(F.concat(F.lit("v"), F.col("id").cast("string"))))
    found = sorted((bytes(r[DIGEST]), r.text) for r in rows.collect())
    assert all(len(digest) == 16 for digest, _ in found)
    assert [text for _, text in found] == sorted(text for _, text in found)


def test_keys_by_digest_follow_the_digests(spark):
    rows = spark.range(50).withColumn("text", F.concat(F.lit("t"), F.col("id").cast("string")))
    keyed = with_dense_key(rows, "key", ["id", "text"], partitions=4, tiebreak="id", by_digest=True)
    ranked = [r.text for r in row_digests(rows, ["id", "text"]).orderBy(DIGEST).collect()]
    assert keyed.columns == ["key", "text"] and [tuple(r) for r in keyed.orderBy("key").collect()] == list(enumerate(ranked, 1))
