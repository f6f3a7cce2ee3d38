"""The warehouse rules on a hand-sized input, checked against results worked out by hand."""

import datetime
from decimal import Decimal as D

import pytest

import handmade
from starmart import model
from starmart.operators import star
from starmart.operators.profile import null_profile, orphans, table_row_counts, uniqueness
from starmart.plans import dashboard, purchases, quality, reviews, sales


@pytest.fixture(scope="module")
def tables(spark):
    return handmade.frames(spark)


@pytest.fixture(scope="module")
def dims(tables):
    ecomm, _, staging_sales = tables
    return {
        "users": star.build_dimension(ecomm, model.DIM_USERS),
        "products": star.build_dimension(ecomm, model.DIM_PRODUCTS),
        "payments": star.build_dimension(ecomm, model.DIM_PAYMENT_METHODS),
        "channels": star.build_dimension(staging_sales, model.DIM_SALES_CHANNEL),
        "fulfillment": star.build_dimension(staging_sales, model.DIM_FULFILLMENT),
    }


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_dimensions(dims):
    assert rows(dims["users"]) == sorted([(1, None), (2, "u1"), (3, "u2"), (4, "u3")], key=repr)
    assert rows(dims["products"]) == sorted(
        [(1, "p1", "Books"), (2, "p2", "Games"), (3, "p2", "Toys"), (4, "p3", "Home")], key=repr
    )
    assert dims["payments"].count() == 3
    assert dims["channels"].count() == 2
    assert rows(dims["fulfillment"].select("fulfillment")) == sorted([(None,), ("Merchant",), ("Platform",)], key=repr)


def test_facts(tables, dims):
    ecomm, staging_reviews, staging_sales = tables
    purchases_fact = star.build_fact_ecomm_sales(ecomm, dims["users"], dims["products"], dims["payments"])
    sales_fact = star.build_fact_sales(staging_sales, dims["fulfillment"], dims["channels"])
    reviews_fact = star.build_fact_reviews(staging_reviews, dims["products"], dims["users"])
    assert purchases_fact.count() == 7
    assert sales_fact.count() == 4
    assert reviews_fact.count() == 6
    assert sorted(r.sales_id for r in purchases_fact.collect()) == list(range(1, 8))
    dates = {r.purchase_date for r in purchases_fact.collect()}
    assert datetime.date(2024, 4, 3) in dates and datetime.date(2024, 2, 29) in dates
    march = sales_fact.where("orderid = 'o1'").select("date").distinct().collect()
    assert march == [(datetime.date(2024, 3, 4),)]


def test_sales_reports(tables):
    _, _, staging_sales = tables
    cleaned = star.sales_rows(staging_sales)
    literal = star.sales_rows(staging_sales, clean=False)
    assert dict(rows(sales.sales_by_category(cleaned))) == {"Shirt": D("30.50"), "Hat": D("0.00"), None: D("4.50")}
    assert dict(rows(sales.sales_by_category(literal)))["Hat"] is None
    assert rows(sales.total_revenue(cleaned)) == [(D("35.00"),)]
    assert rows(sales.total_orders(cleaned)) == [(3,)]
    assert rows(sales.average_order_value(cleaned))[0][0] == pytest.approx(35 / 3)
    assert dict(rows(sales.sales_by_region(cleaned))) == {"Pune": D("15.00"), "PUNE": D("20.00"), None: D("0.00")}
    assert dict(rows(sales.sales_trend(cleaned))) == {
        datetime.date(2024, 3, 4): D("35.00"),
        datetime.date(2024, 3, 6): D("0.00"),
    }
    outcomes = {r[0]: r[1:] for r in rows(sales.order_outcomes_by_category(cleaned))}
    assert outcomes == {"Shirt": (2, 0, 0, 0.0, 0.0), "Hat": (1, 1, 0, 1.0, 0.0), None: (1, 0, 0, 0.0, 0.0)}


def test_purchase_and_review_reports(tables):
    ecomm, staging_reviews, _ = tables
    assert dict(rows(purchases.sales_by_payment_method(ecomm))) == {
        "Card": D("220.00"),
        "Cash": D("100.00"),
        "Wallet": None,
    }
    averages = dict(rows(reviews.avg_score_by_product(staging_reviews, ecomm)))
    assert averages == {"p1": pytest.approx(13 / 3), "p2": pytest.approx(2.0)}
    assert rows(purchases.total_customers(ecomm)) == [(3,)]
    assert rows(purchases.total_products_sold(ecomm)) == [(7,)]
    assert rows(reviews.average_product_rating(staging_reviews, ecomm))[0][0] == pytest.approx(3.4)


def test_dashboard_matches_single_kpis(tables):
    ecomm, staging_reviews, staging_sales = tables
    kpis = dashboard.dashboard_kpis(ecomm, staging_reviews, staging_sales).first()
    assert kpis.total_revenue == D("35.00") and kpis.total_orders == 3
    assert kpis.total_customers == 3 and kpis.total_products_sold == 7
    assert kpis.average_product_rating == pytest.approx(3.4)


def test_checks(spark, tables, dims):
    ecomm, staging_reviews, staging_sales = tables
    loaded = star.build_fact_sales(staging_sales, dims["fulfillment"], dims["channels"])
    profile = null_profile(loaded, model.SALES_PROFILE_COLUMNS, total=True).first()
    assert tuple(profile) == (4, 1, 1, 1, 1, 1)
    assert tuple(quality.null_profile_staging_ecomm(ecomm).first()) == (1, 0, 1)
    counts = dict(rows(table_row_counts({"e": ecomm, "r": staging_reviews, "s": staging_sales})))
    assert counts == {"e": 6, "r": 7, "s": 5}
    assert tuple(uniqueness(dims["users"], "user_id").first()) == (3, 3)
    assert tuple(uniqueness(dims["products"], "product_id").first()) == (3, 4)
    assert tuple(uniqueness(dims["payments"], "payment_method").first()) == (3, 3)
    fact = star.build_fact_ecomm_sales(ecomm, dims["users"], dims["products"], dims["payments"], with_keys=False)
    assert orphans(fact, dims["users"], "user_key").first()[0] == 0
    without_u1 = dims["users"].where("user_id IS NULL OR user_id <> 'u1'")
    assert orphans(fact, without_u1, "user_key").first()[0] == 2
    by_fact = dict(rows(quality.fact_row_counts(ecomm, staging_reviews, staging_sales)))
    assert by_fact == {"fact_ecomm_sales": 7, "fact_sales": 4, "fact_reviews": 6}


def test_empty_inputs(spark):
    empty_sales = spark.createDataFrame([], model.schema(model.SALES_DDL))
    empty_ecomm = spark.createDataFrame([], model.schema(model.ECOMM_DDL))
    empty_reviews = spark.createDataFrame([], model.schema(model.REVIEWS_DDL))
    rows_ = star.sales_rows(empty_sales)
    assert rows(sales.total_revenue(rows_)) == [(None,)]
    assert rows(sales.sales_by_category(rows_)) == []
    assert tuple(null_profile(rows_, model.SALES_PROFILE_COLUMNS, total=True).first()) == (0, None, None, None, None, None)
    assert rows(reviews.average_product_rating(empty_reviews, empty_ecomm)) == [(None,)]
    assert rows(purchases.total_products_sold(empty_ecomm)) == [(0,)]


def test_orders_all_null(spark):
    # Made-up lines: amounts present but no order ids.
    lines = [handmade._sale(None, "03/04/2024", "Shipped", "Merchant", "Web", "Shirt", "1", "5.00", "Pune", "IN")] * 2
    rows_ = star.sales_rows(spark.createDataFrame(lines, model.schema(model.SALES_DDL)))
    assert rows(sales.total_orders(rows_)) == [(0,)]
    assert rows(sales.average_order_value(rows_)) == [(None,)]


def test_purchase_rows_fan_out_by_category(tables):
    ecomm, _, _ = tables
    rows_ = star.purchase_rows(ecomm).select("user_id", "product_id", "category", "final_price").collect()
    assert len(rows_) == 7
    p2 = sorted((r.user_id, r.category) for r in rows_ if r.product_id == "p2")
    assert p2 == [("u2", "Games"), ("u2", "Toys"), ("u3", "Games"), ("u3", "Toys")]


def test_product_category_history(spark):
    # Made-up purchase lines: a re-filed product, a respelled category, a NULL
    # category, a NULL product, an invalid date and a copy re-delivered later.
    ddl = model.STAGING["staging_ecomm"]
    first = spark.createDataFrame(
        [
            ("u1", "p1", "Books", None, None, D("9.00"), "Card", "03/04/2024"),
            ("u1", "p1", "Books", None, None, D("9.00"), "Card", "7/4/2024"),
            ("u2", "p2", None, None, None, D("5.00"), "Cash", "31/02/2024"),
            ("u3", None, "Toys", None, None, D("1.00"), "Cash", "01/01/2024"),
        ],
        ddl,
    )
    later = spark.createDataFrame(
        [
            ("u1", "p1", "Books", None, None, D("9.00"), "Card", "7/4/2024"),
            ("u4", "p1", "books ", None, None, D("9.00"), "Card", "10/05/2024"),
            ("u2", "p2", None, None, None, D("5.00"), "Cash", "02/06/2024"),
        ],
        ddl,
    )
    got = rows(purchases.product_category_history([("first", first), ("later", later)]))
    day = datetime.date
    assert got == sorted(
        [
            ("p1", "first", 1, "Books", 2, day(2024, 4, 3), day(2024, 4, 7), True),
            ("p2", "first", 1, None, 1, None, None, True),
            ("p1", "later", 2, "Books", 1, day(2024, 4, 7), day(2024, 4, 7), False),
            ("p1", "later", 2, "books ", 1, day(2024, 5, 10), day(2024, 5, 10), True),
            ("p2", "later", 2, None, 1, day(2024, 6, 2), day(2024, 6, 2), False),
        ],
        key=repr,
    )


def test_reviews_by_month_and_score(spark):
    # Made-up reviews: a re-delivered copy, a NULL score, a NULL time, and
    # times on both sides of a month boundary (2024-01-31 23:59:59 and 2024-02-01 00:00:00 UTC).
    jan_end, feb_start = D(1706745599), D(1706745600)
    staged = spark.createDataFrame(
        [
            (D(1), "p1", "u1", None, None, None, D(5), jan_end, None, None),
            (D(1), "p1", "u1", None, None, None, D(5), jan_end, None, None),
            (D(2), "p1", "u2", None, None, None, D(4), jan_end, None, None),
            (D(3), "p2", "u1", None, None, None, None, jan_end, None, None),
            (D(4), "p2", "u2", None, None, None, D(5), feb_start, None, None),
            (D(5), "p2", "u3", None, None, None, D(1), None, None, None),
        ],
        model.STAGING["staging_reviews"],
    )
    jan, feb = datetime.date(2024, 1, 1), datetime.date(2024, 2, 1)
    got = {(r.month, r.score): (r.reviews, r.share_of_month) for r in reviews.reviews_by_month_and_score(staged).collect()}
    assert got == {
        (jan, D(5)): (1, pytest.approx(1 / 3)),
        (jan, D(4)): (1, pytest.approx(1 / 3)),
        (jan, None): (1, pytest.approx(1 / 3)),
        (feb, D(5)): (1, 1.0),
    }
