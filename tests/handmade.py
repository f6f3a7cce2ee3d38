"""A hand-sized warehouse input whose results are worked out by hand.

All rows are made up for the tests.  They hold an exact duplicate purchase,
a product under two categories, a NULL user, a NULL price, a two-line order,
a group whose amounts are all NULL, a NULL order id, a NULL lookup key, a
NULL score, an unknown product and an unknown user.
"""

from decimal import Decimal as D

from starmart import model

ECOMM = [
    ("u1", "p1", "Books", None, None, D("90.00"), "Card", "03/04/2024"),
    ("u1", "p1", "Books", None, None, D("90.00"), "Card", "03/04/2024"),
    ("u2", "p2", "Toys", None, None, D("50.00"), "Cash", "5/4/2024"),
    ("u3", "p2", "Games", None, None, D("20.00"), "Card", "29/02/2024"),
    (None, "p3", "Home", None, None, D("10.00"), "Cash", "01/01/2024"),
    ("u2", "p3", "Home", None, None, None, "Wallet", None),
]


def _sale(orderid, date, status, fulfilment, channel, category, qty, amount, city, country):
    return (
        None, orderid, date, status, fulfilment, channel, None, None, category, None, None, None,
        None if qty is None else D(qty), None, None if amount is None else D(amount), city, None, None, country, None,
    )


SALES = [
    _sale("o1", "03/04/2024", "Shipped", "Merchant", "Web", "Shirt", "1", "10.50", "Pune", "IN"),
    _sale("o1", "03/04/2024", "Shipped", "Merchant", "Web", "Shirt", "2", "20.00", "PUNE", "IN"),
    _sale("o2", "3/6/2024", "Cancelled", "Platform", "Web", "Hat", None, None, None, None),
    _sale(None, "03/04/2024", None, "Platform", "Store", None, "1", "4.50", "Pune", "IN"),
    _sale("o3", "03/07/2024", "Shipped", None, "Web", "Shirt", "1", "99.00", "Pune", "IN"),
]


def _review(id_, product, user, score):
    return (D(id_), product, user, None, None, None, None if score is None else D(score), None, None, None)


REVIEWS = [
    _review(1, "p1", "u1", 5),
    _review(2, "p1", "u2", 4),
    _review(3, "p1", "u3", 4),
    _review(4, "p2", "u1", 2),
    _review(5, "p3", "u1", None),
    _review(6, "p9", "u1", 1),
    _review(7, "p1", "u9", 1),
]


def frames(spark):
    """(staging_ecomm, staging_reviews, staging_sales) as typed DataFrames."""
    return (
        spark.createDataFrame(ECOMM, model.schema(model.ECOMM_DDL)),
        spark.createDataFrame(REVIEWS, model.schema(model.REVIEWS_DDL)),
        spark.createDataFrame(SALES, model.schema(model.SALES_DDL)),
    )
