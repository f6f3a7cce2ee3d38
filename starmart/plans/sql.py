"""SQL fragments that state the warehouse's rules in DuckDB syntax.

The reference queries in the plan modules are written against the staging
tables registered as views under their own names; these fragments keep the
shared rules (which rows form a fact, how date text parses) in one place.
"""

# Date text shape: 1-2 digits / 1-2 digits / 4 digits, nothing else.
_SHAPE = "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'"


def day_first(col: str) -> str:
    """Day/month/year text as a DATE, NULL when invalid."""
    return (
        f"CASE WHEN regexp_full_match({col}, {_SHAPE}) "
        f"THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END"
    )


def month_first(col: str) -> str:
    """Month/day/year text as a DATE, NULL when invalid."""
    return (
        f"CASE WHEN regexp_full_match({col}, {_SHAPE}) "
        f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END"
    )


# Rows of the sales fact, cleaned: lookups present, NULL amount counted as 0.
SALES_ROWS = f"""
SELECT *, CAST(coalesce(amount, 0) AS DECIMAL(38,2)) AS amt, {month_first('date')} AS day
FROM staging_sales
WHERE fulfilment IS NOT NULL AND sales_channel IS NOT NULL
"""

# Product-dimension members per product id.
CATEGORY_COUNTS = """
SELECT product_id, count(*) AS k
FROM (SELECT DISTINCT product_id, category FROM staging_ecomm WHERE product_id IS NOT NULL)
GROUP BY product_id
"""

# Rows of the purchase fact in natural form: one per (line, category of its product).
PURCHASE_ROWS = f"""
SELECT e.user_id, e.product_id, m.category, e.payment_method, e.price, e.discount,
       e.final_price, {day_first('e.purchase_date')} AS purchase_date
FROM staging_ecomm e
JOIN (SELECT DISTINCT product_id, category FROM staging_ecomm WHERE product_id IS NOT NULL) m
  ON e.product_id = m.product_id
WHERE e.user_id IS NOT NULL AND e.payment_method IS NOT NULL
"""

# Rows of the review fact in natural form: one per (review, category of its product).
REVIEW_ROWS = """
SELECT r.*, m.category
FROM staging_reviews r
JOIN (SELECT DISTINCT product_id, category FROM staging_ecomm WHERE product_id IS NOT NULL) m
  ON r.productid = m.product_id
WHERE r.userid IN (SELECT user_id FROM staging_ecomm WHERE user_id IS NOT NULL)
"""


def keyed(key: str, columns: list[str], source: str, by_digest: bool = False) -> str:
    """``source`` with ``key`` first: the row's rank under ``columns`` ascending, NULLs first, or under their digest."""
    order = ", ".join(f'"{c}" ASC NULLS FIRST' for c in columns)
    if by_digest:
        values = ", ".join(f"""coalesce('v' || "{c}"::VARCHAR, '-')""" for c in columns)
        order = f"md5(concat_ws(chr(31), {values}))"
    listed = ", ".join(f'"{c}"' for c in columns)
    return f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS {key}, {listed} FROM ({source})"


DIM_USERS = keyed("user_key", ["user_id"], "SELECT DISTINCT user_id FROM staging_ecomm")
DIM_PRODUCTS = keyed("product_key", ["product_id", "category"], "SELECT DISTINCT product_id, category FROM staging_ecomm")
DIM_PAYMENT_METHODS = keyed("payment_key", ["payment_method"], "SELECT DISTINCT payment_method FROM staging_ecomm")
DIM_SALES_CHANNEL = keyed("channel_key", ["sales_channel"], "SELECT DISTINCT sales_channel FROM staging_sales")
DIM_FULFILLMENT = keyed("fulfillment_key", ["fulfillment"], "SELECT DISTINCT fulfilment AS fulfillment FROM staging_sales")

FACT_ECOMM_COLUMNS = ["user_key", "product_key", "payment_key", "price", "discount", "final_price", "purchase_date"]
FACT_ECOMM_SALES = keyed(
    "sales_id",
    FACT_ECOMM_COLUMNS,
    f"""
    SELECT u.user_key, p.product_key, m.payment_key, e.price, e.discount, e.final_price,
           {day_first('e.purchase_date')} AS purchase_date
    FROM staging_ecomm e
    JOIN ({DIM_USERS}) u ON e.user_id = u.user_id
    JOIN ({DIM_PRODUCTS}) p ON e.product_id = p.product_id
    JOIN ({DIM_PAYMENT_METHODS}) m ON e.payment_method = m.payment_method
    """,
)

FACT_SALES_COLUMNS = [
    "orderid", "date", "status", "fulfillment_key", "channel_key", "style", "sku", "category", "size",
    "courier_status", "qty", "currency", "amount", "ship_city", "ship_state", "ship_postal_code",
    "ship_country", "b2b",
]


def fact_sales(clean: bool) -> str:
    """The sales fact keyed as loaded; with ``clean`` its amount and country filled afterwards."""
    loaded = keyed(
        "sales_id",
        FACT_SALES_COLUMNS,
        f"""
        SELECT s.orderid, {month_first('s."date"')} AS "date", s.status, f.fulfillment_key, c.channel_key,
               s.style, s.sku, s.category, s.size, s.courier_status, s.qty, s.currency, s.amount,
               s.ship_city, s.ship_state, s.ship_postal_code, s.ship_country, s.b2b
        FROM staging_sales s
        JOIN ({DIM_FULFILLMENT}) f ON s.fulfilment = f.fulfillment
        JOIN ({DIM_SALES_CHANNEL}) c ON s.sales_channel = c.sales_channel
        """,
        by_digest=True,
    )
    if not clean:
        return loaded
    return (
        "SELECT * REPLACE (CAST(coalesce(amount, 0) AS DECIMAL(38,2)) AS amount, "
        f"coalesce(ship_country, 'Unknown') AS ship_country) FROM ({loaded})"
    )


FACT_REVIEWS_COLUMNS = [
    "product_key", "user_key", "profilename", "helpfulnessnumerator", "helpfulnessdenominator",
    "score", "time", "summary", "text",
]
FACT_REVIEWS = keyed(
    "review_id",
    FACT_REVIEWS_COLUMNS,
    f"""
    SELECT p.product_key, u.user_key, r.profilename, r.helpfulnessnumerator, r.helpfulnessdenominator,
           r.score, r."time", r.summary, r."text"
    FROM staging_reviews r
    JOIN ({DIM_PRODUCTS}) p ON r.productid = p.product_id
    JOIN ({DIM_USERS}) u ON r.userid = u.user_id
    """,
    by_digest=True,
)

ECOMM_COLUMNS = [
    "user_id", "product_id", "category", "price", "discount", "final_price", "payment_method", "purchase_date",
]


def _extended(base: str, key: str, natural: list[str]) -> str:
    """A dimension plus the later extract's new members, keyed above its largest key."""
    match = " AND ".join(f'd."{c}" IS NOT DISTINCT FROM n."{c}"' for c in natural)
    listed = ", ".join(f'"{c}"' for c in natural)
    fresh = keyed(
        key,
        natural,
        f"SELECT DISTINCT {listed} FROM staging_ecomm_next n WHERE NOT EXISTS (SELECT 1 FROM ({base}) d WHERE {match})",
    )
    return (
        f"SELECT * FROM ({base}) UNION ALL "
        f"SELECT {key} + (SELECT coalesce(max({key}), 0) FROM ({base})), {listed} FROM ({fresh})"
    )


INCREMENT_COLUMNS = [
    "user_key", "product_key", "payment_key", "user_id", "product_id", "category", "payment_method",
    "price", "discount", "final_price", "purchase_date",
]
PURCHASE_INCREMENT = f"""
WITH u AS ({_extended(DIM_USERS, "user_key", ["user_id"])}),
p AS ({_extended(DIM_PRODUCTS, "product_key", ["product_id", "category"])}),
m AS ({_extended(DIM_PAYMENT_METHODS, "payment_key", ["payment_method"])}),
appended AS (
    SELECT u.user_key, p.product_key, m.payment_key, n.user_id, n.product_id, p.category, n.payment_method,
           n.price, n.discount, n.final_price, {day_first('n.purchase_date')} AS purchase_date
    FROM staging_ecomm_next n
    JOIN u ON n.user_id = u.user_id
    JOIN p ON n.product_id = p.product_id
    JOIN m ON n.payment_method = m.payment_method
)
SELECT sales_id + (SELECT count(*) FROM ({FACT_ECOMM_SALES})) AS sales_id, user_id, product_id, category,
       payment_method, price, discount, final_price, purchase_date
FROM ({keyed("sales_id", INCREMENT_COLUMNS, "SELECT * FROM appended")})
"""
