"""Dimensions and facts of the star schema.

A dimension is the distinct natural values of a staging table plus a dense
key.  A fact swaps natural values for dimension keys by inner equi-joins, so
a row whose natural value is NULL (or unknown to the dimension) yields no
fact row, and a natural value that matches several members (a product listed
under two categories) yields one row per member.

Join strategy: a dimension is broadcast only after its row count has been
checked against ``BROADCAST_ROWS``; larger ones (users and products grow with
the data) go through a shuffle join, where adaptive execution splits skewed
partitions such as a best-selling product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import model
from starmart.functions.dates import parse_day_first, parse_month_first
from starmart.operators.keys import COPY_ID, copy_ids, with_dense_key

# Largest dimension, in rows, that is shipped whole to every executor.
BROADCAST_ROWS = 200_000


def checked_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast when its counted size is within ``max_rows``."""
    if dim.count() <= max_rows:
        return F.broadcast(dim)
    return dim


def dimension_members(staging: DataFrame, spec: model.DimensionSpec) -> DataFrame:
    """Distinct natural values of the dimension's source columns, NULL included."""
    return staging.select(*[F.col(src).alias(out) for out, src in spec.columns]).distinct()


def build_dimension(
    staging: DataFrame, spec: model.DimensionSpec, partitions: int | None = None
) -> DataFrame:
    """The dimension with its dense key first, numbered in natural-column order."""
    return with_dense_key(dimension_members(staging, spec), spec.key, spec.natural, partitions=partitions)


def lookup(dim: DataFrame, natural: str, key: str, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The two columns a fact load needs from a dimension, broadcast when small enough."""
    return checked_broadcast(dim.select(natural, key), max_rows)


def _key_fact(
    fact: DataFrame, key: str, ddl: str, with_keys: bool, carried: Sequence[str] = (), by_digest: bool = False
) -> DataFrame:
    """Key fact rows by rank over all their columns; repeated staging rows are told apart by copy id.

    ``by_digest`` ranks a digest of the columns instead, for facts that hold many texts.
    """
    rest = [c for c in model.columns(ddl) if c != key]
    if not with_keys:
        return fact.select(*rest, *carried)
    # Facts are the large tables: range them over the full shuffle partition
    # count the session is sized with, rather than letting small ranges merge.
    partitions = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = fact.select(*rest, *carried, COPY_ID)
    return with_dense_key(rows, key, rest, partitions=partitions, tiebreak=COPY_ID, by_digest=by_digest)


def build_fact_ecomm_sales(
    staging_ecomm: DataFrame,
    users: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    *,
    with_keys: bool = True,
    strict_dates: bool = False,
) -> DataFrame:
    """Purchase fact: user, product and payment keys, prices, and the day-first date."""
    # Texts become keys and dates before the rows are shuffled to the users and products.
    fact = (
        purchase_lines(copy_ids(staging_ecomm))
        .join(lookup(payments, "payment_method", "payment_key"), "payment_method")
        .withColumn("purchase_date", parse_day_first("purchase_date", strict_dates))
        .join(lookup(users, "user_id", "user_key"), "user_id")
        .join(lookup(products, "product_id", "product_key"), "product_id")
        .select("user_key", "product_key", "payment_key", "price", "discount", "final_price", "purchase_date", COPY_ID)
    )
    return _key_fact(fact, "sales_id", model.FACT_ECOMM_SALES_DDL, with_keys)


def build_fact_sales(
    staging_sales: DataFrame,
    fulfillment: DataFrame,
    channels: DataFrame,
    *,
    with_keys: bool = True,
    strict_dates: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Sales fact as loaded (before cleaning): fulfillment and channel keys, month-first date.

    ``carried`` names further columns of the staging rows that go with them.
    """
    f = lookup(fulfillment, "fulfillment", "fulfillment_key")
    staged = copy_ids(staging_sales)
    fact = (
        staged.join(f, staged["fulfilment"] == f["fulfillment"])
        .join(lookup(channels, "sales_channel", "channel_key"), "sales_channel")
        .select(
            "orderid",
            parse_month_first("date", strict_dates).alias("date"),
            "status",
            "fulfillment_key",
            "channel_key",
            "style",
            "sku",
            "category",
            "size",
            "courier_status",
            "qty",
            "currency",
            "amount",
            "ship_city",
            "ship_state",
            "ship_postal_code",
            "ship_country",
            "b2b",
            *carried,
            COPY_ID,
        )
    )
    return _key_fact(fact, "sales_id", model.FACT_SALES_DDL, with_keys, carried, by_digest=True)


def build_fact_reviews(
    staging_reviews: DataFrame,
    products: DataFrame,
    users: DataFrame,
    *,
    with_keys: bool = True,
) -> DataFrame:
    """Review fact: reviews of products and users known from purchases, with their keys."""
    p = lookup(products, "product_id", "product_key")
    u = lookup(users, "user_id", "user_key")
    staged = copy_ids(staging_reviews)
    fact = (
        staged.join(p, staged["productid"] == p["product_id"])
        .join(u, staged["userid"] == u["user_id"])
        .select(
            "product_key",
            "user_key",
            "profilename",
            "helpfulnessnumerator",
            "helpfulnessdenominator",
            "score",
            "time",
            "summary",
            "text",
            COPY_ID,
        )
    )
    return _key_fact(fact, "review_id", model.FACT_REVIEWS_DDL, with_keys, by_digest=True)


# Natural-key views of the facts.
#
# Reports that only need measures and natural values do not need surrogate
# keys.  Because every dimension is built from the same staging table its
# fact reads, a lookup on such a dimension can only fail on NULL; the views
# below apply exactly that rule without the joins.  The product lookup is the
# exception: it multiplies rows by the number of categories listed for the
# product, which ``category_counts`` captures in one row per product.


def sales_rows(staging_sales: DataFrame, clean: bool = True) -> DataFrame:
    """Rows of the sales fact in natural form: fulfilment and channel present, date parsed.

    With ``clean`` a missing amount is 0.00 and a missing ship_country 'Unknown',
    as in the stored fact.
    """
    rows = staging_sales.where(F.col("fulfilment").isNotNull() & F.col("sales_channel").isNotNull())
    rows = rows.withColumn("date", parse_month_first("date"))
    if clean:
        rows = rows.withColumn("amount", F.coalesce("amount", F.lit(0).cast("decimal(38,2)")))
        rows = rows.withColumn(
            "ship_country", F.coalesce("ship_country", F.lit(model.SALES_FILL_DEFAULTS["ship_country"]))
        )
    return rows


def purchase_lines(staging_ecomm: DataFrame) -> DataFrame:
    """Staging purchases whose three lookup values are present (before the product fan-out)."""
    return staging_ecomm.where(
        F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("payment_method").isNotNull()
    )


def category_counts(staging_ecomm: DataFrame) -> DataFrame:
    """(product_id, categories): how many product-dimension members share each product id."""
    members = staging_ecomm.select("product_id", "category").where(F.col("product_id").isNotNull())
    return members.distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("categories"))


def purchase_rows(staging_ecomm: DataFrame) -> DataFrame:
    """Purchase fact rows in natural form: one row per (purchase line, category of its product)."""
    members = (
        staging_ecomm.select("product_id", F.col("category").alias("member_category"))
        .where(F.col("product_id").isNotNull())
        .distinct()
    )
    return (
        purchase_lines(staging_ecomm)
        .drop("category")
        .join(members, "product_id")
        .withColumnRenamed("member_category", "category")
        .withColumn("purchase_date", parse_day_first("purchase_date"))
    )


def known_users(staging_ecomm: DataFrame) -> DataFrame:
    """Distinct non-NULL purchaser ids, the users a review can be matched to."""
    return staging_ecomm.select(F.col("user_id")).where(F.col("user_id").isNotNull()).distinct()


def matched_reviews(staging_reviews: DataFrame, staging_ecomm: DataFrame) -> DataFrame:
    """Reviews whose user is a purchaser and whose product was bought, with its category count.

    Multiplying by ``categories`` gives the review fact's row weight.
    """
    users = known_users(staging_ecomm).withColumnRenamed("user_id", "userid")
    counts = category_counts(staging_ecomm).withColumnRenamed("product_id", "productid")
    return staging_reviews.join(users, "userid", "left_semi").join(counts, "productid")
