"""Communities of users and products linked by purchases and reviews.

Users and products are the two kinds of node; a purchase line or a review
joins its user to its product.  Node names carry their kind as a one-letter
prefix that sorts users before products, so the smallest label of a
component is its smallest user id, or its smallest product id when it holds
no user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.sources.staging import load_table

_USER, _PRODUCT = "0", "1"


def _node(kind: str, column: str) -> Column:
    return F.concat(F.lit(kind), F.col(column))


def _id_of(column: str) -> Column:
    return F.col(column).substr(F.lit(2), F.length(column))


def user_product_components(staging_ecomm: DataFrame, staging_reviews: DataFrame) -> DataFrame:
    """(node_kind, node_id, component) for every non-NULL user and product id."""
    links = [
        (staging_ecomm, "user_id", "product_id"),
        (staging_reviews, "userid", "productid"),
    ]
    edges = None
    for df, user, product in links:
        users, products = _node(_USER, user), _node(_PRODUCT, product)
        # An id whose partner is missing is still a node: a self-loop keeps it.
        part = df.select(F.coalesce(users, products).alias("src"), F.coalesce(products, users).alias("dst")).where("src is not null")
        edges = part if edges is None else edges.unionByName(part)
    labels = connected_components(edges)
    return labels.select(
        F.when(F.col("node").startswith(_USER), F.lit("user")).otherwise(F.lit("product")).alias("node_kind"),
        _id_of("node").alias("node_id"),
        _id_of("label").alias("component"),
    )


def user_product_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_product_components(
        load_table(spark, source_dir, "staging_ecomm"), load_table(spark, source_dir, "staging_reviews")
    )
