"""The warehouse model: table schemas and the dimension and fact specifications.

Two layers hold the tables: ``raw_data`` for the three typed staging extracts
and ``transformed_data`` for the five dimensions and three facts.  Schemas are
fixed and declared up front as Spark DDL; nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

RAW = "raw_data"
TRANSFORMED = "transformed_data"

# Staging extracts, columns in declared order.
ECOMM_DDL = (
    "user_id string, product_id string, category string, price decimal(38,2), "
    "discount decimal(38,0), final_price decimal(38,2), payment_method string, "
    "purchase_date string"
)
REVIEWS_DDL = (
    "id decimal(38,0), productid string, userid string, profilename string, "
    "helpfulnessnumerator decimal(38,0), helpfulnessdenominator decimal(38,0), "
    "score decimal(38,0), time decimal(38,0), summary string, text string"
)
SALES_DDL = (
    "index_col decimal(38,0), orderid string, date string, status string, "
    "fulfilment string, sales_channel string, style string, sku string, "
    "category string, size string, asin string, courier_status string, "
    "qty decimal(38,0), currency string, amount decimal(38,2), ship_city string, "
    "ship_state string, ship_postal_code decimal(38,1), ship_country string, "
    "b2b boolean"
)

# Dimensions and facts, generated key first.
DIM_USERS_DDL = "user_key bigint, user_id string"
DIM_PRODUCTS_DDL = "product_key bigint, product_id string, category string"
DIM_PAYMENT_METHODS_DDL = "payment_key bigint, payment_method string"
DIM_SALES_CHANNEL_DDL = "channel_key bigint, sales_channel string"
DIM_FULFILLMENT_DDL = "fulfillment_key bigint, fulfillment string"
FACT_ECOMM_SALES_DDL = (
    "sales_id bigint, user_key bigint, product_key bigint, payment_key bigint, "
    "price decimal(38,2), discount decimal(38,0), final_price decimal(38,2), "
    "purchase_date date"
)
FACT_SALES_DDL = (
    "sales_id bigint, orderid string, date date, status string, "
    "fulfillment_key bigint, channel_key bigint, style string, sku string, "
    "category string, size string, courier_status string, qty decimal(38,0), "
    "currency string, amount decimal(38,2), ship_city string, ship_state string, "
    "ship_postal_code decimal(38,1), ship_country string, b2b boolean"
)
FACT_REVIEWS_DDL = (
    "review_id bigint, product_key bigint, user_key bigint, profilename string, "
    "helpfulnessnumerator decimal(38,0), helpfulnessdenominator decimal(38,0), "
    "score decimal(38,0), time decimal(38,0), summary string, text string"
)


def schema(ddl: str) -> T.StructType:
    """Parse a DDL column list into a StructType without a Spark session."""
    return _ddl_to_struct(ddl)


_SIMPLE = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
}


def _ddl_to_struct(ddl: str) -> T.StructType:
    fields = []
    depth, start = 0, 0
    parts = []
    for i, ch in enumerate(ddl):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(ddl[start:i])
            start = i + 1
    parts.append(ddl[start:])
    for part in parts:
        name, type_text = part.strip().split(" ", 1)
        type_text = type_text.strip()
        if type_text.startswith("decimal("):
            precision, scale = type_text[len("decimal(") : -1].split(",")
            data_type = T.DecimalType(int(precision), int(scale))
        else:
            data_type = _SIMPLE[type_text]
        fields.append(T.StructField(name, data_type, True))
    return T.StructType(fields)


STAGING = {
    "staging_ecomm": ECOMM_DDL,
    "staging_reviews": REVIEWS_DDL,
    "staging_sales": SALES_DDL,
}


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension: distinct natural values of a staging table plus a generated key.

    ``columns`` maps each output column to its staging column, which lets a
    dimension respell a column (``fulfilment`` becomes ``fulfillment``).
    """

    name: str
    source: str
    key: str
    columns: tuple[tuple[str, str], ...]

    @property
    def natural(self) -> list[str]:
        return [out for out, _ in self.columns]


DIM_USERS = DimensionSpec("dim_users", "staging_ecomm", "user_key", (("user_id", "user_id"),))
DIM_PRODUCTS = DimensionSpec(
    "dim_products",
    "staging_ecomm",
    "product_key",
    (("product_id", "product_id"), ("category", "category")),
)
DIM_PAYMENT_METHODS = DimensionSpec(
    "dim_payment_methods", "staging_ecomm", "payment_key", (("payment_method", "payment_method"),)
)
DIM_SALES_CHANNEL = DimensionSpec(
    "dim_sales_channel", "staging_sales", "channel_key", (("sales_channel", "sales_channel"),)
)
DIM_FULFILLMENT = DimensionSpec(
    "dim_fulfillment", "staging_sales", "fulfillment_key", (("fulfillment", "fulfilment"),)
)

DIMENSIONS = (DIM_USERS, DIM_PRODUCTS, DIM_PAYMENT_METHODS, DIM_SALES_CHANNEL, DIM_FULFILLMENT)

# Foreign keys: (fact, column, dimension, dimension key).
FOREIGN_KEYS = (
    ("fact_ecomm_sales", "user_key", "dim_users", "user_key"),
    ("fact_ecomm_sales", "product_key", "dim_products", "product_key"),
    ("fact_ecomm_sales", "payment_key", "dim_payment_methods", "payment_key"),
    ("fact_sales", "fulfillment_key", "dim_fulfillment", "fulfillment_key"),
    ("fact_sales", "channel_key", "dim_sales_channel", "channel_key"),
    ("fact_reviews", "product_key", "dim_products", "product_key"),
    ("fact_reviews", "user_key", "dim_users", "user_key"),
)

FACTS = {
    "fact_ecomm_sales": FACT_ECOMM_SALES_DDL,
    "fact_sales": FACT_SALES_DDL,
    "fact_reviews": FACT_REVIEWS_DDL,
}
DIMENSION_DDL = {
    "dim_users": DIM_USERS_DDL,
    "dim_products": DIM_PRODUCTS_DDL,
    "dim_payment_methods": DIM_PAYMENT_METHODS_DDL,
    "dim_sales_channel": DIM_SALES_CHANNEL_DDL,
    "dim_fulfillment": DIM_FULFILLMENT_DDL,
}

#: Fact rows that a later purchase extract added, with their natural values.
INCREMENTS = "purchase_increments"
INCREMENT_DDL = (
    "sales_id bigint, user_id string, product_id string, category string, payment_method string, "
    "price decimal(38,2), discount decimal(38,0), final_price decimal(38,2), purchase_date date"
)

#: Review fact rows with their natural values.
LATE_REVIEWS_DDL = (
    "review_id bigint, product_id string, category string, user_id string, profilename string, "
    "helpfulnessnumerator decimal(38,0), helpfulnessdenominator decimal(38,0), "
    "score decimal(38,0), time decimal(38,0), summary string, text string"
)

#: Later sales reports as delivered, numbered in order of arrival, and the present state of every reported line.
SALES_REPORTS = "sales_reports"
SALES_REPORTS_DDL = f"{SALES_DDL}, report_no int"
SALES_LINES = "sales_lines"
SALES_LINES_DDL = f"sales_id bigint, {SALES_DDL}"
#: The key that each line of the first report has in the sales fact.
SALES_LINE_KEYS = "sales_line_keys"
SALES_LINE_KEYS_DDL = "index_col decimal(38,0), sales_id bigint"

#: Partial sums of a fact's folders, one table per fact.
SUMMARY = "summary_"
SUMMARY_DDL = "report string, subject string, total decimal(38,2), counted bigint"

# Default values that cleaning writes into the stored sales fact.
SALES_FILL_DEFAULTS = {"amount": 0, "ship_country": "Unknown"}
# Columns whose NULLs are profiled before cleaning.
SALES_PROFILE_COLUMNS = ("qty", "amount", "status", "category", "ship_country")

# Date text formats: purchases are day-first, the sales report month-first.
DAY_FIRST = "d/M/yyyy"
MONTH_FIRST = "M/d/yyyy"


def columns(ddl: str) -> list[str]:
    return [f.name for f in _ddl_to_struct(ddl).fields]
