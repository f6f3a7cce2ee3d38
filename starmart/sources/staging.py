"""Landing raw extracts as typed staging tables.

An extract arrives as a header CSV file (or folder of files), a Parquet
file, or a DataFrame.  It is read under the declared staging schema with
columns bound by position; nothing is trimmed, case-folded, parsed or
filled.  A row that does not fit the schema stops the load: CSV is read in
``FAILFAST`` mode and every value goes through an ANSI cast, which raises if it
cannot be represented; a number with more decimals than its column has is
refused too, where a cast alone would round it.

Reviews hold free text with commas, doubled quotes and line breaks, so their
CSV is read with ``multiLine``; the other extracts are not, which keeps
their files splittable across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, StringType, StructField, StructType

from starmart import model


def _conform(df: DataFrame, ddl: str) -> DataFrame:
    """Bind columns by position and cast each to its declared type; raises on a value the type cannot hold exactly."""
    target = model.schema(ddl)
    if len(df.columns) != len(target.fields):
        raise ValueError(
            f"expected {len(target.fields)} columns ({', '.join(target.fieldNames())}), "
            f"got {len(df.columns)}: {', '.join(df.columns)}"
        )
    out = []
    for source_name, field in zip(df.columns, target.fields):
        out.append(_exact(F.col(f"`{source_name}`"), df.schema[source_name].dataType, field).alias(field.name))
    return df.select(*out)


def _exact(value: Column, given: DataType, field: StructField) -> Column:
    """``value`` as the field's type, with an error where the declared scale would round it."""
    typed = value.cast(field.dataType)
    if not isinstance(field.dataType, DecimalType) or isinstance(given, IntegralType):
        return typed
    scale = field.dataType.scale
    if isinstance(given, DecimalType) and given.scale <= scale:
        return typed
    if isinstance(given, StringType):
        # A digit other than 0 after the last decimal that fits; an exponent moves the point, so it is compared as a number.
        rounded = F.when(value.rlike("[eE]"), typed.cast("double") != value.cast("double")).otherwise(
            value.rlike(rf"\.\d{{{scale}}}\d*[1-9]")
        )
    else:
        rounded = typed.cast(given) != value
    message = F.concat(F.lit(f"{field.name} holds more than {scale} decimals: "), value.cast("string"))
    return F.when(rounded, F.raise_error(message).cast(field.dataType)).otherwise(typed)


def read_csv(spark: SparkSession, path: str, ddl: str, multiline: bool = False) -> DataFrame:
    """Read a header CSV under the declared schema, failing on malformed rows."""
    reader = (
        spark.read.schema(StructType([StructField(c, StringType()) for c in model.columns(ddl)]))
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if multiline:
        reader = reader.option("multiLine", True)
    return _conform(reader.csv(path), ddl)


def read_extract(
    spark: SparkSession,
    source: DataFrame | str,
    ddl: str,
    *,
    fmt: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read one extract from a DataFrame, a CSV path or a Parquet path as typed rows."""
    if isinstance(source, DataFrame):
        return _conform(source, ddl)
    kind = fmt or ("csv" if source.rstrip("/").lower().endswith(".csv") else "parquet")
    if kind == "csv":
        return read_csv(spark, source, ddl, multiline=multiline)
    if kind == "parquet":
        return _conform(spark.read.parquet(source), ddl)
    raise ValueError(f"unsupported extract format: {kind}")


def stage_ecomm(spark: SparkSession, source: DataFrame | str, fmt: str | None = None) -> DataFrame:
    """Purchase lines as the 8-column staging table; the date stays text."""
    return read_extract(spark, source, model.ECOMM_DDL, fmt=fmt)


def stage_reviews(spark: SparkSession, source: DataFrame | str, fmt: str | None = None) -> DataFrame:
    """Product reviews as the 10-column staging table; multi-line text stays whole."""
    return read_extract(spark, source, model.REVIEWS_DDL, fmt=fmt, multiline=True)


def stage_sales(spark: SparkSession, source: DataFrame | str, fmt: str | None = None) -> DataFrame:
    """Sales report lines as the 20-column staging table; the date stays text."""
    return read_extract(spark, source, model.SALES_DDL, fmt=fmt)


def load_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` under its declared staging schema."""
    ddl = model.STAGING[name.removesuffix("_next")]  # a later extract has the columns of the first
    return _conform(spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet"), ddl)
