"""Data-quality operators: row counts, NULL profiles, uniqueness, orphans, duplicates.

Each check is one aggregate per scanned table -- every column's NULL count
comes from the same pass -- and several checks are combined with
``unionByName`` into a labelled result rather than run as separate actions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import null_count

#: Whole rows that one task groups.
ROWS_PER_TASK = 250_000


def null_profile(df: DataFrame, columns: Sequence[str], total: bool = False) -> DataFrame:
    """One row: optionally ``total_rows``, then ``<column>_nulls`` for each column.

    NULL counts are sums of a CASE, so on an empty input they are NULL while
    the row count is 0.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")] if total else []
    aggs += [null_count(c).alias(f"{c}_nulls") for c in columns]
    return df.agg(*aggs)


def column_null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: (table_name, column_name, total_rows, null_count), from one scan."""
    wide = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in df.columns],
    )
    long = wide.unpivot("total_rows", list(df.columns), "column_name", "null_count")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("null_count").cast("bigint").alias("null_count"),
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One labelled row count per table, in one plan."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("total_rows")).select(F.lit(name).alias("table_name"), "total_rows")
        for name, df in tables.items()
    ]
    return _union(parts)


def uniqueness(df: DataFrame, column: str) -> DataFrame:
    """(distinct_count, non_null_count) of a natural key; equal values mean it is unique."""
    return df.agg(
        F.count_distinct(column).alias("distinct_count"),
        F.count(column).alias("non_null_count"),
    )


def uniqueness_with_nulls(df: DataFrame, column: str) -> DataFrame:
    """Uniqueness plus ``null_members``: rows whose natural key is NULL."""
    return df.agg(
        F.count_distinct(column).alias("distinct_count"),
        F.count(column).alias("non_null_count"),
        F.count(F.when(F.col(column).isNull(), 1)).alias("null_members"),
    )


def orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose ``key`` is NULL or names no dimension row (an anti-join, not a left join + filter)."""
    return fact.select(key).join(dim.select(key), key, "left_anti").agg(F.count(F.lit(1)).alias("orphan_rows"))


def copies_together(df: DataFrame) -> DataFrame:
    """``df`` with equal rows in one partition, for grouping on every column.

    Most rows are distinct, so combining them before the shuffle saves little and holds all rows of a
    large file split in a task's memory.  After the shuffle a task only holds its partition's distinct rows, and the
    copies of a much repeated row compress to almost nothing on the way.  The number of partitions follows the counted rows, so
    that a partition holds about ``ROWS_PER_TASK`` of them however large the table is.
    """
    tasks = max(2, df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
    return df.repartition(tasks, *df.columns)


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, total_rows, distinct_rows, repeated_rows) over all columns, NULL equal to NULL.

    Rows are grouped on every column after equal ones were brought together.
    """
    groups = copies_together(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return combined
