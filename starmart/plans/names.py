"""Names written almost alike: a similarity join that does not compare all pairs.

Two names count as alike if few single-character edits turn one into the other, at
most a fifth of the longer name's length.  Cut the longer name into one part more than
the edits allowed, and at least one part must stand unchanged in the other name, moved
by no more than the edits on either side of it can move it.  Names therefore only meet
where they share such a part; the edit distance is computed for those pairs alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.staging import load_table

#: A name of this many characters may differ in one.
CHARS_PER_EDIT = 5
BLANKS = " \t\r\n"
#: (kind, staging table, column) of the names that reports group by.
NAMES = (
    ("category", "staging_ecomm", "category"),
    ("sales_category", "staging_sales", "category"),
    ("ship_city", "staging_sales", "ship_city"),
    ("ship_state", "staging_sales", "ship_state"),
)


def counted_names(values: DataFrame) -> DataFrame:
    """(kind, name, rows) from (kind, value): names without outer blanks and in lower case."""
    cleaned = values.select("kind", F.lower(F.btrim("value", F.lit(BLANKS))).alias("name")).where(F.col("name").isNotNull())
    return cleaned.groupBy("kind", "name").agg(F.count(F.lit(1)).alias("rows"))


def names_alike(names: DataFrame) -> DataFrame:
    """(kind, name, likely_name, distance, rows, likely_rows) for every pair of names of a kind that are alike.

    ``likely_name`` is the one on more rows, on a tie the first in code-point order.
    """
    edits = f"length div {CHARS_PER_EDIT}"
    # Part `part` of a name of `length` characters: where it starts, and how long it is.
    start = f"(part * length) div ({edits} + 1)"
    size = f"(((part + 1) * length) div ({edits} + 1) - {start})"
    sized = names.withColumn("own_length", F.char_length("name"))
    longer = (
        sized.where(F.col("own_length") >= CHARS_PER_EDIT)
        .select("kind", F.col("name").alias("other"), F.col("rows").alias("other_rows"), F.col("own_length").alias("length"))
        .withColumn("part", F.explode(F.expr(f"sequence(0, {edits})")))
        .withColumn("text", F.expr(f"substring(other, {start} + 1, {size})"))
    )
    # A name may be the shorter one of names up to a quarter longer.
    shorter = (
        sized.withColumn("length", F.explode(F.expr(f"sequence(own_length, own_length * {CHARS_PER_EDIT} div {CHARS_PER_EDIT - 1} + 1)")))
        .where(f"length >= {CHARS_PER_EDIT} and length - {edits} <= own_length")
        .withColumn("part", F.explode(F.expr(f"sequence(0, {edits})")))
        .withColumn("moved", F.explode(F.expr(f"sequence(-({edits}), {edits})")))
        .where(f"abs(moved) + abs(moved + length - own_length) <= {edits}")
        .where(f"{start} + moved >= 0 and {start} + moved + {size} <= own_length")
        .withColumn("text", F.expr(f"substring(name, {start} + moved + 1, {size})"))
    )
    pairs = (
        shorter.join(longer, ["kind", "length", "part", "text"])
        # Names of equal length find each other both ways.
        .where("own_length < length or name < other")
        .select("kind", "name", "rows", "other", "other_rows", "length").distinct()
        .withColumn("distance", F.levenshtein("name", "other")).where(f"distance * {CHARS_PER_EDIT} <= length")
    )
    own, other = F.struct("name", "rows"), F.struct(F.col("other").alias("name"), F.col("other_rows").alias("rows"))
    own_is_likely = (F.col("rows") > F.col("other_rows")) | ((F.col("rows") == F.col("other_rows")) & (F.col("name") < F.col("other")))
    return pairs.select(
        "kind", "distance", F.when(own_is_likely, other).otherwise(own).alias("rare"), F.when(own_is_likely, own).otherwise(other).alias("likely")
    ).select(
        "kind", "rare.name", F.col("likely.name").alias("likely_name"), "distance", "rare.rows", F.col("likely.rows").alias("likely_rows")
    )


def misspelled_names_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of cities, states and categories that may be one name, with the commoner spelling."""
    values = None
    for kind, table, column in NAMES:
        part = load_table(spark, source_dir, table).select(F.lit(kind).alias("kind"), F.col(column).alias("value"))
        values = part if values is None else values.unionAll(part)
    return names_alike(counted_names(values))
