"""Dense, repeatable surrogate keys.

Every dimension and fact row gets an integer key.  The numbering is the
global rank of the row under a fixed ordering (the natural columns of a
dimension, all other columns of a fact or a digest of them), so the
same input gives the same keys on every run and under any partitioning;
rows that tie are identical, so which of them gets which key cannot be told.

A single ``row_number()`` over an unpartitioned window would pull every row
into one task.  Instead:

1. range-partition on the ordering and sort within each partition, so
   partition i holds the i-th slice of the global order;
2. write each row with its partition number and its position inside the
   partition to a table in the shared folder -- the rows are computed once,
   the write survives lost executors, and the recorded positions cannot
   drift if a later read splits files differently;
3. count rows per partition from the partition column alone (one small row
   per partition) and turn the counts into running offsets;
4. broadcast those offsets -- their size is the partition count, not the
   data -- and add each row's position to its partition's offset.

Step 1 takes its partition count from the session (``spark.sql.shuffle.partitions``,
or adaptive execution's initial count) and lets adaptive execution merge
neighbouring ranges of a small input, so a ten-row dimension and a
multi-terabyte fact each get partitions of a sensible size; ``partitions``
fixes the count instead.  Only step 1 shuffles.  Range partitioning samples its input once to choose
the bounds, so the input plan runs twice (sample, then shuffle); nothing
after the write recomputes it.

Repeated rows: range partitioning sends equal sort keys to one partition,
so a row repeated across a third of the input would be sorted by one task.
Inputs that may repeat rows pass a ``tiebreak`` column -- an id given to
each row where it is read (see ``copy_ids``) -- which orders copies among
themselves and lets the partitioner spread them.  Copies are identical, so
which copy receives which key cannot be observed: the set of (key, row)
pairs is the same for any tiebreak values.

Wide rows: sampling and sorting on whole texts is costly, so rows with text
columns are ordered by a digest of all their values instead (see
``row_digest``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import COMPRESSION, new_folder, remove_folder

# monotonically_increasing_id() puts the partition index above bit 33.
_POSITION_BITS = 33


COPY_ID = "_copy"
DIGEST = "_digest"

#: Folders that ``with_dense_key`` wrote in this process and nobody released yet.
_stored_here: set[str] = set()


def copy_ids(df: DataFrame) -> DataFrame:
    """``df`` plus ``_copy``, a per-row id that tells repeated rows apart for ``with_dense_key``.

    Give it where rows are read (a file scan returns the same rows in the
    same order on every attempt), before joins or shuffles.
    """
    return df.withColumn(COPY_ID, F.monotonically_increasing_id())


def row_digest(columns: Sequence[str]) -> Column:
    """The MD5 of a row's ``columns``: one short sort key in place of many or long ones."""
    values = [F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("-")) for c in columns]
    return F.unhex(F.md5(F.concat_ws("\x1f", *values)))


def row_digests(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` plus ``_digest``, the digest of the row's ``columns``."""
    return df.withColumn(DIGEST, row_digest(columns))


def with_dense_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    start: int = 1,
    partitions: int | None = None,
    tiebreak: str | None = None,
    by_digest: bool = False,
) -> DataFrame:
    """Return ``df`` with ``key`` first: ``start .. start + n - 1`` by rank under ``order_by``.

    ``tiebreak`` names a column that only orders otherwise equal rows; it is
    dropped from the result.  ``by_digest`` ranks by the digest of the ``order_by`` columns.
    """
    spark = df.sparkSession
    ties = [F.col(tiebreak).asc_nulls_first()] if tiebreak else []
    ranks = [row_digest(order_by)] if by_digest else [F.col(c) for c in order_by]
    ordering = [*[c.asc_nulls_first() for c in ranks], *ties]
    columns = [c for c in df.columns if c != tiebreak]
    # Without an explicit count, adaptive execution may merge neighbouring ranges
    # of a small input; merged ranges stay in global order, so offsets still hold.
    spread = df.repartitionByRange(partitions, *ordering) if partitions else df.repartitionByRange(*ordering)
    if by_digest:
        # Digests do not compress, so they are computed again after the shuffle instead of being sent.
        spread, ordering = row_digests(spread, order_by), [F.col(DIGEST).asc_nulls_first(), *ties]
    ranged = spread.sortWithinPartitions(*ordering)
    part = F.spark_partition_id()
    located = ranged.select(
        part.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), _POSITION_BITS)).alias("_pos"),
        *[F.col(c) for c in columns],
    )
    folder = new_folder(spark, "dense-keys")
    _stored_here.add(folder)
    located.write.option("compression", COMPRESSION).parquet(folder)
    stored = spark.read.schema(located.schema).parquet(folder)

    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a single-task window over this table is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return stored.join(F.broadcast(offsets), "_part").select(
        (F.lit(start).cast("long") + F.col("_offset") + F.col("_pos")).alias(key),
        *[F.col(c) for c in columns],
    )


def release_keyed(df: DataFrame) -> None:
    """Delete the intermediate rows behind ``df``, a result of ``with_dense_key`` that has been stored elsewhere."""
    read = df.inputFiles()
    for folder in [f for f in list(_stored_here) if any(f"/{f.rsplit('/', 1)[-1]}/" in file for file in read)]:
        remove_folder(df.sparkSession, folder)
        _stored_here.discard(folder)


def max_key(df: DataFrame, key: str) -> int:
    """Largest stored key, 0 for an empty table (one aggregate row reaches the driver)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value or 0)
