"""Small helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import new_folder

#: monotonically_increasing_id() keeps the partition above this bit and the row's position below it.
ROW_BITS = 33


_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows per Arrow batch that still take little memory when each is a whole document.
TEXTS_PER_BATCH = 500


def bound_batches(docs: DataFrame) -> None:
    """Lower the session's rows per Arrow batch to suit whole texts; a lower setting stays.

    The default counts rows, not bytes, so long documents would fill a Python worker's memory.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(_BATCH_ROWS)) <= TEXTS_PER_BATCH:
        conf.set(_BATCH_ROWS, str(TEXTS_PER_BATCH))


def unused(docs: DataFrame, *names: str) -> list[str]:
    """Names for helper columns beside those of ``docs``, none of which they can clash with."""
    taken = {c.lower() for c in docs.columns}
    return [next(n + "_" * k for k in range(len(taken) + 1) if n + "_" * k not in taken) for n in names]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    What was written stays the same for every later read, whichever executors
    are lost meanwhile.
    """
    folder = new_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """True where crc32 of the key as text leaves ``fold``; false for a NULL key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def class_sample(rows: DataFrame, label: str, per_class: int, key: str) -> DataFrame:
    """Rows with about ``per_class`` distinct keys of each label, one row each, the same keys on every run.

    The counts of distinct keys give each class its share of a hash range of
    ``key``, so the sample is bounded however large the table is, and a key
    repeated on many rows takes no more of it than any other.
    """
    counted = rows.groupBy(label).agg(F.countDistinct(F.xxhash64(key)).alias("count"))
    counts = {r[label]: r["count"] for r in counted.collect()}
    buckets = 1 << 30
    keep = F.lit(False)
    for value, n in counts.items():
        share = int(buckets * min(1.0, per_class / n))
        keep = keep | ((F.col(label) == F.lit(value)) & (F.pmod(F.xxhash64(key), F.lit(buckets)) < share))
    return rows.where(keep).dropDuplicates([label, key]).limit(2 * per_class * len(counts))


def in_order(samples: DataFrame) -> list[tuple[str, object]]:
    """The (text, label) rows of a bounded sample, always in the same order."""
    return sorted(((r[0], r[1]) for r in samples.collect()), key=lambda x: (str(x[1]), x[0]))


def with_position(df: DataFrame, purpose: str, column: str = "position") -> tuple[DataFrame, int]:
    """The stored rows numbered 0..n-1 in partition order, and n.

    Each row is written with its partition and place in it; one row per
    partition then carries how many rows lie before that partition.
    """
    rows = stored(df.withColumn("_row", F.monotonically_increasing_id()), purpose)
    part = F.shiftright("_row", ROW_BITS)
    totals = sorted((r["part"], r["count"]) for r in rows.groupBy(part.alias("part")).count().collect())
    before = np.concatenate([[0], np.cumsum([n for _, n in totals], dtype=np.int64)]).tolist()
    offsets = df.sparkSession.createDataFrame(
        [(p, b) for (p, _), b in zip(totals, before)], "_part long, _before long"
    )
    placed = rows.join(F.broadcast(offsets), part == F.col("_part")).withColumn(
        column, F.col("_before") + F.col("_row").bitwiseAND((1 << ROW_BITS) - 1)
    )
    return placed.drop("_row", "_part", "_before"), before[-1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary Arrow array and each value's bounds in them; a NULL is empty."""
    texts = texts.fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    width = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def broadcast_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """``df`` (a stored table of narrow rows) marked for broadcast only when it was counted to be small."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
