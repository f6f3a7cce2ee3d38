"""Dealing documents into contiguous shards of nearly equal bytes.

Documents are put in one global order, copies of a text next to each other.
Each range partition of that order reports its bytes; running totals of those
few numbers tell every partition how many bytes lie before it, and a running sum
inside the partition places each document in the whole.  Cutting that position
at equal targets gives the shards, with no pass over all rows in one task.

Everything runs on narrow rows (id, size, hashes); texts are read once and
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import ROW_BITS, read_table, stored

#: Bytes that each document takes besides its text.
ROW_OVERHEAD = 8


def shard_by_bytes(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", slack: float = 0.02
) -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row of ``docs``.

    ``shard`` runs from 0 to ``shards - 1`` and ``slot`` numbers the rows of a
    shard from 0 without gaps.  A group of equal texts that a cut would part
    stays whole in the earlier shard if it weighs at most ``slack`` of a shard;
    heavier groups are parted, so balance holds however many copies there are.
    NULL texts weigh as empty ones and group with them; repeated rows each get
    a slot; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    narrow = stored(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            # Tells repeated rows apart, so that they can lie in different ranges.
            F.monotonically_increasing_id().alias("copy"),
        ),
        "sizes",
    )
    order = ["text_hash", "text_crc32", "id", "copy"]
    ranged = stored(
        narrow.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy").withColumn("row", F.monotonically_increasing_id()),
        "ranges",
    ).withColumn("part", F.shiftright("row", ROW_BITS))
    # One row per partition from here to `before`.
    totals = ranged.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        "part",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
    )
    total = ranged.agg(F.sum("size")).first()[0] or 1
    inside = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(
        ranged.withColumn("bytes_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(F.broadcast(before), "part")
        .select(
            "id", "size", "text_crc32", "text_hash",
            (F.col("rows_before") + F.col("row").bitwiseAND((1 << ROW_BITS) - 1)).alias("position"),
            F.expr(f"cast((bytes_before + bytes_inside) * {shards} div {total} as int)").alias("cut"),
        ),
        "positions",
    )
    # A cut lies inside one group at most, so there are fewer of these than shards.
    parted = (
        placed.groupBy("text_hash", "text_crc32")
        .agg(F.min("cut").alias("whole"), F.max("cut").alias("last"), F.sum("size").alias("weight"))
        .where((F.col("whole") < F.col("last")) & (F.col("weight") <= slack * total / shards))
        .drop("last", "weight")
    )
    dealt = placed.join(F.broadcast(parted), ["text_hash", "text_crc32"], "left").withColumn("shard", F.coalesce("whole", "cut"))
    starts = dealt.groupBy("shard").agg(F.min("position").alias("start"))
    return dealt.join(F.broadcast(starts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("position") - F.col("start")).alias("slot")
    )


def document_shards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    return shard_by_bytes(read_table(spark, source_dir, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
