"""Token sequences written in training order as fixed-stride binary shards.

Documents are encoded and packed back to back into sequences of equal length.
Every sequence gets a dense number, and a keyed Feistel permutation turns that
number into its global slot: a shuffle of the whole corpus that needs no random
sort, can be recomputed from the key alone, and hits every slot exactly once.
Where the permutation's power-of-two domain reaches past the last slot, the
value is permuted again until it falls inside (cycle-walking).

Slots are cut into ranges, one task and one file per range.  A record is the
sequence's token ids as little-endian integers and a line feed, so record ``i`` of
a shard starts at ``i * stride`` bytes: a reader streams a shard from front to
back and resumes anywhere by its slot.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from starmart.llm.byte_pairs import PATTERN, default_rank_file, read_ranks
from starmart.llm.common import bound_batches, read_table, with_position
from starmart.session import new_folder

FEISTEL_ROUNDS = 6
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Parts in which the shards are written, one after another.
_STRETCHES = 3


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    """A keyed 64-bit hash (the finaliser of SplitMix64)."""
    x = x + np.uint64((key * 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slot of each number in 0..count-1 under the permutation that ``key`` names."""
    half = np.uint64(max(1, ((max(count, 2) - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    slots = numbers.astype(np.uint64)
    outside = np.arange(len(slots))
    while len(outside):
        left, right = slots[outside] >> half, slots[outside] & mask
        for turn in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (_mixed(right, key * FEISTEL_ROUNDS + turn) & mask)
        slots[outside] = left << half | right
        outside = outside[slots[outside] >= count]
    return slots.astype(np.int64)


@lru_cache(maxsize=2)
def _encoding(rank_file: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={})


def pack(docs: DataFrame, rank_file: str, length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(tokens, doc_ids): documents back to back, each ended by the first free id, cut into ``length`` tokens.

    ``doc_ids`` lists the documents with tokens in the sequence.  The last
    sequence of a partition is filled up with the end id.  NULL and empty texts
    leave only their end.
    """
    id_type = docs.schema[id_col].dataType
    schema = StructType([StructField("tokens", BinaryType()), StructField("doc_ids", ArrayType(id_type))])

    def packed(batches):
        encoding = _encoding(rank_file)
        end = encoding.n_vocab
        kind = token_type(end)
        pieces, owners, held = [], [], 0

        def cut(full: int) -> pa.RecordBatch:
            """The first ``full`` sequences; what is left over stays for later documents."""
            nonlocal pieces, owners, held
            flat = np.concatenate(pieces)
            ends = np.cumsum([len(p) for p in pieces])
            edges = np.arange(full) * length
            first = np.searchsorted(ends, edges, side="right")
            last = np.searchsorted(ends, edges + length, side="left")
            out = pa.RecordBatch.from_arrays(
                [
                    pa.array([row.tobytes() for row in flat[: full * length].reshape(full, length)], pa.binary()),
                    pa.array([owners[a : b + 1] for a, b in zip(first.tolist(), last.tolist())], pa.list_(ids_type)),
                ],
                ["tokens", "doc_ids"],
            )
            rest = flat[full * length :]
            owners = owners[int(np.searchsorted(ends, full * length, side="right")) :] if len(rest) else []
            pieces = _split_like(rest, ends, full * length)
            held = len(rest)
            return out

        ids_type = None
        for batch in batches:
            ids_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = encoding.encode_to_numpy(text.as_py() or "", disallowed_special=())
                pieces.append(np.append(tokens, end).astype(kind))
                owners.append(doc_id)
                held += len(pieces[-1])
                if held >= 512 * length:
                    yield cut(held // length)
        if held:
            fill = -held % length
            pieces[-1] = np.append(pieces[-1], np.full(fill, end, kind))
            yield cut((held + fill) // length)

    bound_batches(docs)
    return docs.select(id_col, text_col).mapInArrow(packed, schema)


def _split_like(rest: np.ndarray, ends: np.ndarray, start: int) -> list[np.ndarray]:
    """The tail of the packed tokens, cut where its documents end."""
    return np.split(rest, (ends[ends > start] - start)[:-1]) if len(rest) else []


def token_type(largest: int) -> str:
    return "<u2" if largest < 2**16 else "<u4"


@contextmanager
def _shuffles_cleaned(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query as it ends."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before) if before is not None else spark.conf.unset(_CLEANUP)


def write_training_order(
    docs: DataFrame, folder: str, rank_file: str, length: int = 1024, shard_rows: int = 16_384, key: int = 1,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Write the shards under ``folder`` and return (slot, shard, offset, doc_ids) of every sequence.

    Shard ``s`` is the one file in ``folder/shard=s`` and holds slots
    ``s * shard_rows`` onwards; ``offset`` is the record's first byte in it.  An
    empty table writes no shard.
    """
    sequences, count = with_position(pack(docs, rank_file, length, id_col, text_col), "packed-sequences")

    @F.arrow_udf(LongType())
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(zero_copy_only=False), count, key), pa.int64())

    placed = sequences.withColumn("slot", slot("position")).withColumn("shard", F.expr(f"cast(slot div {shard_rows} as int)"))
    shards = -(-count // shard_rows)
    with _shuffles_cleaned(docs.sparkSession):
        # The shuffle of one stretch of shards is gone before the next is written, so that never more than a part of
        # the sequences lies on disk a third time.
        for first in range(0, shards, max(1, -(-shards // _STRETCHES))):
            last = min(shards, first + max(1, -(-shards // _STRETCHES)))
            # One task per range of slots, and one file per task.
            placed.where(F.col("shard").between(first, last - 1)).select(
                "shard", "slot", F.col("tokens").cast("string").alias("value")
            ).repartitionById(last - first, F.col("shard") - first).sortWithinPartitions("shard", "slot").select("shard", "value").write.mode(
                "append"
            ).partitionBy("shard").option("lineSep", "\n").text(folder)
    stride = length * np.dtype(token_type(_encoding(rank_file).n_vocab)).itemsize + 1
    return placed.select("slot", "shard", (F.col("slot") % shard_rows * stride).alias("offset"), "doc_ids")


def training_order_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sequence's slot and place in the shards written from all documents."""
    folder = os.path.join(new_folder(spark, "training-order"), "shards")
    return write_training_order(read_table(spark, source_dir, "documents"), folder, default_rank_file())
