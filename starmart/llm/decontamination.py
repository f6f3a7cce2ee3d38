"""Finding benchmark passages inside documents.

A passage that leaked into a document looks like a window of the document as
long as the benchmark item.  Windows are taken wherever the document shares a
word shingle with any item, starting where that shingle puts the item's first
word; a window without a shared shingle has similarity zero, so none is missed.

Each window gets a SimHash fingerprint and meets the items of its own length
through a multi-index: fingerprints are cut into one more block than the radius,
so any two within the radius agree on a block, and a join on (length, block,
value) finds every such pair.  The pairs left within the radius are then compared
exactly, shingle by shingle, repeats included.

Everything is built-in expressions.  Documents are never joined with each
other, and the number of candidates follows the passages shared with the
benchmark, not the corpus squared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import broadcast_if_small, read_table, stored

#: Differing bits of 64 up to which a pair is compared.  Texts of similarity 0.8
#: differ in about 10 bits, with a standard deviation of 3.
RADIUS = 20
_BLOCK_BITS = 3


def words(text_col: str) -> Column:
    """Lower-cased runs of letters and digits, so that punctuation and spacing hide nothing."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(words_col: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order; none in a shorter text."""
    # Single words, not slice(): that copies the whole array for every shingle.
    run = ", ".join(f"{words_col}[i + {k}]" for k in range(size))
    return F.expr(
        f"case when size({words_col}) >= {size} then transform(sequence(0, size({words_col}) - {size}), i -> xxhash64({run})) "
        "else cast(array() as array<bigint>) end"
    )


def simhash(shingles_col: str) -> Column:
    """64 bits, each set if more than half of the shingles' hashes have it set."""
    return F.expr(
        f"aggregate(sequence(0, 63), 0L, (print, b) -> case when "
        f"2 * aggregate({shingles_col}, 0L, (n, h) -> n + (shiftrightunsigned(h, b) & 1L)) > size({shingles_col}) "
        "then print | shiftleft(1L, b) else print end)"
    )


def blocks(print_col: str) -> Column:
    """The fingerprint cut into RADIUS + 1 values; the last one takes the bits left over."""
    last = RADIUS * _BLOCK_BITS
    return F.expr(
        f"transform(sequence(0, {RADIUS}), b -> shiftrightunsigned({print_col}, b * {_BLOCK_BITS}) & "
        f"case when b < {RADIUS} then {(1 << _BLOCK_BITS) - 1}L else {(1 << 64 - last) - 1}L end)"
    )


def similarity(a: str, b: str) -> Column:
    """Shared shingles over all shingles of either side, each counted as often as it occurs."""
    shared = (
        f"aggregate(array_distinct({a}), 0, (n, h) -> n + least(size(filter({a}, x -> x = h)), size(filter({b}, x -> x = h))))"
    )
    return F.expr(f"{shared} / (size({a}) + size({b}) - {shared})")


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", shingle: int = 5, min_similarity: float = 0.8,
) -> DataFrame:
    """(id, item, text_hash, start_word, n_words, differing_bits, similarity) of each leaked passage.

    One row per document and benchmark item, for the most similar window.
    ``text_hash`` (xxhash64 of the text) tells apart documents that share an id
    or lack one; repeated rows give one row.  Items shorter than a shingle say too
    little to recognise and never match, nor do NULL and empty texts.
    """
    items = stored(
        benchmark.select(F.col(item_col).alias("item"), words(item_text_col).alias("words"))
        .withColumn("n_words", F.size("words")).where(F.col("n_words") >= shingle)
        .withColumn("item_shingles", shingles("words", shingle)).withColumn("item_print", simhash("item_shingles")).drop("words"),
        "benchmark-items",
    )
    offsets = stored(items.select("n_words", F.posexplode_outer("item_shingles").alias("offset", "hash")).distinct(), "benchmark-shingles")
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    # The outer form also keeps a document without shingles, which the join then drops; the plain one
    # would compute all shingles a second time just to filter such documents out beforehand.
    seen = keyed.withColumn("words", words("text")).select(
        "id", "text_hash", F.size("words").alias("length"), F.posexplode_outer(shingles("words", shingle)).alias("at", "hash")
    )
    # A document shorter than the item is one window; near its ends windows move inside.
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.col("length") - F.col("n_words")))
    found = stored(
        seen.join(broadcast_if_small(offsets), "hash").select("id", "text_hash", start.alias("start_word"), "n_words").distinct(),
        "benchmark-windows",
    )
    chosen = broadcast_if_small(found.toDF("_id", "_hash", "start_word", "n_words"))
    windows = stored(
        keyed.join(chosen, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
        .withColumn("words", words("text"))
        .select("id", "text_hash", "start_word", "n_words", F.expr("slice(words, start_word + 1, n_words)").alias("words"))
        .withColumn("shingles", shingles("words", shingle)).withColumn("print", simhash("shingles")).drop("words"),
        "window-fingerprints",
    )
    index = items.withColumn("item_blocks", blocks("item_print")).select(
        "*", F.posexplode_outer("item_blocks").alias("block", "value")
    )
    probes = windows.withColumn("blocks", blocks("print")).select("*", F.posexplode_outer("blocks").alias("block", "value"))
    pairs = probes.join(broadcast_if_small(stored(index, "benchmark-index")), ["n_words", "block", "value"])
    differing = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print")))
    # A pair may agree on many blocks; the first one speaks for it.
    first = F.array_position(F.zip_with("blocks", "item_blocks", lambda a, b: a == b), True) - 1
    return (
        pairs.withColumn("differing_bits", differing)
        # The condition stands inside the value, so that no plan compares the other pairs.
        .withColumn("similarity", F.when((differing <= RADIUS) & (F.col("block") == first), similarity("shingles", "item_shingles")))
        .where(F.col("similarity") >= min_similarity)
        .groupBy("id", "text_hash", "item")
        .agg(F.max(F.struct("similarity", (-F.col("start_word")).alias("earliest"), "n_words", "differing_bits")).alias("best"))
        .select(
            F.col("id").alias(id_col), F.col("item").alias(item_col), "text_hash", (-F.col("best.earliest")).alias("start_word"),
            "best.n_words", "best.differing_bits", "best.similarity",
        )
    )


def document_leaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    return benchmark_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
