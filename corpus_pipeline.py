"""From raw documents to token ids: a training corpus in five stages.

Each stage is a function of (spark, docs, sf_dir) that returns a DataFrame; it
works on all documents that the stage before it kept, which are written as
Parquet in between.  All stages but the last return the columns of the documents
they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import boilerplate, byte_pairs, decontamination, language, near_duplicates
from starmart.llm.common import read_table, stored, unused

#: Least probability of the predicted language at which a document is kept.
MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language stays unclear.

    Where no document names its language there is nothing to judge by, and every
    document with a letter is kept.
    """
    net = language.learn(docs)
    if net is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Packed into one column, the document's own columns cannot clash with the prediction's.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("_text"))
    found = language.identify(rows, net, "_text")
    sure = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return found.where(sure).select("row.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's boilerplate lines out of its texts; ``n_chars`` follows the text."""
    clean = boilerplate.drop_boilerplate(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("lines_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars")))
    return clean.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return near_duplicates.keep_representatives(docs, near_duplicates.near_duplicates(docs, shingle=4, radius=4))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    own_id, own_hash = unused(docs, "_id", "_hash")
    leaks = stored(
        decontamination.benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")).select(
            F.col("doc_id").alias(own_id), F.col("text_hash").alias(own_hash)
        ).distinct(),
        "leaks",
    )
    same = F.col("doc_id").eqNullSafe(F.col(own_id)) & (F.xxhash64("text") == F.col(own_hash))
    return docs.join(leaks, same, "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, and the SHA-256 of the bytes they decode to.

    The digest equals that of the document's text unless decoding went wrong.
    """
    return byte_pairs.encode_texts(docs.select("doc_id", "text"), byte_pairs.default_rank_file()).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language identification", keep_identified_languages),
    ("boilerplate lines", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-pair encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
