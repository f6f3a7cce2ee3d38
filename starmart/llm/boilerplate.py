"""Dropping boilerplate lines by how much of their site carries them.

A navigation bar or a licence line stands on a good part of one site's pages,
while a line of content stands on few, however common it is elsewhere.  For each
site and line, the distinct texts that hold the line are divided by all distinct
texts of the site; lines above the ratio are boilerplate there.  A text repeated
on many pages counts once, so its own content does not look like boilerplate.

Lines travel as 64-bit hashes and are counted once per text with map-side sums,
so a site with a third of all pages is no heavier for one task than another.
At most (lines per page / ratio) lines of a site can be boilerplate, which keeps
the lists that are joined back small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import read_table, stored, unused

#: Most boilerplate lines, over all sites, that are shipped to every executor (8 bytes each).
_BROADCAST_LINES = 1_000_000
#: Shares of a site's pages, when the boilerplate lists are too large to broadcast.
_SALTS = 64


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(
    docs: DataFrame, site_col: str = "source", text_col: str = "text", max_ratio: float = 0.01, min_pages: int = 3
) -> DataFrame:
    """(site, lines): for each site that has any, the hashes of its boilerplate lines.

    A line must stand in more than ``max_ratio`` of the site's distinct texts and
    in at least ``min_pages`` of them, since on a site of three pages every line is
    a third of the site.  Blank lines never count; NULL is a site of its own.
    """
    pages = docs.where(F.col(text_col).isNotNull()).select(
        F.col(site_col).alias("site"), F.xxhash64(text_col).alias("page"), F.split(text_col, "\n").alias("lines")
    )
    # The outer form computes the keys once; the plain one would also filter on them beforehand.
    keys = F.array_distinct(F.transform(F.filter("lines", lambda x: F.trim(x) != ""), _line_key))
    # Copies have equal keys, so only hashes are shuffled to count each text once.
    texts = pages.select("site", "page", keys.alias("keys")).dropDuplicates(["site", "page"])
    holding = texts.select("site", F.explode_outer("keys").alias("line")).where("line is not null").groupBy("site", "line").agg(F.count(F.lit(1)).alias("holding"))
    totals = pages.select(F.col("site").alias("_site"), "page").distinct().groupBy("_site").agg(F.count(F.lit(1)).alias("pages"))
    return (
        holding.where(F.col("holding") >= min_pages)
        .join(totals, F.col("site").eqNullSafe(F.col("_site")))
        .where(F.col("holding") > max_ratio * F.col("pages"))
        .groupBy("site")
        .agg(F.sort_array(F.collect_list("line")).alias("lines"))
    )


def drop_boilerplate(
    docs: DataFrame, site_col: str = "source", text_col: str = "text", max_ratio: float = 0.01, min_pages: int = 3
) -> DataFrame:
    """``docs`` without boilerplate lines in its texts, plus ``lines_dropped``.

    Every such line goes from every page, however little else the page has; only
    a page of nothing but such lines stays whole, so that no document vanishes
    altogether.  NULL texts stay NULL; a ``lines_dropped`` column that ``docs``
    already has is replaced.
    """
    site, listed, lines, kept, salt, part = unused(docs, "_site", "_boilerplate", "_lines", "_kept", "_salt", "_part")
    lists = stored(boilerplate_lines(docs, site_col, text_col, max_ratio, min_pages), "boilerplate").toDF(site, listed)
    # What counts is how many lines are shipped: a site may have any number of them.
    total = lists.agg(F.coalesce(F.sum(F.size(listed)), F.lit(0)) + F.count(F.lit(1))).first()[0]
    same_site = F.col(site_col).eqNullSafe(F.col(site))
    if total <= _BROADCAST_LINES:
        joined = docs.join(F.broadcast(lists), same_site, "left")
    else:
        # One copy of a site's list per salt, so that its pages spread over many tasks.
        salted = lists.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
        pages = docs.withColumn(part, F.pmod(F.xxhash64(text_col), F.lit(_SALTS)).cast("int"))
        joined = pages.join(salted, same_site & (F.col(part) == F.col(salt)), "left").drop(part, salt)
    split = joined.withColumn(lines, F.split(text_col, "\n"))
    found = split.withColumn(kept, F.filter(lines, lambda x: ~F.array_contains(listed, _line_key(x)) | (F.trim(x) == "")))
    gone = F.size(lines) - F.size(kept)
    content = F.size(F.filter(lines, lambda x: F.trim(x) != ""))
    framed = F.col(listed).isNotNull() & F.col(text_col).isNotNull() & (gone > 0) & (gone < content)
    marked = found.withColumn("lines_dropped", F.when(framed, gone).otherwise(0))
    return marked.withColumn(
        text_col, F.when(F.col("lines_dropped") > 0, F.array_join(kept, "\n")).otherwise(F.col(text_col))
    ).drop(site, listed, lines, kept)


def document_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without its source's boilerplate lines."""
    return drop_boilerplate(read_table(spark, source_dir, "documents").select("doc_id", "source", "text"))
