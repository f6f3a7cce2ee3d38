"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors are quantised to integers, so scores are exact and ties are real.  Each
group of vectors is sorted so that similar ones are neighbours and cut into
blocks; a block keeps the largest and smallest value of every component.  For a
query, the sum over components of the best product a block could offer bounds
every score in it.  Queries visit blocks from the highest bound down, score a
block through its own slice of the vectors, and stop when the next bound falls
below the k-th best score so far.

Queries and candidates are both dealt into groups of bounded size, and each task
compares one group of queries with one group of candidates, so neither side
has to fit anywhere whole.  The work for a stated set of queries against all rows
grows with both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import read_table, stored

CANDIDATES_PER_GROUP = 16_384
QUERIES_PER_GROUP = 4_096
BLOCK = 256
#: Whole numbers up to here are exact in floating point, where products are fastest.
_EXACT = 2**53


def quantised(vector_col: str, scale: int = 256) -> Column:
    """floor(scale * x) of every component; NULL if the vector or a component is NULL or not finite."""
    x = F.transform(vector_col, lambda v: v.cast("double"))
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~odd, F.transform(x, lambda v: F.floor(v * scale).cast("long")))


def neighbours_first(vectors: np.ndarray, pivots: int = 32) -> np.ndarray:
    """An order that puts vectors near the same pivot together."""
    chosen = vectors[:: max(1, len(vectors) // pivots)][:pivots]
    near = vectors @ chosen.T - 0.5 * np.square(chosen).sum(axis=1)
    return np.lexsort((near.max(axis=1), near.argmax(axis=1)))


def top_k(
    queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Per query, the ``k`` best (score, index into ``vectors``); -1 where there are fewer.

    Ties go to the smaller id, then row; a query never finds its own row.
    Scores are exact as long as they fit a 64-bit integer.
    """
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])
    if largest < _EXACT:
        queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    order = neighbours_first(vectors.astype(np.float64))
    starts = np.arange(0, len(order), BLOCK)
    high = np.maximum.reduceat(vectors[order], starts, axis=0)
    low = np.minimum.reduceat(vectors[order], starts, axis=0)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    empty = np.iinfo(np.int64).min + 1  # its negative exists too
    best = np.full((len(queries), k), empty, np.int64)
    where = np.full((len(queries), k), -1, np.int64)
    rank = np.empty(len(ids), np.int64)
    rank[np.lexsort((rows, ids))] = np.arange(len(ids))
    for turn in range(len(starts)):
        block = visits[:, turn]
        # Equal bounds still count: a tie may bring a smaller id.
        open_ = np.flatnonzero(bounds[np.arange(len(queries)), block].astype(np.int64) >= best[:, -1])
        if not len(open_):
            break
        for b in np.unique(block[open_]):
            mine = open_[block[open_] == b]
            members = order[starts[b] : starts[b] + BLOCK]
            # By id, so that a stable sort on score leaves ties in id order.
            members = members[np.argsort(rank[members])]
            score = (queries[mine] @ vectors[members].T).astype(np.int64)
            score[query_rows[mine][:, None] == rows[members]] = empty
            some = np.argsort(-score.astype(np.float64) if largest < _EXACT else -score, axis=1, kind="stable")[:, :k]
            both = np.hstack([best[mine], np.take_along_axis(score, some, axis=1)])
            at = np.hstack([where[mine], members[some]])
            at[both == empty] = -1
            keep = np.lexsort((np.where(at < 0, len(ids), rank[at]), -both), axis=1)[:, :k]
            best[mine], where[mine] = np.take_along_axis(both, keep, axis=1), np.take_along_axis(at, keep, axis=1)
    return best, where


def search(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` best other rows for each row where ``is_query`` holds.

    Scores are inner products of the quantised vectors; ties go to the smaller
    id.  Vectors that are NULL or hold NULL or non-finite components take no
    part, and only vectors of equal length are compared.  A row never finds
    itself, but repeated rows find each other and each get their own answer.
    """
    rows = stored(
        vectors.select(
            F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("query"),
            quantised(vector_col).alias("x"), F.monotonically_increasing_id().alias("row"),
        ).where("x is not null and id is not null"),
        "quantised-vectors",
    )
    sizes = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if("query").alias("queries")).first()
    candidate_groups, query_groups = -(-sizes["all"] // CANDIDATES_PER_GROUP) or 1, -(-sizes["queries"] // QUERIES_PER_GROUP) or 1
    width = F.size("x").alias("width")

    def dealt(name: str, groups: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int").alias(name)

    def every(name: str, groups: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias(name)

    # Columns of their own: those that both sides share would go from the candidates when the result leaves them unused.
    own = [F.col(c).alias(c) for c in ("id", "row", "x")]
    candidates = rows.select(*own, width, dealt("c", candidate_groups), every("q", query_groups))
    queries = rows.where("query").select("id", "row", "x", width, dealt("q", query_groups), every("c", candidate_groups))

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        def matrix(t: pa.Table) -> np.ndarray:
            return t.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(t.num_rows, -1)

        if not asked.num_rows or not held.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_row", "query_id", "id", "row", "score")})
        query_rows, ids, held_rows = asked.column("row").to_numpy(), held.column("id").to_numpy(), held.column("row").to_numpy()
        best, where = top_k(matrix(asked), query_rows, matrix(held), held_rows, ids, k)
        who, place = np.nonzero(where >= 0)
        at = where[who, place]
        return pa.table(
            {"query_row": query_rows[who], "query_id": asked.column("id").to_numpy()[who], "id": ids[at], "row": held_rows[at], "score": best[who, place]}
        )

    cell = ["width", "c", "q"]
    found = queries.groupBy(*cell).cogroup(candidates.groupBy(*cell)).applyInArrow(
        compare, "query_row long, query_id long, id long, row long, score long"
    )
    # At most k rows for each query and group of candidates meet here.
    best_first = Window.partitionBy("query_row").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )


def embedding_neighbours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best neighbours of every fiftieth embedding."""
    return search(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
