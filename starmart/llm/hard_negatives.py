"""Hard negatives for contrastive training, by exact inner products from subset-sum tables.

An anchor's positives are the best rows of its own label; the hard negatives for a
positive are the rows of other labels that score nearly as high, but not higher.

Scores come from tables instead of products.  The anchor's components are taken in
groups of eight, and for each group the sums of all 256 subsets are computed once.
A candidate is packed into bit planes: for each bit of its whole-number components
and each group of eight, one byte says which components have the bit set.  That
byte picks the subset sum, and doubling the running total from the highest plane
to the lowest gives the full score.  Planes take about an eighth of the room
of the components, so they are what is shuffled.

Anchors and candidates are dealt into groups of bounded size, and each task
compares one group with another, so no label has to fit anywhere whole.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from starmart.llm.common import broadcast_if_small, stored
from starmart.llm.vector_search import quantised

ANCHORS_PER_GROUP = 4_096
CANDIDATES_PER_GROUP = 65_536
#: Anchors whose tables are in use at a time, and candidates scored against them at a time.
_TABLES = 64
_SCORED = 4_096
#: A score and a candidate's place share one 64-bit integer while scores stay below this.
_PLACE_BITS = 17
_LARGEST_SCORE = 2 ** (62 - _PLACE_BITS)
_ABSENT = np.iinfo(np.int64).min


def packed_planes(x: np.ndarray, bits: int) -> np.ndarray:
    """(rows, bits, groups of eight) bytes: bit ``i`` of a byte is that plane's bit of the group's component ``i``.

    Components are two's complement numbers of ``bits`` bits; the last group is filled up with zeros.
    """
    planes = (x[:, None, :] >> np.arange(bits)[None, :, None]) & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(x: np.ndarray) -> np.ndarray:
    """(groups of eight, 256, rows): for each group, the sum of every subset of its components."""
    groups = -(-x.shape[1] // 8)
    parts = np.zeros((len(x), groups * 8), np.int64)
    parts[:, : x.shape[1]] = x
    parts = parts.reshape(len(x), groups, 8)
    sums = np.zeros((groups, 256, len(x)), np.int64)
    for i in range(8):
        # The subsets that hold component i as their largest are those without it, plus the component.
        sums[:, 1 << i : 2 << i] = sums[:, : 1 << i] + parts[:, :, i].T[:, None, :]
    return sums


def table_scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(candidates, anchors) inner products, from the anchors' tables and the candidates' planes."""
    _, bits, groups = planes.shape
    total = np.zeros((len(planes), sums.shape[2]), sums.dtype)
    for bit in reversed(range(bits)):
        total += total
        for group in range(groups):
            found = sums[group].take(planes[:, bit, group], axis=0)
            # The highest bit of a two's complement number counts negative.
            if bit == bits - 1:
                total -= found
            else:
                total += found
    return total


def _scores(anchors: np.ndarray, planes: np.ndarray):
    """Blocks of (first anchor, scores of all candidates against the anchors from there on)."""
    bits = planes.shape[1]
    for first in range(0, len(anchors), _TABLES):
        some = anchors[first : first + _TABLES]
        sums = subset_sums(some)
        if int(np.abs(some).astype(np.float64).sum(axis=1).max(initial=0)) << bits < 2**31:
            sums = sums.astype(np.int32)
        yield first, np.vstack([table_scores(sums, planes[c : c + _SCORED]) for c in range(0, len(planes), _SCORED)])


def _best(scores: np.ndarray, allowed: np.ndarray, low: int, high: int, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores from low to high, of equal ones the first."""
    at = np.flatnonzero(allowed & (scores >= low) & (scores <= high))
    if len(at) > k:
        found = scores[at].astype(np.int64)
        if max(abs(int(found.min())), abs(int(found.max()))) < _LARGEST_SCORE:
            keys = (found << _PLACE_BITS) - np.arange(len(at))
            some = np.argpartition(-keys, k)[:k]
            return at[some[np.argsort(-keys[some])]]
        at = at[np.lexsort((at, -found))[:k]]
        return at
    return at[np.argsort(-scores[at].astype(np.int64), kind="stable")]


def _cells(
    anchors: DataFrame, candidates: DataFrame, by: str, compare: Callable[[pa.Table, pa.Table], pa.Table], result: str
) -> DataFrame:
    """``compare`` for every group of anchors with every group of candidates that agree in ``by``.

    The counts per value of ``by`` say into how many groups each side is dealt.
    """
    held = candidates.groupBy(by).agg(F.ceil(F.count(F.lit(1)) / CANDIDATES_PER_GROUP).alias("candidate_groups"))
    asked = anchors.groupBy(by).agg(F.ceil(F.count(F.lit(1)) / ANCHORS_PER_GROUP).alias("anchor_groups"))
    groups = broadcast_if_small(stored(held.join(asked, by), "group-counts"))

    def dealt(rows: DataFrame, own: str, own_groups: str, other: str, other_groups: str) -> DataFrame:
        return rows.join(groups, by).withColumn(own, F.pmod(F.xxhash64("row"), own_groups)).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_groups) - 1))
        ).drop("candidate_groups", "anchor_groups")

    cell = [by, "anchor_group", "candidate_group"]
    return (
        dealt(anchors, "anchor_group", "anchor_groups", "candidate_group", "candidate_groups").groupBy(*cell)
        .cogroup(dealt(candidates, "candidate_group", "candidate_groups", "anchor_group", "anchor_groups").groupBy(*cell))
        .applyInArrow(compare, result)
    )


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _numbers(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


class _Candidates:
    """One group of candidates in order of id and row, so that an earlier place wins a tie."""

    def __init__(self, table: pa.Table, bits: int) -> None:
        order = np.lexsort((_numbers(table, "row"), _numbers(table, "id")))
        self.ids, self.rows, self.labels = (_numbers(table, n)[order] for n in ("id", "row", "label"))
        planes = np.frombuffer(b"".join(table.column("planes").to_pylist()), np.uint8)
        self.planes = planes.reshape(table.num_rows, bits, -1)[order]


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, zip(*found) if found else [[]] * len(names))})


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each row where ``is_anchor`` holds.

    Scores are inner products of the vectors in steps of 1/256, higher ones first and ties by
    smaller id.  The positives are the anchor's best other rows of equal label.  A negative has another label and
    scores at most as high as the positive and at least ``least_percent`` of it, so a positive below zero has none.

    Rows with a NULL id, label or vector, or with a NULL or non-finite component take no part; vectors
    are only compared with those of equal length.  Repeated rows count one by one: they
    find each other, and each repeated anchor gets its own answer.  Other columns are not read.  Scores are exact as
    long as they fit a 64-bit integer.
    """
    rows = stored(
        vectors.select(
            F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
            F.coalesce(is_anchor, F.lit(False)).alias("anchor"), quantised(vector_col).alias("x"),
            F.monotonically_increasing_id().alias("row"),
        ).where("x is not null and id is not null and label is not null and size(x) > 0"),
        "whole-number-vectors",
    )
    widest = rows.agg(F.max(F.greatest(F.array_max("x"), -(F.array_min("x") + 1)))).first()[0] or 0
    bits = int(widest).bit_length() + 1

    @F.arrow_udf(BinaryType())
    def planes(x: pa.Array) -> pa.Array:
        out = [packed_planes(np.array([v]), bits).tobytes() for v in x.to_pylist()] if _ragged(x) else None
        if out is None:
            packed = packed_planes(x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1), bits)
            out = [p.tobytes() for p in packed]
        return pa.array(out, pa.binary())

    width = F.size("x").alias("width")
    candidates = stored(rows.select("id", "row", "label", width, planes("x").alias("planes")), "bit-planes")
    anchors = rows.where("anchor").select("id", "row", "label", width, "x")

    def nearest(asked: pa.Table, held: pa.Table) -> pa.Table:
        """The best rows of one group for each anchor of its label."""
        found = []
        if asked.num_rows and held.num_rows:
            group, who = _Candidates(held, bits), _numbers(asked, "row")
            for first, scores in _scores(_matrix(asked.column("x"), asked.num_rows), group.planes):
                for a in range(scores.shape[1]):
                    mine_ = scores[:, a]
                    for at in _best(mine_, group.rows != who[first + a], mine_.min(), mine_.max(), positives):
                        found.append((who[first + a], group.ids[at], group.rows[at], mine_[at]))
        return _table(found, ["anchor_row", "id", "row", "score"])

    # One label and one length at a time: other rows cannot be positives.
    kind = F.struct("label", "width").alias("kind")
    near = _cells(
        anchors.select(kind, "row", "x"), candidates.select(kind, "id", "row", "label", "planes"), "kind", nearest,
        "anchor_row long, id long, row long, score long",
    )
    best_first = Window.partitionBy("anchor_row").orderBy(F.desc("score"), "id", "row")
    chosen = stored(
        near.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= positives)
        .groupBy("anchor_row").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("positives")),
        "positives",
    )

    def below(asked: pa.Table, held: pa.Table) -> pa.Table:
        """The best rows of one group with another label, for each of the anchors' positives."""
        found = []
        if asked.num_rows and held.num_rows:
            group, who, labels = _Candidates(held, bits), _numbers(asked, "row"), _numbers(asked, "label")
            bounds = asked.column("bounds").to_pylist()
            for first, scores in _scores(_matrix(asked.column("x"), asked.num_rows), group.planes):
                for a in range(scores.shape[1]):
                    other, mine_ = group.labels != labels[first + a], scores[:, a]
                    for high in set(bounds[first + a]):
                        for at in _best(mine_, other, -(-least_percent * high // 100), high, negatives):
                            found.append((who[first + a], high, group.ids[at], group.rows[at], mine_[at]))
        return _table(found, ["anchor_row", "positive_score", "id", "row", "score"])

    asking = anchors.join(chosen, F.col("row") == F.col("anchor_row")).select(
        "row", "label", "width", "x", F.array_distinct(F.transform("positives", lambda p: p["score"])).alias("bounds")
    )
    hard = _cells(asking, candidates, "width", below, "anchor_row long, positive_score long, id long, row long, score long")
    # At most `negatives` rows per positive score and group of candidates meet here.
    hardest = Window.partitionBy("anchor_row", "positive_score").orderBy(F.desc("score"), "id", "row")
    ranked = hard.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
    pairs = (
        anchors.select(F.col("row").alias("anchor_row"), F.col("id").alias("anchor_id")).join(chosen, "anchor_row")
        .select("anchor_row", "anchor_id", F.explode("positives").alias("p"))
        .select("anchor_row", "anchor_id", F.col("p.id").alias("positive_id"), F.col("p.score").alias("positive_score"))
    )
    return pairs.join(ranked, ["anchor_row", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _ragged(x: pa.Array) -> bool:
    return len(set(x.value_lengths().to_pylist())) > 1
