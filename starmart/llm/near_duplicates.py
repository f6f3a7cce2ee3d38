"""Near-duplicate texts by SimHash fingerprints, found with a vantage-point tree.

A text's fingerprint has 64 bits, each the majority vote of the hashes of its
word shingles; texts with equal shingles agree on all bits and lightly edited
ones on nearly all.  Two texts are linked when their fingerprints differ in at
most ``radius`` bits, and a group is everything reachable over links.

*Partitioning.*  A vantage-point tree over Hamming distance, built from a
bounded sample, deals the distinct fingerprints into shards.  Each node splits
by distance to its vantage point: near ones go inside, far ones outside.  By the
triangle inequality two fingerprints within the radius can only be parted if
the inner one lies less than the radius from the border, so fingerprints in that
band go to both sides and every linked pair meets in at least one shard.

*Exact pairs in a shard.*  Fingerprints within the radius lie about equally far
from any vantage point, again by the triangle inequality, and agree on at least
one of ``radius + 1`` bit blocks.  Only those that share a block and whose
distances to the shard's vantage point differ by at most the radius are compared.

*Groups.*  A shard reports each fingerprint with the smallest one it is
connected to there, never all pairs of a group, and the groups of all shards
join up as connected components.  Copies collapse to one fingerprint before
any of this, however many there are.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starmart.llm.common import bound_batches, broadcast_if_small, read_table, stored, unused
from starmart.operators.components import connected_components

BITS = 64
_SEED = 42
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Fingerprints for each shard that the tree aims at, and the fewest and most levels it gets:
#: each level also doubles up the fingerprints near a border.
SHARD_SIZE = 16_384
SHALLOWEST, DEEPEST = 3, 10
_SAMPLE_PER_SHARD = 32


def simhash(text: bytes | None, shingle: int) -> int:
    """Fingerprint of one text; NULL and texts without words give 0.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a
    text of fewer than ``shingle`` words is one shingle.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text_col: str, shingle: int) -> Column:
    """SimHash of a text column as a long."""

    @F.arrow_udf(LongType())
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle) for t in texts], pa.int64())

    return hashed(F.col(text_col).cast("binary"))


def as_hex(column: str) -> Column:
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


@dataclass
class VantageNode:
    """Inside: at most ``border`` bits from the vantage point; outside: further away."""

    vantage: np.uint64
    border: int
    inside: VantageNode | int
    outside: VantageNode | int


def build_tree(sample: np.ndarray, levels: int, seed: int = 11) -> VantageNode | int:
    """A tree of up to ``levels`` levels whose leaves are numbered shards."""
    rng = np.random.default_rng(seed)
    shards = iter(range(1 << levels))

    def split(points: np.ndarray, left: int) -> VantageNode | int:
        if left == 0 or len(points) < 4:
            return next(shards)
        # The vantage point that sees the others at the most varied distances parts them best.
        vantage = max(rng.choice(points, min(8, len(points)), replace=False), key=lambda p: distance(points, p).std())
        away = distance(points, vantage)
        border = int(np.median(away))
        if border >= away.max():
            border = int(away.max()) - 1
        if border < 0:
            return next(shards)
        return VantageNode(vantage, border, split(points[away <= border], left - 1), split(points[away > border], left - 1))

    return split(sample, levels)


def shards_of(tree: VantageNode | int, points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """(index into ``points``, shard) for every shard that each fingerprint belongs to."""
    found = []

    def walk(node: VantageNode | int, rows: np.ndarray) -> None:
        if not isinstance(node, VantageNode):
            found.append((rows, np.full(len(rows), node, np.int32)))
        elif len(rows):
            away = distance(points[rows], node.vantage)
            walk(node.inside, rows[away <= node.border])
            walk(node.outside, rows[away > node.border - radius])

    walk(tree, np.arange(len(points)))
    return np.concatenate([r for r, _ in found]), np.concatenate([s for _, s in found])


def groups_within(points: np.ndarray, radius: int) -> np.ndarray:
    """For each distinct fingerprint, the index of the first one it is connected to."""
    parent = np.arange(len(points))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return int(i)

    def unite(a: int, b: int) -> None:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)

    away = distance(points, points[:1]).astype(np.int16)
    edges = np.linspace(0, BITS, radius + 2).astype(int)
    for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
        block = (points >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
        order = np.lexsort((away, block))
        starts = np.flatnonzero(np.concatenate([[True], np.diff(block[order]) != 0]))
        sizes = np.diff(np.concatenate([starts, [len(order)]]))
        small = np.repeat(sizes <= 256, sizes)
        own, far, mine = points[order], away[order], np.repeat(np.arange(len(sizes)), sizes)
        # Small blocks, all at once: each fingerprint against the one `step` places on, until
        # that is in another block or too much further from the vantage point.
        at = np.flatnonzero(small)
        for step in range(1, 256):
            at = at[at + step < len(order)]
            at = at[(mine[at] == mine[at + step]) & (far[at + step] - far[at] <= radius)]
            if not len(at):
                break
            near = at[distance(own[at], own[at + step]) <= radius]
            for a, b in zip(order[near].tolist(), order[near + step].tolist()):
                unite(a, b)
        # Large blocks hold many near copies: follow links from one fingerprint to
        # those not reached yet, so a dense group costs little more than its size.
        for start, size in zip(starts[sizes > 256].tolist(), sizes[sizes > 256].tolist()):
            waiting = order[start : start + size]
            while len(waiting):
                reached, waiting = [waiting[0]], waiting[1:]
                while reached and len(waiting):
                    here = reached.pop()
                    near = distance(points[waiting], points[here]) <= radius
                    if near.any():
                        for other in waiting[near].tolist():
                            unite(int(here), other)
                            reached.append(other)
                        waiting = waiting[~near]
    return np.array([root(i) for i in range(len(points))], np.int64)


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """(node, label) of every fingerprint that has a neighbour; ``distinct`` holds one long column, without repeats."""
    spark = distinct.sparkSession
    column = distinct.columns[0]
    count = distinct.count()
    levels = int(np.clip(np.ceil(np.log2(max(1, count / SHARD_SIZE))), SHALLOWEST, DEEPEST))
    # The hash picks the same bounded sample on every run.
    share = min(1.0, _SAMPLE_PER_SHARD * (1 << levels) / max(count, 1))
    sample = distinct.where(F.pmod(F.xxhash64(column), F.lit(1 << 30)) < int(share * (1 << 30))).limit(
        2 * _SAMPLE_PER_SHARD << levels
    )
    tree = build_tree(np.sort(np.array([r[0] for r in sample.collect()], np.int64)).view(np.uint64), levels)

    def deal(batches):
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            rows, shards = shards_of(tree, points, radius)
            yield pa.RecordBatch.from_arrays([pa.array(shards), pa.array(points[rows].view(np.int64))], ["shard", "fingerprint"])

    def connect(members: pa.Table) -> pa.Table:
        points = np.sort(members.column("fingerprint").to_numpy()).view(np.uint64)
        first = groups_within(points, radius)
        linked = np.flatnonzero(first != np.arange(len(points)))
        return pa.table({"src": points[linked].view(np.int64), "dst": points[first[linked]].view(np.int64)})

    dealt = distinct.mapInArrow(deal, "shard int, fingerprint long")
    return connected_components(dealt.groupBy("shard").applyInArrow(connect, "src long, dst long"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, radius: int = 3
) -> DataFrame:
    """(id, text_hash, fingerprint, component_id, group) for every row of ``docs``.

    ``component_id`` is the smallest id in the row's group, itself included;
    ``group`` is one of the group's fingerprints and names it even where ids are
    missing.  A NULL id takes part but never names a group unless all are NULL;
    NULL and empty texts all have fingerprint 0 and so belong together, and
    repeated rows each get a row.
    """
    bound_batches(docs)
    seen = stored(
        docs.select(
            F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), fingerprint(text_col, shingle).alias("fingerprint")
        ),
        "fingerprints",
    )
    smallest = stored(seen.groupBy("fingerprint").agg(F.min("id").alias("smallest")), "distinct-fingerprints")
    labels = link_fingerprints(smallest.select("fingerprint"), radius).toDF("fingerprint", "group")
    grouped = labels.join(smallest, "fingerprint")
    # Stored for the same reason as below: one group may hold very many fingerprints.
    names = broadcast_if_small(stored(grouped.groupBy("group").agg(F.min("smallest").alias("component_id")), "group-names"))
    # Stored, so that the join below meets plain tables and can split a fingerprint that very many rows share.
    known = stored(
        smallest.join(labels, "fingerprint", "left").join(names, "group", "left").select(
            F.col("fingerprint"), F.coalesce("group", "fingerprint").alias("group"), F.coalesce("component_id", "smallest").alias("component_id")
        ),
        "fingerprint-groups",
    )
    return seen.join(known, "fingerprint").select(
        F.col("id").alias(id_col), "text_hash", "fingerprint", "component_id", "group"
    )


def keep_representatives(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stand for their group in ``groups`` (from ``near_duplicates``).

    The smallest id stays.  If it is repeated with several texts, or all ids of
    the group are NULL, the text with the smallest hash stays; of rows equal in
    id and text, one does.
    """
    own_id, own_hash = unused(docs, "_id", "_hash")
    groups = stored(groups.withColumnRenamed(id_col, own_id).withColumnRenamed("text_hash", own_hash), "groups")
    smallest = F.col(own_id).eqNullSafe(F.col("component_id"))
    leading = groups.where(smallest).groupBy("group", own_id, own_hash).agg(F.count(F.lit(1)).alias("copies"))
    chosen = leading.groupBy("group").agg(F.min(own_hash).alias("kept"), F.count(F.lit(1)).alias("texts"))
    contested = leading.join(chosen.where("texts > 1"), "group").where(F.col(own_hash) != F.col("kept"))
    dropped = stored(groups.where(~smallest).select(own_id, own_hash).unionByName(contested.select(own_id, own_hash)).distinct(), "dropped")
    same = F.col(id_col).eqNullSafe(F.col(own_id)) & (F.xxhash64(text_col) == F.col(own_hash))
    left = docs.join(broadcast_if_small(dropped), same, "left_anti")
    repeated = stored(leading.where("copies > 1").select(own_id, own_hash).distinct(), "repeated")
    if repeated.isEmpty():
        return left
    # Only repeated rows are grouped, so other texts are not shuffled for their sake.
    once = left.join(broadcast_if_small(repeated), same, "left_semi").withColumn(own_hash, F.xxhash64(text_col)).dropDuplicates([id_col, own_hash])
    return left.join(broadcast_if_small(repeated), same, "left_anti").unionByName(once.drop(own_hash))


def document_near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and group of every document: four-word shingles, at most four differing bits."""
    return near_duplicates(read_table(spark, source_dir, "documents"), shingle=4, radius=4).select(
        "doc_id", as_hex("fingerprint").alias("fingerprint"), "component_id"
    )
