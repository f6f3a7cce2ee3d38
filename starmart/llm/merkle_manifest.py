"""A manifest of hash trees: one root for a dataset, and a proof of every row against it.

The leaf of a row is the SHA-256 of its fields.  The rows of a source, in order of
id, form a tree: every 16 consecutive digests are hashed to their parent until one is
left, the source's own root.  These roots, in order of source, form one more tree.
A row is checked against the one root with the digests beside its way up: its own
leaf, hashed with them level by level, must end at the root.

Nodes are gathered in aligned blocks of 256.  A block keeps each of its levels as one
string of hex digests, 64 characters each, so a parent is the hash of a substring
at a fixed place, and the digests beside a node are the substrings to its left
and right.  The blocks' own roots are the nodes of the next pass.  No task holds more
than a block, however many rows a source has, and texts never leave the task that
reads them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import broadcast_if_small, stored
from starmart.operators.keys import COPY_ID, copy_ids, release_keyed, with_dense_key

#: Digests hashed to one parent, and nodes of a block: two levels.
RUN = 16
BLOCK = RUN * RUN
_HEX = 64


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row as hex text: each field as its length in UTF-8 bytes, ``:`` and value, or ``-`` if NULL."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parents(level: str) -> str:
    """The level above a level: the hash of every run of digests, as one string."""
    run = RUN * _HEX
    hashed = f"transform(sequence(0, (octet_length({level}) - 1) div {run}), i -> sha2(substring({level}, i * {run} + 1, {run}), 256))"
    return f"cast(array_join({hashed}, '') as binary)"


def _beside(level: str, at: str) -> str:
    """The digests left and right of node ``at`` in its run."""
    left = f"substring({level}, ({at}) div {RUN} * {RUN * _HEX} + 1, ({at}) % {RUN} * {_HEX})"
    right = f"substring({level}, (({at}) + 1) * {_HEX} + 1, ({RUN - 1} - ({at}) % {RUN}) * {_HEX})"
    return f"named_struct('left', cast({left} as string), 'right', cast({right} as string))"


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, size, place, digest, row) gathered in blocks with their levels and their top digest.

    ``size`` is the number of nodes in the tree; a tree of one node is its own top, and
    one of up to 16 ends after a single level.
    """
    gathered = nodes.groupBy("tree", "size", F.expr(f"place div {BLOCK}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes")
    )
    levels = gathered.select(
        "tree", "size", "block", F.col("nodes.row").alias("rows"),
        F.array_join("nodes.digest", "").cast("binary").alias("level_0"),
    ).withColumn("level_1", F.expr(_parents("level_0")))
    top = F.when(F.col("size") == 1, F.col("level_0")).when(F.col("size") <= RUN, F.col("level_1")).otherwise(F.expr(_parents("level_1")))
    return stored(levels.withColumn("top", top.cast("string")), "hash-blocks")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of every pass, up to the one in which each tree is a single block."""
    passes = [_blocks(nodes)]
    largest = passes[0].agg(F.max("size")).first()[0] or 0
    while largest > BLOCK:
        largest = -(-largest // BLOCK)
        above = passes[-1].select(
            "tree", F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size"), F.col("block").alias("place"),
            F.col("top").alias("digest"), F.lit(None).cast("string").alias("row"),
        )
        passes.append(_blocks(above))
    return passes


def _descend(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """Each node's row with its proof, from ``above``: what follows each tree's top (tree, proof, and columns to hand down)."""
    handed = [c for c in above.columns if c not in ("tree", "proof")]
    found = above.withColumn("place", F.lit(0).cast("long"))
    own = f"slice(array({_beside('level_0', 'i')}, {_beside('level_1', f'i div {RUN}')}), 1, if(size = 1, 0, if(size <= {RUN}, 1, 2)))"
    each = f"transform(rows, (row, i) -> named_struct('row', row, 'place', block * {BLOCK} + i, 'proof', concat({own}, proof)))"
    for blocks in reversed(passes):
        joined = blocks.join(found.withColumnRenamed("place", "block"), ["tree", "block"])
        found = joined.select("tree", *handed, F.explode(F.expr(each)).alias("node")).select("tree", *handed, "node.*")
    return found


def manifest(
    docs: DataFrame, fields: Sequence[str], id_col: str = "doc_id", source_col: str = "source", claimed: Column | None = None
) -> DataFrame:
    """(id, leaf, claimed, subroot, root, proof) of every row.

    ``leaf`` is the digest of the row's ``fields``, ``subroot`` that of its source's tree and ``root`` that of all sources.
    ``proof`` lists, level by level from leaf to root, the digests to the left and right that are hashed with the row's own.
    ``claimed`` is a digest that travels with its row, such as one taken of another copy, for ``folded`` to check; by
    default the leaf itself.

    A NULL source is a source of its own and comes first, as does a NULL id within its source.  Rows of equal id are in order of their leaf;
    repeated rows are leaves of their own.  An empty table gives no rows.
    """
    leaf = row_digest([F.col(f"`{f}`") for f in fields])
    leaves = stored(
        copy_ids(docs).select(
            F.col(source_col).alias("source"), F.col(id_col).alias("id"), leaf.alias("leaf"),
            (leaf if claimed is None else claimed).alias("claimed"), COPY_ID,
        ),
        "leaves",
    )
    ranked = with_dense_key(leaves, "rank", ["source", "id", "leaf", "claimed"], start=0, tiebreak=COPY_ID)
    # A source's tree is named by the rank of its first row.
    sources = stored(
        with_dense_key(ranked.groupBy("source").agg(F.min("rank").alias("tree"), F.count(F.lit(1)).alias("size")), "place", ["source"], start=0),
        "sources",
    )
    row = F.struct("id", "leaf", F.nullif("claimed", "leaf").alias("claimed"))
    trees = broadcast_if_small(sources.withColumnRenamed("source", "_source"))
    named = ranked.join(trees, F.col("source").eqNullSafe(F.col("_source")))
    passes = _climb(named.select("tree", "size", (F.col("rank") - F.col("tree")).alias("place"), F.col("leaf").alias("digest"), row.alias("row")))
    release_keyed(ranked)

    tops = passes[-1].select("tree", F.col("top").alias("subroot")).join(sources.select("tree", "place"), "tree")
    count = sources.count()
    over = _climb(
        tops.select(
            F.lit(0).cast("long").alias("tree"), F.lit(count).alias("size"), "place", F.col("subroot").alias("digest"),
            F.struct(F.col("tree").alias("source_tree"), "subroot").alias("row"),
        )
    )
    end = over[-1].select("tree", F.expr("cast(array() as array<struct<left: string, right: string>>)").alias("proof"), F.col("top").alias("root"))
    above = _descend(over, end).select(F.col("row.source_tree").alias("tree"), "row.subroot", "root", "proof")
    return _descend(passes, above).select(
        F.col("row.id").alias(id_col), "row.leaf", F.coalesce("row.claimed", "row.leaf").alias("claimed"), "subroot", "root", "proof"
    )


def folded(digest: Column | str, proof: Column | str) -> Column:
    """The root that a digest leads to by a proof; it equals the manifest's root only for the row's own leaf."""
    step = lambda own, beside: F.sha2(F.concat(beside["left"], own, beside["right"]), 256)
    return F.aggregate(proof, F.col(digest) if isinstance(digest, str) else digest, step)


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of a proof's digests in order, to compare proofs without moving them."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)
