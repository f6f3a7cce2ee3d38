"""Connected components of a graph held as an edge DataFrame.

Min-label propagation with shortcutting: every node starts labelled by the
smallest of itself and its neighbours; each round a node takes the smallest
label among its own and its neighbours', and then jumps to that label's own
label from the previous round.  A label is always some node of the same
component and only ever decreases, so the rounds end with every node labelled
by its component's smallest node.  Shortcutting lets labels travel along long
paths in far fewer rounds than the path length.

Each round is one join of edges with labels and one grouped ``min``
(combined map-side, so a hub node with millions of edges sends one partial
minimum per task), plus the jump.  Near the end almost every node of a giant
component has the same label, so the jump joins on the label and a salt: each
label's successor is repeated once per salt and no task gets all nodes that
share a label.  Only labels that some node holds and that have a smaller label
themselves take part, which soon are few.  The round's labels are written to the shared folder and read
back, which cuts lineage and survives lost executors; earlier rounds are
deleted as soon as nothing reads them.

Only nodes whose label changed in the previous round send offers.  A node
offers each label it takes exactly once, in the round after taking it, and
its neighbours then hold that label or a smaller one for good, so offering
an unchanged label again could never lower anything.  Late rounds therefore
join the edges with the few nodes still moving, not with the whole graph.

Which side of a join is sent whole to every executor is decided by counted
rows: files of node names are small beside the rows they hold, and repeated
rows are invisible in them, so an estimate from file sizes could fill the
driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import new_folder, remove_folder

_SALTS = 16
#: Rows up to which one side of a round's joins is sent whole to every executor.
_BROADCAST_ROWS = 100_000


def _sent(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` marked for a broadcast join if ``count`` is small, and for a shuffled one if not."""
    return F.broadcast(rows) if count <= _BROADCAST_ROWS else rows.hint("merge")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) where label is the smallest node of the node's component.

    ``edges`` has columns ``src`` and ``dst`` (one sortable type, non-NULL,
    undirected); an edge from a node to itself only makes it a node.
    """
    spark = edges.sparkSession
    folder = new_folder(spark, "components")
    edges.select(F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")).distinct().write.parquet(
        f"{folder}/edges"
    )
    pairs = spark.read.parquet(f"{folder}/edges")
    links = pairs.where("low < high")
    links = links.toDF("src", "dst").unionByName(links.toDF("dst", "src"))
    pairs.select("low", F.col("low").alias("node")).unionByName(pairs.select("low", F.col("high").alias("node"))).groupBy(
        "node"
    ).agg(F.min("low").alias("label")).withColumn("_changed", F.col("label") < F.col("node")).write.parquet(f"{folder}/round-0")
    written = spark.read.parquet(f"{folder}/round-0")
    round_no = 0
    while moving := written.where("_changed").count():
        labels = written.select("node", "label")
        mine = labels.withColumn("_old", F.col("label"))
        movers = written.where("_changed").select(F.col("node").alias("src"), "label")
        offers = links.join(_sent(movers, moving), "src").select(
            F.col("dst").alias("node"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("_old")
        )
        nearest = mine.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"), F.max("_old").alias("_old"))
        # A node's nearest label is one that some node held before this round.
        held = labels.where("label < node").join(labels.select(F.col("label").alias("node")).distinct().hint("merge"), "node", "left_semi")
        held.write.parquet(f"{folder}/jumps-{round_no}")
        held = spark.read.schema(held.schema).parquet(f"{folder}/jumps-{round_no}")
        jumps = held.select(
            F.col("node").alias("label"), F.col("label").alias("_next"), F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("_salt")
        )
        jumped = nearest.withColumn("_salt", F.pmod(F.xxhash64("node"), F.lit(_SALTS)).cast("int")).join(
            _sent(jumps, held.count() * _SALTS), ["label", "_salt"], "left"
        )
        round_no += 1
        jumped.select("node", F.coalesce("_next", "label").alias("label"), "_old").withColumn(
            "_changed", F.col("label") != F.col("_old")
        ).drop("_old").write.parquet(f"{folder}/round-{round_no}")
        written = spark.read.parquet(f"{folder}/round-{round_no}")
        remove_folder(spark, f"{folder}/round-{round_no - 1}")
        remove_folder(spark, f"{folder}/jumps-{round_no - 1}")
    remove_folder(spark, f"{folder}/edges")
    return written.select("node", "label")
