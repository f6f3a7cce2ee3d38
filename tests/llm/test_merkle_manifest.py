"""The manifest against trees hashed one node at a time."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.llm import merkle_manifest

FIELDS = ["doc_id", "source", "text"]


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes):
    """The top digest, and the siblings of every node level by level."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, merged = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for k, leaves in enumerate(owners[start : start + 16]):
                for leaf in leaves:
                    proofs[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(_hash("".join(run)))
            merged.append(sum(owners[start : start + 16], []))
        nodes, owners = above, merged
    return nodes[0], proofs


def _expected(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append((row[0] is not None, row[0] or 0, _leaf(row), row[0]))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([leaf for *_, leaf, _ in sorted(by_source[s], key=lambda r: r[:3])]) for s in sources]
    root, over = _tree([top for top, _ in trees])
    out = []
    for source, (subroot, proofs), above in zip(sources, trees, over):
        for (*_, leaf, doc_id), proof in zip(sorted(by_source[source], key=lambda r: r[:3]), proofs):
            out.append((doc_id, leaf, subroot, root, tuple(proof + above)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("sizes", [[1], [16], [17, 1], [0, 5, 257, 3], [700, 16, 256] + [1] * 300])
def test_matches_trees_hashed_one_node_at_a_time(spark, sizes):
    rng = random.Random(len(sizes))
    names = [None, *[f"s{i}é" for i in range(len(sizes))]]
    rows = [(0, s, rng.choice([None, "", "A b", "x:1-"])) for s, n in zip(names, sizes) for _ in range(n)]
    ids = rng.sample(range(10**6), len(rows))
    rows = [(i, *r[1:]) for i, r in zip(ids, rows)]
    rows += [rows[0], rows[0], (None, rows[0][1], "no id")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    # Names that the result has too.
    found = merkle_manifest.manifest(docs.withColumn("leaf", F.lit(1)).withColumn("tree", F.lit("x")), FIELDS)
    got = [(r.doc_id, r.leaf, r.subroot, r.root, tuple((p.left, p.right) for p in r.proof)) for r in found.collect()]
    assert sorted(got, key=repr) == _expected(rows)


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    rows = [(i, "s" if i % 3 else "t", "Text" if i % 2 else "text") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    now = merkle_manifest.row_digest([F.col("doc_id"), F.col("source"), F.lower("text")])
    found = merkle_manifest.manifest(docs, FIELDS, claimed=now).withColumn("folded", merkle_manifest.folded("claimed", "proof"))
    for r in found.withColumn("own", merkle_manifest.folded("leaf", "proof")).collect():
        assert r.own == r.root
        assert (r.folded == r.root) == (r.doc_id % 2 == 0)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert merkle_manifest.manifest(docs, FIELDS).count() == 0
