"""Near duplicates, benchmark leaks, boilerplate and shards against plain Python on rows made up here."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from starmart.llm import boilerplate, decontamination, near_duplicates, sharding


def _words(rng, n):
    return [rng.choice("ka lo mi ne pu ra so ti vu we".split()) + rng.choice("xyz") + str(rng.randint(0, 99)) for _ in range(n)]


def _simhash(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def copies():
    rng = random.Random(8)
    texts = []
    for _ in range(60):
        words = _words(rng, rng.randint(1, 200))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            edited = list(words)
            edited[rng.randrange(len(edited))] = "other"
            texts.append(" ".join(edited))
    return [*enumerate([*texts, texts[0], texts[0].upper(), None, "", " \t", "É é"], 1), (None, texts[5]), (2, texts[1]), (2, texts[1])]


def test_groups_match_all_pairs(spark, copies, monkeypatch):
    # Small shards, so that the tree has several levels here.
    monkeypatch.setattr(near_duplicates, "SHARD_SIZE", 16)
    docs = spark.createDataFrame(copies, "doc_id long, text string")
    rows = near_duplicates.near_duplicates(docs, shingle=4, radius=4).collect()
    prints = [_simhash(t, 4) for _, t in copies]
    parent = list(range(len(copies)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4:
                parent[root(i)] = root(j)
    members = defaultdict(list)
    for i, (doc_id, _) in enumerate(copies):
        members[root(i)].append(doc_id)
    expected = Counter((d, prints[i], min(x for x in members[root(i)] if x is not None)) for i, (d, _) in enumerate(copies))
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in rows) == expected
    kept = near_duplicates.keep_representatives(docs, near_duplicates.near_duplicates(docs, shingle=4, radius=4)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(min(x for x in m if x is not None) for m in members.values())


def test_dense_groups_connect_without_all_pairs():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**63, 3).astype(np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3000, 3)).astype(np.uint64), axis=1)
    points = np.unique(np.concatenate([base[i] ^ flips[i::3] for i in range(3)]))
    found = near_duplicates.groups_within(points, 4)
    near = np.bitwise_count(points[:, None] ^ points) <= 4
    label = np.arange(len(points))
    while True:
        lower = np.where(near, label, len(points)).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    assert (found == label).all()


def test_no_documents_at_all(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert decontamination.benchmark_leaks(empty, items).count() == 0
    assert boilerplate.drop_boilerplate(empty).count() == 0
    assert sharding.shard_by_bytes(empty, 4).count() == 0


def test_leaks_match_every_window(spark):
    rng = random.Random(2)
    items = [(i, " ".join(_words(rng, rng.randint(5, 40)))) for i in range(12)] + [(50, "too short"), (51, None), (52, "same " * 9)]
    docs = []
    for d in range(60):
        words = _words(rng, rng.randint(0, 150))
        if d % 2:
            leaked = items[rng.randrange(12)][1].split()
            for _ in range(d % 4 // 3):
                leaked[rng.randrange(len(leaked))] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = leaked
        docs.append((d, ", ".join(words).upper() if d % 3 else " ".join(words)))
    docs += [(None, items[0][1]), (7, items[1][1]), (7, docs[7][1]), (99, None), (98, "same " * 30)]

    def shingles(words):
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    expected = set()
    for doc_id, text in docs:
        words = re.findall(r"[a-z0-9]+", (text or "").lower())
        for item_id, item in items:
            target = re.findall(r"[a-z0-9]+", (item or "").lower())
            want = shingles(target)
            for i in range(max(1, len(words) - len(target) + 1)):
                have = shingles(words[i : i + len(target)])
                if want and (want & have).total() / (want | have).total() >= 0.8:
                    expected.add((doc_id, item_id))
    found = decontamination.benchmark_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(expected) > 15


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(i, "big" if i % 3 else None, f"own {i}\nmenu\n\nmore {i}\n{'rare' if i < 4 else f'x {i}'}") for i in range(60)]
    rows += [(100 + i, "tiny", "menu\nown") for i in range(3)] + [(200, "big", None), (201, "big", ""), (202, "big", "menu"), (1, "big", rows[1][2])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {(r.doc_id, r.text, r.lines_dropped) for r in boilerplate.drop_boilerplate(docs, max_ratio=0.2).collect()}
    assert found == {
        # A page of nothing but boilerplate stays whole, and a tiny site has too few pages to tell.
        (i, t.replace("\nmenu", ""), 1) if i < 60 else (i, t, 0) if t is not None else (i, None, 0)
        for i, _, t in rows
    }


def test_boilerplate_on_few_pages_but_not_in_copies(spark):
    # 3% of the pages have the footer; one text of two lines is repeated on 10% of them.
    rows = [(i, "site", f"own {i}\nmore {i}" + "\nfooter" * (i < 9)) for i in range(300)]
    rows += [(1000 + i, "site", "repeated\nas a whole") for i in range(30)]
    found = boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {(r.doc_id, r.text) for r in found} == {(i, t.replace("\nfooter", "")) for i, _, t in rows}
    assert sum(r.lines_dropped for r in found) == 9


def test_short_pages_lose_their_whole_frame(spark):
    rows = [(i, "site", f"header\nown {i}\n\nfooter") for i in range(20)] + [(50, "site", "header\nfooter")]
    found = boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {(r.doc_id, r.text, r.lines_dropped) for r in found} == {(i, f"own {i}\n", 2) for i in range(20)} | {(50, "header\nfooter", 0)}


def test_boilerplate_on_small_sites(spark):
    rows = [(i, "small", f"own {i}" + "\nfooter" * (i < 3)) for i in range(40)] + [(100 + i, "tiny", f"own {i}\nfooter") for i in range(2)]
    found = boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {r.doc_id for r in found if r.lines_dropped} == {0, 1, 2}


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(6)
    texts = ["é" * rng.randint(0, 400) + str(i) for i in range(3000)]
    # One text holds a third of all rows, another is a small group.
    rows = [*enumerate(texts), *((i, "hot" * 50) for i in range(1500)), *((None, None) for _ in range(3)), *((5, "few") for _ in range(4))]
    found = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 6).collect()
    assert Counter((r.doc_id, r["size"]) for r in found) == Counter((i, len((t or "").encode()) + 8) for i, t in rows)
    weight, slots = Counter(), defaultdict(list)
    for r in found:
        weight[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(6)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(weight.values()) < 1.05 * sum(weight.values()) / 6
    assert len({r.shard for r in found if r["size"] == 11 and r.doc_id == 5}) == 1
