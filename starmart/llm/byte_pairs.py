"""Byte-level byte-pair encoding of whole texts, and decoding.

A text is cut by the tokenizer's split pattern; each piece starts as single
bytes, and the adjacent pair with the lowest merge rank, leftmost first, is
joined until no pair has a rank.  A segment tree over the piece's byte positions
holds the rank of the pair that starts at each position, and its root names the
leftmost pair of lowest rank.  A merge changes the pairs at three positions (the
merged token, its left neighbour and the token swallowed), each a walk from leaf
to root, so a piece of n bytes costs n log n even when it is a single word of a
million letters.

Many pieces of like size are merged side by side in numpy.  Each Python worker
remembers the pieces it has met, up to a fixed number, so running text mostly
costs the split and a lookup.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from starmart.llm.common import bound_batches, read_table

#: Split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: No pair: larger than any (rank, position).
NEVER = np.int64(2**62)
_POSITION_BITS = 32
_REMEMBERED = 200_000
#: Cells of the trees held at a time, and characters of text split at a time.
_TREE_CELLS = 1 << 19
_TEXT_CHARS = 1_000_000


class Pieces(dict):
    """Piece -> slot; a piece not met before gets the next slot and waits to be encoded."""

    def __init__(self) -> None:
        super().__init__()
        self.waiting: list[str] = []

    def __missing__(self, piece: str) -> int:
        slot = self[piece] = len(self)
        self.waiting.append(piece)
        return slot


class BytePairs:
    """Encoder and decoder for one table of token bytes and ranks (a token's id is its rank)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        sizes = np.array([len(t) for t in tokens])
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_ends = np.cumsum(sizes)
        self.token_sizes = sizes
        self.byte_tokens = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int64)
        if self.byte_tokens.min() < 0:
            raise ValueError("the rank table lacks single bytes, so some texts could not be encoded")
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = np.fromiter(pairs, np.int64, len(pairs))
        self._build_pair_table(keys, np.fromiter(pairs.values(), np.int64, len(pairs)))
        self.forget()

    def forget(self) -> None:
        self.pieces = Pieces()
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def _build_pair_table(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """Open-addressing table: a pair lies at its hash or within ``self.reach`` places after it."""
        self.shift = np.uint64(64 - max(4, int(4 * len(keys)).bit_length()))
        size = 1 << int(64 - int(self.shift))
        self.pair_keys = np.full(size + 64, -1, np.int64)
        self.pair_ranks = np.full(size + 64, -1, np.int64)
        at, self.reach = self._hash(keys), 0
        while len(keys):
            free = self.pair_keys[at] < 0
            _, first = np.unique(at, return_index=True)
            placed = np.zeros(len(at), bool)
            placed[first] = True
            placed &= free
            self.pair_keys[at[placed]], self.pair_ranks[at[placed]] = keys[placed], ranks[placed]
            keys, ranks, at = keys[~placed], ranks[~placed], at[~placed] + 1
            self.reach += 1

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of adjacent tokens joins to; -1 for none."""
        keys = left << 32 | right
        at = self._hash(keys)
        found = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], -1)
        open_ = np.flatnonzero((found < 0) & (self.pair_keys[at] >= 0))
        for step in range(1, self.reach):
            if not len(open_):
                break
            near = at[open_] + step
            hit = self.pair_keys[near] == keys[open_]
            found[open_[hit]] = self.pair_ranks[near[hit]]
            open_ = open_[~hit & (self.pair_keys[near] >= 0)]
        return found

    def _merge(self, raw: list[bytes], leaves: int) -> list[np.ndarray]:
        """Token ids of pieces that have at most ``leaves`` (a power of two) bytes."""
        n = len(raw)
        sizes = np.array([len(r) for r in raw])
        place = np.arange(leaves)
        inside = place < sizes[:, None]
        tokens = np.zeros((n, leaves), np.int64)
        tokens[inside] = self.byte_tokens[np.frombuffer(b"".join(raw), np.uint8)]
        # Neighbours among the positions that still start a token; the size stands for "no more".
        after = np.minimum(place + 1, sizes[:, None])
        before = np.broadcast_to(place - 1, (n, leaves)).copy()
        tree = np.full((n, 2 * leaves), NEVER)
        paired = place[:-1] + 1 < sizes[:, None]
        rank = self.pair_rank(tokens[:, :-1][paired], tokens[:, 1:][paired])
        tree[:, leaves:-1][paired] = np.where(rank < 0, NEVER, rank << _POSITION_BITS | np.nonzero(paired)[1])
        level = leaves
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        alive = inside.copy()
        rows = np.arange(n)
        tokens, after, before, alive, tree = (a.ravel() for a in (tokens, after, before, alive, tree))
        while True:
            lowest = tree[rows * 2 * leaves + 1]
            rows, lowest = rows[lowest < NEVER], lowest[lowest < NEVER]
            if not len(rows):
                break
            at, base, size = lowest & ((1 << _POSITION_BITS) - 1), rows * leaves, sizes[rows]
            swallowed = after[base + at]
            following = after[base + swallowed]
            tokens[base + at] = lowest >> _POSITION_BITS
            alive[base + swallowed] = False
            after[base + at] = following
            more = following < size
            before[(base + following)[more]] = at[more]
            previous = before[base + at]
            less = previous >= 0
            # The three pairs that changed: swallowed one gone, merged token with its right and its left neighbour.
            right, left = np.full(len(rows), NEVER), np.full(len(rows), NEVER)
            rank = self.pair_rank(
                np.concatenate([tokens[(base + at)[more]], tokens[(base + previous)[less]]]),
                np.concatenate([tokens[(base + following)[more]], tokens[(base + at)[less]]]),
            )
            rank = np.where(rank < 0, NEVER, rank << _POSITION_BITS)
            cut = int(more.sum())
            right[more] = rank[:cut] | np.where(rank[:cut] < NEVER, at[more], 0)
            left[less] = rank[cut:] | np.where(rank[cut:] < NEVER, previous[less], 0)
            root = rows * 2 * leaves
            # Without a left neighbour the swallowed position is written twice instead.
            node = np.concatenate([swallowed, np.where(less, previous, swallowed), at]) + leaves
            root = np.concatenate([root] * 3)
            tree[root + node] = np.concatenate([np.full(len(rows), NEVER), left, right])
            while node[0] > 1:
                node >>= 1
                child = root + 2 * node
                tree[root + node] = np.minimum(tree[child], tree[child + 1])
        counts = alive.reshape(n, leaves).sum(axis=1)
        return np.split(tokens[alive].astype(np.int32), np.cumsum(counts)[:-1])

    def encode_pieces(self, pieces: list[str]) -> list[np.ndarray]:
        """Token ids of each piece on its own."""
        raw = [p.encode("utf-8", "replace") for p in pieces]
        ids: list[np.ndarray] = [None] * len(raw)
        by_leaves: dict[int, list[int]] = {}
        for i, piece in enumerate(raw):
            whole = self.ranks.get(piece)
            if whole is not None:
                ids[i] = np.array([whole], np.int32)
            else:
                by_leaves.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for leaves, members in by_leaves.items():
            side_by_side = max(1, _TREE_CELLS // (2 * leaves))
            for k in range(0, len(members), side_by_side):
                some = members[k : k + side_by_side]
                for i, tokens in zip(some, self._merge([raw[i] for i in some], leaves)):
                    ids[i] = tokens
        return ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts in a row, and how many each text has."""
        if len(self.pieces) > _REMEMBERED:
            self.forget()
        slots, counts = [], []
        for text in texts:
            found = self.split(text)
            slots.append(np.fromiter(map(self.pieces.__getitem__, found), np.int64, len(found)))
        if self.pieces.waiting:
            fresh = self.encode_pieces(self.pieces.waiting)
            self.ids = np.concatenate([self.ids, *fresh])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(f) for f in fresh])])
            self.pieces.waiting = []
        slot = np.concatenate(slots) if slots else np.zeros(0, np.int64)
        sizes = self.starts[slot + 1] - self.starts[slot]
        ends = np.cumsum(sizes)
        text_ends = np.cumsum([len(s) for s in slots])
        counts = np.diff(np.concatenate([[0], ends])[np.concatenate([[0], text_ends])]) if slots else np.zeros(0, np.int64)
        return self.ids[spans(self.starts[slot], sizes)], counts

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the tokens stand for."""
        sizes = self.token_sizes[ids]
        return self.token_bytes[spans(self.token_ends[ids] - sizes, sizes)]


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each span, one after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(total)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> BytePairs:
    return BytePairs(read_ranks(path))


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive slices of ``data`` (``sizes`` in bytes) as a binary array."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def batches(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in groups of bounded length, NULL as empty; a longer text is a group of its own."""
    group, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        if group and size + len(text) > _TEXT_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (little-endian unsigned 32-bit integers) and ``decoded`` (their bytes) for its text.

    Every text is encoded whole, without special tokens; NULL counts as empty
    and gives no tokens.  The text column itself is left out, as ``decoded``
    holds the same bytes, and columns of the two new names are replaced.
    ``rank_file`` must be readable on every executor, as tokenizer files
    installed with the Python environment are.
    """
    carried = [f for f in docs.schema.fields if f.name not in (text_col, "token_ids", "decoded")]
    schema = StructType([*carried, StructField("token_ids", BinaryType()), StructField("decoded", BinaryType())])

    def encode(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(rank_file)
        for batch in incoming:
            start = 0
            # Results leave in small pieces, so a batch of long texts is never held several times over.
            for group in batches(batch.column(batch.num_columns - 1)):
                ids, counts = tokenizer.encode(group)
                ends = np.concatenate([[0], np.cumsum(tokenizer.token_sizes[ids])])
                bounds = ends[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
                rows = batch.slice(start, len(group))
                start += len(group)
                yield pa.RecordBatch.from_arrays(
                    [
                        *rows.columns[:-1],
                        _binary(ids.astype("<u4").view(np.uint8), 4 * counts),
                        _binary(tokenizer.decode(ids), np.diff(bounds)),
                    ],
                    schema.names,
                )

    bound_batches(docs)
    return docs.select(*[F.col(f"`{f.name}`") for f in carried], text_col).mapInArrow(encode, schema)


def token_digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded bytes, to compare encodings without moving them."""
    return encoded.select(
        id_col,
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_tokens_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of every document's encoding and of its decoding."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return token_digests(encode_texts(docs, default_rank_file()))
