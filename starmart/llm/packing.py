"""Packing documents into training sequences with hardly any padding.

Documents are placed one after another, as they are read, into windows of a fixed
number of tokens.  ``levels[h]`` counts the open windows that hold ``h`` tokens, and a
document goes to the level that leaves the sum of squares of these counts
smallest, an empty window included.  Keeping the levels even means that whatever
length comes next, some window fits it exactly, so most windows close full and
most documents stay in one piece.

A document longer than a window first fills windows of its own; only its rest is
placed.  Windows that are still open when a partition ends, or when too many are,
are joined and cut anew.  What is left then, less than one window, becomes sequences
whose lengths are powers of two, which need no padding.

Every partition packs by itself, so nothing is shuffled and a lost task is repeated
with the same result.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from starmart.llm.byte_pairs import Pieces, spans
from starmart.llm.common import ROW_BITS, bound_batches, read_table

TOKENIZER_FILE = "word_bpe_49k.json"
#: Token that ends every document.
END = 1
#: Mark of tokens that end a word, and punctuation that often follows one.
WORD_END = "</w>"
_TAILS = "!\"#$%&()*+,-./:;<=>?@[]^_{|}~"
#: Characters of words a worker remembers, and of text it splits at a time.
_REMEMBERED_CHARS = 8_000_000
_TEXT_CHARS = 1_000_000
#: Open windows a partition holds, and tokens it gathers before it hands rows on.
_OPEN_WINDOWS = 4_096
_TOKENS_PER_BATCH = 1_000_000

#: (document's place in its batch of input, first token, tokens)
Piece = tuple[tuple, int, np.ndarray]


class Remembered:
    """Pieces of text met so far, with their token ids."""

    def __init__(self) -> None:
        self.slots = Pieces()
        # These grow in place; numpy only looks at them while ids are taken.
        self.ids, self.ends = array("q"), array("q", [0])

    def learn(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Give the waiting pieces their ids, which lie one after another."""
        self.ids.frombytes(ids.tobytes())
        self.ends.frombytes((self.ends[-1] + np.cumsum(sizes, dtype=np.int64)).tobytes())
        self.slots.waiting = []

    def take(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces in these slots in a row, and how many each has."""
        ends = np.asarray(self.ends)
        sizes = ends[slots + 1] - ends[slots]
        return np.asarray(self.ids)[spans(ends[slots], sizes)], sizes


class WordEncoder:
    """Token ids of whole texts, for a tokenizer that drops white space and encodes the words between alone.

    Punctuation after a word's last letter is encoded apart too, so that a word is learnt once whatever follows it.
    """

    def __init__(self, path: str) -> None:
        # Spark runs one task per core already; threads for a few words each only cost time.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # in a text their names are ordinary characters
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.forget()

    def forget(self) -> None:
        self.words, self.parts, self.remembered = Remembered(), Remembered(), 0
        self.parts.slots[""]
        self.parts.learn(np.zeros(0, np.int64), np.zeros(1, np.int64))

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.int64), *map(self._encode, stretches(text))])

    def _encode(self, text: str) -> np.ndarray:
        if self.remembered > _REMEMBERED_CHARS:
            self.forget()
        words = text.replace("\n", " ").split(" ")
        slots = np.fromiter(map(self.words.slots.__getitem__, words), np.int64, len(words))
        if self.words.slots.waiting:
            self._learn(self.words.slots.waiting)
        return self.words.take(slots)[0]

    def _learn(self, words: list[str]) -> None:
        stems = [s if (s := word.rstrip(_TAILS)).isalpha() else "" for word in words]
        rests = [word[len(stem) :] for word, stem in zip(words, stems)]
        slots = []
        # Letters first: they can be encoded together.
        for parts in (stems, rests):
            slots.append(np.fromiter(map(self.parts.slots.__getitem__, parts), np.int64, len(parts)))
            if self.parts.slots.waiting:
                self.parts.learn(*self._encode_apart(self.parts.slots.waiting))
        ids, sizes = self.parts.take(np.column_stack(slots).ravel())
        self.remembered += sum(map(len, words))
        self.words.learn(ids, sizes.reshape(-1, 2).sum(axis=1))

    def _encode_apart(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each part in a row, and how many each has."""
        if all(map(str.isalpha, parts)):
            # One call for all: a word of letters has one token that ends it.  Where lower case
            # brings in another character some have more, and the parts are encoded one by one.
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(parts)], add_special_tokens=False)[0].ids)
            ends = np.flatnonzero(self.ends_word[ids])
            if len(ends) == len(parts):
                return ids, np.diff(ends, prepend=-1)
        new = [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(new), np.int64), np.fromiter(map(len, new), np.int64)


def stretches(text: str) -> Iterator[str]:
    """The text in parts of bounded length, cut at spaces; a longer word stays whole."""
    start = 0
    while len(text) - start > _TEXT_CHARS:
        cut = text.find(" ", start + _TEXT_CHARS)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut + 1
    yield text[start:]


class Windows:
    """Open windows by fill level, and the closed ones that wait to be handed on."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.open: list[list[list[Piece]]] = [[] for _ in range(length)]
        self.count = 0
        # What the sum of squares loses when a window leaves a level, and gains when one enters it.
        self.leaving = np.full(length, -(2**40), np.int64)
        self.leaving[0] = 0  # a new window leaves no level
        self.entering = np.ones(length + 1, np.int64)
        self.entering[length] = 0  # a full window is closed
        self.closed: list[list[Piece]] = []
        self.held = 0

    def _count(self, level: int) -> None:
        n = len(self.open[level])
        self.leaving[level] = 2 * n - 1 if n else -(2**40)
        self.entering[level] = 2 * n + 1

    def _close(self, pieces: list[Piece]) -> None:
        self.closed.append(pieces)
        self.held += sum(len(p[2]) for p in pieces)

    def add(self, doc: tuple, tokens: np.ndarray) -> None:
        """Place a document; only one longer than a window is cut."""
        start = len(tokens) // self.length * self.length
        for at in range(0, start, self.length):
            self._close([(doc, at, tokens[at : at + self.length])])
        size = len(tokens) - start
        if not size:
            return
        cost = self.entering[size:] - self.leaving[: self.length - size + 1]
        # Of equally good levels the fullest one.
        level = len(cost) - 1 - int(cost[::-1].argmin())
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.count -= 1
            self._count(level)
        pieces.append((doc, start, tokens[start:]))
        if level + size == self.length:
            self._close(pieces)
            return
        self.open[level + size].append(pieces)
        self.count += 1
        self._count(level + size)
        if self.count > _OPEN_WINDOWS:
            self.join(last=False)

    def join(self, last: bool) -> None:
        """Fill windows from all open ones by cutting; the ``last`` rest is split into powers of two."""
        pieces = [p for level in reversed(self.open) for window in level for p in window]
        for level in range(1, self.length):
            if self.open[level]:
                self.open[level] = []
                self._count(level)
        self.count = 0
        left = sum(len(p[2]) for p in pieces)
        window, room = [], self._room(left)
        for doc, start, tokens in pieces:
            while len(tokens):
                if left < self.length and not last:
                    # The rest of the last window is open again.
                    window.append((doc, start, tokens))
                    break
                taken = tokens[:room]
                window.append((doc, start, taken))
                start, tokens = start + len(taken), tokens[len(taken) :]
                room -= len(taken)
                if not room:
                    left -= sum(len(p[2]) for p in window)
                    self._close(window)
                    window, room = [], self._room(left)
        if window:
            self.open[left].append(window)
            self.count = 1
            self._count(left)

    def _room(self, left: int) -> int:
        """Length of the next sequence when ``left`` tokens remain: a whole window or the largest power of two."""
        return self.length if left >= self.length else 1 << max(0, left.bit_length() - 1)


def pack(
    docs: DataFrame, tokenizer_file: str, length: int = 2048, end: int = END, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's pieces and where they lie: (id, start, length, ids, doc_tokens, sequence_id, offset).

    A document is its text's token ids and then ``end``.  ``ids`` holds a piece's tokens
    as little-endian unsigned 32-bit integers, ``start`` counts those of its document before it and
    ``offset`` those of its sequence before it.  A sequence whose pieces make neither
    ``length`` tokens nor a power of two does not occur, so padding is never needed.

    NULL and empty texts are the end token alone.  Repeated rows are packed once each, and an
    empty table gives no rows.  Columns other than the two named are not read.
    ``tokenizer_file`` must be readable on every executor.
    """
    names = ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    schema = StructType(
        [StructField(id_col, docs.schema[id_col].dataType), *[StructField(n, BinaryType() if n == "ids" else LongType()) for n in names]]
    )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        windows, sequence = Windows(length), TaskContext.get().partitionId() << ROW_BITS
        id_type = None

        def rows() -> pa.RecordBatch:
            nonlocal sequence
            found = []
            for window in windows.closed:
                offset = 0
                for (doc_id, doc_tokens), start, tokens in window:
                    found.append((doc_id, start, len(tokens), tokens.astype("<u4").tobytes(), doc_tokens, sequence, offset))
                    offset += len(tokens)
                sequence += 1
            windows.closed, windows.held = [], 0
            types = [id_type, *[pa.binary() if n == "ids" else pa.int64() for n in names]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], schema.names)

        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                tokens = np.append(encoder.encode(text.as_py() or ""), end).astype(np.uint32)
                windows.add((doc_id.as_py(), len(tokens)), tokens)
                if windows.held >= _TOKENS_PER_BATCH:
                    yield rows()
        windows.join(last=True)
        if windows.closed:
            yield rows()

    bound_batches(docs)
    return docs.select(id_col, text_col).mapInArrow(packed, schema)


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of at most 2048 tokens, with a checksum of its ids."""
    pieces = pack(read_table(spark, source_dir, "documents"), default_tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
