"""Language of a text from a small convolutional network over its bytes.

The network reads fixed-length windows of bytes: an embedding per byte, filters
two, three and four bytes wide, the largest response of each filter anywhere in
the window, and a softmax over the languages.  Windows tile the whole text; the
text's answer is the mean of their log-probabilities, weighted by their bytes.

Training runs in numpy on a bounded sample of labelled texts; the trained
weights (a few kilobytes) travel with the function that Spark applies to Arrow
batches, so prediction is one scan without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import bound_batches, class_sample, in_fold, in_order, read_table, text_bytes, unused

WINDOW = 256
WIDEST = 4
#: Windows computed at a time, so that their activations stay in the CPU cache.
CHUNK = 128
UNDETERMINED = "und"


@dataclass
class ByteConvNet:
    languages: list[str]
    embedding: np.ndarray  # 256 x dims
    filters: np.ndarray  # (WIDEST * dims) x filters
    filter_bias: np.ndarray
    output: np.ndarray  # filters x languages
    output_bias: np.ndarray

    def pooled(self, flat: np.ndarray, argmax: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Largest response of each filter in each window, before the bias, and where it lies.

        ``flat`` holds whole windows followed by WIDEST - 1 more bytes.  Reading
        it from each of WIDEST offsets in steps of WIDEST covers every position,
        and each such reading is a plain matrix product.
        """
        n = len(flat) - (WIDEST - 1)
        seen = self.embedding[flat]
        best = where = None
        for shift in range(WIDEST):
            patches = seen[shift : shift + n].reshape(n // WIDEST, -1)
            response = (patches @ self.filters).reshape(n // WINDOW, WINDOW // WIDEST, -1)
            top = response.max(axis=1)
            if argmax:
                at = response.argmax(axis=1) * WIDEST + shift
                where = at if best is None else np.where(top > best, at, where)
            best = top if best is None else np.maximum(best, top)
        return best, where

    def log_probabilities(self, flat: np.ndarray) -> np.ndarray:
        hidden = np.maximum(self.pooled(flat)[0] + self.filter_bias, 0)
        return _log_softmax(hidden @ self.output + self.output_bias)

    def predict(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best language's index and its probability for each text."""
        flat, per_text, filled = windows(data, bounds)
        count = len(filled)
        scores = np.empty((count, len(self.languages)), np.float32)
        for i in range(0, count, CHUNK):
            j = min(count, i + CHUNK)
            scores[i:j] = self.log_probabilities(flat[i * WINDOW : j * WINDOW + WIDEST - 1])
        weight = np.maximum(filled, 1)
        starts = np.concatenate([[0], np.cumsum(per_text)[:-1]])
        total = np.add.reduceat(scores * weight[:, None], starts, axis=0) / np.add.reduceat(weight, starts)[:, None]
        odds = np.exp(_log_softmax(total))
        return odds.argmax(axis=1), odds.max(axis=1)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts laid out in whole zero-padded windows: the bytes, windows per text, bytes used per window."""
    sizes = np.diff(bounds)
    per_text = np.maximum(1, -(-sizes // WINDOW))
    starts = np.concatenate([[0], np.cumsum(per_text)])
    flat = np.zeros(starts[-1] * WINDOW + WIDEST - 1, np.uint8)
    for a, b, at in zip(bounds[:-1].tolist(), bounds[1:].tolist(), (starts[:-1] * WINDOW).tolist()):
        flat[at : at + b - a] = data[a:b]
    inside = np.arange(starts[-1]) - np.repeat(starts[:-1], per_text)
    return flat, per_text, np.clip(np.repeat(sizes, per_text) - inside * WINDOW, 0, WINDOW)


def train(
    samples: list[tuple[str, str]], dims: int = 8, per_width: int = 16, windows_per_text: int = 8, steps: int = 800, seed: int = 7
) -> ByteConvNet | None:
    """Fit the network by Adam on windows of the sampled texts; None without a text that is not empty."""
    samples = [s for s in samples if s[0]]
    languages = sorted({lang for _, lang in samples})
    if not languages:
        return None
    rng = np.random.default_rng(seed)
    xs, ys = [], []
    for text, lang in samples:
        raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        for start in rng.integers(0, max(1, len(raw) - WINDOW // 2), windows_per_text):
            # Cut lengths vary, so short texts look familiar later.
            piece = raw[start : start + int(rng.integers(16, WINDOW + 1) if rng.random() < 0.5 else WINDOW)]
            xs.append(np.pad(piece, (0, WINDOW - len(piece))))
            ys.append(languages.index(lang))
    x, y = np.array(xs, np.uint8), np.array(ys)
    widths = np.repeat([2, 3, 4], per_width)
    # A narrow filter is a wide one whose last bytes never count.
    mask = (np.arange(WIDEST)[:, None, None] < widths).repeat(dims, axis=1).reshape(WIDEST * dims, -1).astype(np.float32)
    net = ByteConvNet(
        languages,
        rng.normal(0, 0.5, (256, dims)).astype(np.float32),
        (rng.normal(0, 1 / np.sqrt(WIDEST * dims), mask.shape) * mask).astype(np.float32),
        np.zeros(len(widths), np.float32),
        rng.normal(0, 0.1, (len(widths), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    names = ("embedding", "filters", "filter_bias", "output", "output_bias")
    first, second = ({k: np.zeros_like(getattr(net, k)) for k in names} for _ in range(2))
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(x), 64)
        flat = np.concatenate([x[rows].ravel(), np.zeros(WIDEST - 1, np.uint8)])
        best, at = net.pooled(flat, argmax=True)
        hidden = np.maximum(best + net.filter_bias, 0)
        error = np.exp(_log_softmax(hidden @ net.output + net.output_bias))
        error[np.arange(len(rows)), y[rows]] -= 1
        error /= len(rows)
        back = (error @ net.output.T) * (hidden > 0)
        # Only the window position that won the pooling passes a gradient on.
        won = flat[(at + np.arange(len(rows))[:, None] * WINDOW)[..., None] + np.arange(WIDEST)]
        patches = net.embedding[won].reshape(len(rows), len(widths), -1)
        to_bytes = np.zeros_like(net.embedding)
        np.add.at(to_bytes, won, (back[..., None] * net.filters.T).reshape(*won.shape, dims))
        gradients = {
            "embedding": to_bytes,
            "filters": np.einsum("bf,bfk->kf", back, patches) * mask,
            "filter_bias": back.sum(axis=0),
            "output": hidden.T @ error,
            "output_bias": error.sum(axis=0),
        }
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in gradients.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.001 * (g * g - second[k])
            move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
            setattr(net, k, (getattr(net, k) - rate * move).astype(np.float32))
    return net


def identify(docs: DataFrame, net: ByteConvNet | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from every whole text.

    A text that is NULL, empty or without any letter is ``und`` with score 0,
    as is every text when there was nothing to train on.  Columns of these names
    that ``docs`` already has are replaced; repeated rows get equal answers.
    """

    @F.arrow_udf("lang string, score double")
    def language(texts: pa.Array) -> pa.Array:
        # A few texts at a time, so that their windows take little memory beside the batch itself.
        found = [net.predict(*text_bytes(texts.slice(i, 256))) for i in range(0, len(texts), 256)]
        best = np.concatenate([np.zeros(0, np.int64), *(b for b, _ in found)])
        odds = np.concatenate([np.zeros(0), *(o for _, o in found)])
        names = pa.array(net.languages).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(odds)], ["lang", "score"])

    readable = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    if net is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    bound_batches(docs)
    (answer,) = unused(docs, "_language")
    found = docs.withColumn(answer, language(F.col(text_col).cast("binary")))
    return found.withColumns(
        {
            "lang_pred": F.when(readable, F.col(answer)["lang"]).otherwise(UNDETERMINED),
            "score": F.when(readable, F.col(answer)["score"]).otherwise(0.0),
        }
    ).drop(answer)


def learn(docs: DataFrame, lang_col: str = "lang", texts_per_language: int = 500) -> ByteConvNet | None:
    """Train on at most about ``texts_per_language`` distinct labelled texts of each language."""
    known = docs.select(F.col("text"), F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    return train(in_order(class_sample(known, "lang", texts_per_language, "text")))


def document_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, source_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    net = learn(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), net).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
