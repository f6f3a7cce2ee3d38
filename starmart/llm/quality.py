"""Text quality from a regularised quadratic discriminant over document statistics.

Every text is reduced to a few transformed statistics (word length, letter
case, symbol and repetition shares).  Each label's rows get a mean and a
covariance, the covariance shrunk towards the one of all rows and towards its
own diagonal, so that few or uniform rows still give an invertible matrix.  A
text's score is the probability of label 1 from the difference of the two
Gaussian log-densities; their Mahalanobis distances use Cholesky factors
computed once.

Statistics take one pass over the texts in Arrow batches and are stored; the
class moments are plain sums over all labelled rows, so nothing is sampled.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from starmart.llm.common import bound_batches, in_fold, read_table, stored

STATISTICS = (
    "word length",
    "distinct words",
    "repeated neighbours",
    "upper case",
    "digits",
    "exclamation marks",
    "other symbols",
)
_PLAIN_MARKS = b".,;:'\"?!()-"


def _share(part: float, whole: float) -> float:
    """Log of a share; the constants keep short texts and rare characters from counting as extreme."""
    return float(np.log(part / (whole + 30) + 0.003))


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of one whole text; NULL counts as empty."""
    words = (text or "").split()
    raw = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    printable = counts[33:127].sum()
    symbols = printable - upper - lower - digits - counts[list(_PLAIN_MARKS)].sum()
    n = len(words)
    return [
        float(np.log((len(raw) + 50) / (n + 7))),
        float(np.log((len(set(words)) + 30) / (n + 30))),
        _share(sum(map(operator.eq, words, words[1:])), n),
        _share(upper, upper + lower),
        _share(digits, len(raw)),
        _share(counts[33], len(raw)),
        _share(symbols, len(raw)),
    ]


@dataclass
class Discriminant:
    """One Gaussian per label: mean, inverse Cholesky factor, log-determinant with prior."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray
    constant: float | None = None

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(x), self.constant)
        log_density = [
            offset - 0.5 * np.square((x - mean) @ factor.T).sum(axis=1)
            for mean, factor, offset in zip(self.means, self.factors, self.offsets)
        ]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -500, 500)))


def fit(moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrinkage: float = 0.1) -> Discriminant:
    """Fit from each label's row count, sum and sum of outer products.

    With fewer than two rows of a label there is no covariance to estimate: the
    score is then the smoothed share of label 1, 0.5 when nothing is labelled.
    """
    counts = np.array([moments[k][0] if k in moments else 0 for k in (0, 1)], float)
    if counts.min() < 2:
        return Discriminant(*[np.zeros(0)] * 3, constant=float((counts[1] + 1) / (counts.sum() + 2)))
    centred = []
    for k in (0, 1):
        n, total, outer = moments[k]
        mean = total / n
        centred.append((mean, outer / n - np.outer(mean, mean)))
    pooled = sum(n * c for n, (_, c) in zip(counts, centred)) / counts.sum()
    means, factors, offsets = [], [], []
    for n, (mean, own) in zip(counts, centred):
        # Few rows lean more on what all rows share.
        lean = shrinkage + (1 - shrinkage) * len(mean) / (len(mean) + n)
        mixed = (1 - lean) * own + lean * pooled
        mixed = (1 - shrinkage) * mixed + shrinkage * np.diag(np.diag(mixed)) + 1e-4 * np.eye(len(mean))
        lower = np.linalg.cholesky(mixed)
        means.append(mean)
        factors.append(np.linalg.inv(lower))
        offsets.append(np.log(n / counts.sum()) - np.log(np.diag(lower)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(offsets))


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))


def class_moments(labelled: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Count, sum and sum of outer products of ``x`` per ``label``, summed by Spark."""
    d = len(STATISTICS)
    x = [F.col("x")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    rows = labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(v) for v in x]).alias("total"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("outer"),
    )
    found = {}
    for r in rows.collect():
        outer = np.zeros((d, d))
        for (i, j), v in zip(pairs, r["outer"]):
            outer[i, j] = outer[j, i] = v
        found[int(r["label"])] = (float(r["n"]), np.array(r["total"]), outer)
    return found


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3
) -> DataFrame:
    """(id, score, predicted) for every row of ``docs``, learned from ``labels`` (id, label).

    Labels other than 0 and 1, and labels without an id, teach nothing; an id
    labelled several times counts once, with the label it has most often (1 on
    a tie).  NULL and empty texts are scored like any other, repeated rows get
    equal scores, and an empty table gives an empty result.
    """
    bound_batches(docs)
    seen = stored(docs.select(F.col(id_col).alias("id"), text_statistics(F.col(text_col)).alias("x")), "text-statistics")
    known = (
        labels.toDF("id", "label").where("id is not null and label in (0, 1)")
        .groupBy("id").agg((F.avg("label") >= 0.5).cast("int").alias("label"))
    )
    model = fit(class_moments(seen.join(known, "id")))

    @F.arrow_udf("double")
    def score(x: pa.Array) -> pa.Array:
        return pa.array(model.score(x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)), pa.float64())

    return seen.select(F.col("id").alias(id_col), score("x").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def document_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    held_out = in_fold("doc_id", 5, 0)
    labels = read_table(spark, source_dir, "labels").where(~held_out).select("doc_id", "quality")
    return score_quality(read_table(spark, source_dir, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
