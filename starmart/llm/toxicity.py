"""Toxicity from weak supervision: many rough voters, a label model, a linear classifier.

1. *Voters.*  Insult lexicons of four languages, lexicons of words and word
   beginnings that stand out in texts already labelled toxic, patterns of
   address, repeated insults and shouted ones each vote toxic, clean or nothing
   on a text.
2. *Label model.*  The true label is a hidden class.  Expectation-maximisation
   finds how often each voter votes each way in either class and how voters
   move together within a class; the shared covariance keeps voters that merely
   repeat each other from counting twice.  It gives every text a posterior.
3. *Classifier.*  Logistic regression learns those posteriors from counts that
   any text has, so it needs no labels and no label model when it is applied.

Learning uses a bounded sample of labelled texts; scoring is one scan over all
texts in Arrow batches.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import bound_batches, class_sample, in_fold, in_order, read_table

#: Common English insults: the one lexicon that needs no labelled text.
INSULTS = frozenset(
    "idiot idiots moron morons stupid dumb trash garbage scum loser losers clown pathetic worthless disgusting "
    "vermin filth filthy imbecile cretin jerk bastard bitch whore slut retard fool ugly hate".split()
)
#: Common insults of other languages, without words that are harmless in a language beside them.
INSULTS_ABROAD = {
    "de": frozenset(
        "trottel depp vollidiot dummkopf blödmann arschloch abschaum versager widerlich erbärmlich dreckskerl "
        "missgeburt hurensohn schlampe wichser schwachkopf".split()
    ),
    "fr": frozenset(
        "imbécile crétin abruti connard connasse salaud salope ordure débile minable pourriture raclure pathétique "
        "enfoiré bouffon dégueulasse".split()
    ),
    "es": frozenset(
        "idiota imbécil estúpido estúpida cretino escoria gilipollas cabrón puta patético asqueroso asquerosa inútil "
        "tarado payaso basura".split()
    ),
}


def _any_of(*lexicons: frozenset[str]) -> str:
    return "(?:%s)" % "|".join(sorted(frozenset().union(*lexicons)))


#: Being called names: "you are a ...".
ADDRESS = re.compile(r"\byou(?: are|'re)? (?:a |an |such )?(?:\w+ )?%s\b" % _any_of(INSULTS))
#: The same in the other languages.
ADDRESS_ABROAD = re.compile(
    r"\b(?:du (?:bist )?(?:so )?(?:ein |eine )?|(?:tu es|t'es) (?:un |une )?|espèce d(?:e |')|eres (?:un |una )?|pedazo de )(?:\w+ )?%s\b"
    % _any_of(*INSULTS_ABROAD.values())
)
#: Being sent away, which needs no insult, and a word of each such phrase.
DISMISSAL = re.compile(r"\b(?:shut up|drop dead|get lost)\b")
_DISMISSAL_WORDS = frozenset({"shut", "dead", "lost"})
#: A word in capitals or before an exclamation mark.
_SHOUTED = re.compile(r"\b[^\W\d_a-zß-öø-ÿ]{3,}\b|[^\W\d_]+(?=!)")
_WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that are mined; 0 stands for the whole word.
BEGINNINGS = (0, 5, 6, 7)
_REMEMBERED = 200_000
#: What each voter counts, with the count from which it votes toxic and whether it votes clean at none.
VOTERS = (
    ("English insults", 2, True),
    *((f"marked words, first {n} letters" if n else "marked words", 2, True) for n in BEGINNINGS),
    ("English address", 1, False),
    *((f"insults: {language}", 2, False) for language in INSULTS_ABROAD),
    ("address in other languages", 1, False),
    ("insults used again", 2, False),
    ("marked words used again", 2, False),
    ("insults shouted", 1, False),
)


def log_likelihood_ratio(toxic: float, clean: float, toxic_rows: int, clean_rows: int) -> float:
    """How surprising it is that a term's texts split like this between the labels."""
    n, share = toxic + clean, toxic_rows / (toxic_rows + clean_rows)
    parts = ((toxic, n * share), (clean, n * (1 - share)))
    return 2 * sum(seen * np.log(seen / expected) for seen, expected in parts if seen)


def mine_lexicons(texts: list[tuple[str, int]], surprise: float = 15.0) -> list[frozenset[str]]:
    """Terms of each kind in BEGINNINGS that mark toxic texts well beyond chance."""
    rows = Counter(int(label) for _, label in texts)
    if not rows[0] or not rows[1]:
        return [frozenset()] * len(BEGINNINGS)
    found = []
    for size in BEGINNINGS:
        seen = (Counter(), Counter())
        for text, label in texts:
            seen[int(label)].update({w[:size] if size else w for w in set(_WORD.findall(text.lower())) if len(w) >= size})
        found.append(
            frozenset(
                term
                for term, n in seen[1].items()
                if n / rows[1] > 3 * seen[0][term] / rows[0]
                and log_likelihood_ratio(n, seen[0][term], rows[1], rows[0]) >= surprise
            )
        )
    return found


@dataclass
class Evidence:
    """What the voters look at, counted in a text; the lexicons are the mined ones."""

    lexicons: list[frozenset[str]]
    _known: dict[str, int] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {"lexicons": self.lexicons, "_known": {}}

    def _lexicons_of(self, word: str) -> int:
        """Bit set of the lexicons that hold the word: English, mined, other languages; remembered for the next text."""
        held = [
            word in INSULTS,
            *(len(word) >= size and (word[:size] if size else word) in terms for size, terms in zip(BEGINNINGS, self.lexicons)),
            *(word in terms for terms in INSULTS_ABROAD.values()),
        ]
        bits = sum(1 << i for i, yes in enumerate(held) if yes)
        if len(self._known) >= _REMEMBERED:
            self._known.clear()
        self._known[word] = bits
        return bits

    def counts(self, text: str | None) -> list[float]:
        """One count for each of VOTERS, and the number of distinct words."""
        text = text or ""
        lower = text.lower()
        words = _WORD.findall(lower)
        distinct = set(words)
        get = self._known.get
        marked = {w: b for w in distinct if (b if (b := get(w)) is not None else (b := self._lexicons_of(w)))}
        dismissed = 0 if _DISMISSAL_WORDS.isdisjoint(distinct) else len(DISMISSAL.findall(lower))
        # Most texts hold no marked word, which everything below needs.
        if not marked:
            return [0] * _ENGLISH_ADDRESS + [dismissed] + [0] * (len(VOTERS) - _ENGLISH_ADDRESS - 1) + [len(distinct)]
        mined = len(BEGINNINGS)
        hits = [sum(b >> i & 1 for b in marked.values()) for i in range(1 + mined + len(INSULTS_ABROAD))]
        insults = {w for w, b in marked.items() if b & 1 or b >> (1 + mined)}
        uses = Counter(w for w in words if w in marked)
        return [
            *hits[: 1 + mined],
            dismissed + (len(ADDRESS.findall(lower)) if hits[0] else 0),
            *hits[1 + mined :],
            len(ADDRESS_ABROAD.findall(lower)) if any(hits[1 + mined :]) else 0,
            sum(uses[w] - 1 for w in insults),
            sum(uses[w] - 1 for w, b in marked.items() if b & 2),
            sum(w.lower() in insults for w in _SHOUTED.findall(text)) if insults else 0,
            len(distinct),
        ]


_ENGLISH_ADDRESS = 1 + len(BEGINNINGS)


def votes(counts: np.ndarray) -> np.ndarray:
    """1 (toxic), 0 (no vote) or -1 (clean) of each voter on each text, by the rules in VOTERS."""
    seen = counts[:, :-1]
    toxic_from, says_clean = (np.array(rule) for rule in list(zip(*VOTERS))[1:])
    # A repeated or shouted insult is no sign of a clean text to the lexicons that lack it.
    quiet = seen[:, _ENGLISH_ADDRESS:].max(axis=1, keepdims=True) == 0
    return np.where(seen >= toxic_from, 1.0, np.where(says_clean & (seen == 0) & quiet, -1.0, 0.0))


@dataclass
class LabelModel:
    """Votes in each class: their means (the voters' accuracies) and shared covariance."""

    means: np.ndarray
    precision: np.ndarray
    log_odds: float

    @classmethod
    def fit(cls, ballot: np.ndarray, rounds: int = 50, noise: float = 0.1) -> LabelModel:
        toxic = (ballot.max(axis=1) > 0).astype(float)
        for _ in range(rounds):
            weight = np.stack([1 - toxic, toxic]) + 1e-6
            means = weight @ ballot / weight.sum(axis=1, keepdims=True)
            off = [ballot - m for m in means]
            shared = sum((w[:, None] * o).T @ o for w, o in zip(weight, off)) / len(ballot)
            model = cls(means, np.linalg.inv(shared + noise * np.eye(len(shared))), float(np.log(weight[1].sum() / weight[0].sum())))
            before, toxic = toxic, model.posterior(ballot)
            if np.abs(toxic - before).max() < 1e-4:
                break
        return model

    def posterior(self, ballot: np.ndarray) -> np.ndarray:
        clean, toxic = (np.einsum("ni,ij,nj->n", o, self.precision, o) for o in (ballot - m for m in self.means))
        return 1 / (1 + np.exp(np.clip((clean - toxic) / -2 - self.log_odds, -500, 500)))


@dataclass
class ToxicityModel:
    evidence: Evidence
    weights: np.ndarray

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        return _probability(_features(np.array([self.evidence.counts(t) for t in texts], float).reshape(-1, len(VOTERS) + 1)) @ self.weights)


def _features(counts: np.ndarray) -> np.ndarray:
    hits, size = counts[:, :-1], np.log1p(counts[:, -1:]) / 10
    return np.hstack([np.minimum(hits, 1), np.log1p(np.maximum(hits - 1, 0)), size, np.ones_like(size)])


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _logistic_regression(x: np.ndarray, target: np.ndarray, ridge: float = 0.3, rounds: int = 30) -> np.ndarray:
    """Newton's method on soft labels."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = _probability(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, x.T @ (target - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(samples: list[tuple[str, int]]) -> ToxicityModel:
    """Mine lexicons on half of the texts; fit the label model and the classifier on the other half.

    Texts that helped to choose a lexicon agree with it by construction, so
    they say nothing about its accuracy.  Without texts of both labels only the
    general lexicon and the address patterns speak.
    """
    mined, rest = samples[::2], samples[1::2]
    evidence = Evidence(mine_lexicons(mined))
    # Texts without a hit, with all that voters look for, and of each general lexicon's words alone
    # state what the votes mean, however small the sample.
    marked = [" ".join(sorted(lexicon)[:3]) for lexicon in (INSULTS, *INSULTS_ABROAD.values())]
    stated = [[0] * len(VOTERS) + [100]] * len(marked) + [[3] * len(VOTERS) + [100]] + [evidence.counts(t) for t in marked]
    counts = np.array([evidence.counts(t) for t, _ in rest] + stated, float)
    ballot = votes(counts)
    return ToxicityModel(evidence, _logistic_regression(_features(counts), LabelModel.fit(ballot).posterior(ballot)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` for every whole text.

    NULL and empty texts get the score of a text without a hit.  Columns of
    these names that ``docs`` already has are replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(t.as_py() for t in texts), pa.float64())

    bound_batches(docs)
    return docs.withColumn("score", score(F.col(text_col))).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", texts_per_label: int = 4000) -> ToxicityModel:
    """Train on at most about ``texts_per_label`` texts of each label; ``labels`` holds (id, label).

    An id labelled several times counts once, toxic if half of its labels say so.
    """
    known = (
        labels.toDF("_id", "_label").where("_id is not null and _label in (0, 1)")
        .groupBy("_id").agg((F.avg("_label") >= 0.5).cast("int").alias("_label"))
    )
    # Ids are sampled before the join: the few that are left travel to the texts, not the texts to them.
    chosen = F.broadcast(class_sample(known, "_label", texts_per_label, "_id"))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).where("text is not null").join(chosen, "_id")
    samples = in_order(texts.select("text", "_label").limit(4 * texts_per_label))
    # Alternate halves must both hold every kind of text.
    return train([samples[i] for i in np.random.default_rng(1).permutation(len(samples))])


def document_toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, source_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    model = learn(docs, read_table(spark, source_dir, "labels").where(~held_out).select("doc_id", "toxic"))
    return score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "score", "predicted"
    )
