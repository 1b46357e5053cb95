"""Toxicity scores from weak supervision.

Words and word beginnings that toxic examples share, and a few patterns such as
shouting, each vote on an example.  A generative label model estimates, without
trusting any single source, how often each voter speaks up on toxic and on clean
texts, and how much voters repeat each other; the given label is one more voter
that can err.  The model's posterior labels train a linear classifier, which
then scores every text.

The models are fitted on a bounded sample of the labelled examples.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize

LETTERS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
LEVELS = (1, 2, 4)  # a term can speak up once so many different words have it
UPPER, PATTERNS = bytes(range(65, 91)), ("<shouting>", "<exclaiming>", "<asking>")


class Terms(dict):
    """Maps a white-space separated word to its terms: the letters in it, and how they begin.

    With ``known``, only those terms are kept, as their numbers in it.
    """

    def __init__(self, known: dict[str, int] | None = None, remember: int = 400_000):
        self.known, self.remember = known, remember

    def __missing__(self, word: bytes) -> tuple:
        if len(self) >= self.remember:
            self.clear()
        runs = LETTERS.findall(word.decode("utf-8", "replace").lower())
        terms = {t for w in runs for t in (w, *(w[:n] + "*" for n in BEGINNINGS if len(w) > n))}
        self[word] = out = tuple(terms if self.known is None else (self.known[t] for t in terms if t in self.known))
        return out

    def counts(self, text: bytes) -> Counter:
        """How many different words of the text have each term, and the patterns that it shows."""
        words = text.split()
        found = Counter(chain.from_iterable(map(self.__getitem__, set(words))))
        size = max(len(text) - len(words), 1)
        shown = (
            4 * (len(text) - len(text.translate(None, UPPER))) > size,
            5 * text.count(b"!") > len(words),
            5 * text.count(b"?") > len(words),
        )
        for pattern, shows in zip(PATTERNS, shown, strict=True):
            if shows and words:
                found[pattern if self.known is None else self.known[pattern]] = 1
        return found


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability that each example is toxic, from 0/1 ``votes`` (examples by voters) and noisy 0/1 ``labels``.

    Expectation maximisation over how often each voter speaks up in either class
    and how often labels err, at most one time in ten.  A voter that agrees with
    others beyond what the class explains counts for less.
    """
    toxic = np.clip(labels.astype(np.float64), 0.05, 0.95)
    for _ in range(rounds):
        sides = []
        for share in (toxic, 1 - toxic):
            sides.append((share @ votes + 0.1) / (share.sum() + 0.2))
        left_over = votes - (toxic[:, None] * sides[0] + (1 - toxic)[:, None] * sides[1]).astype(np.float32)
        spread = np.sqrt((left_over**2).sum(axis=0)) + 1e-6
        alike = (left_over.T @ left_over / np.outer(spread, spread)) ** 2
        weight = 1 / np.maximum(alike.sum(axis=0), 1)
        speaks, silent = np.log(sides[0] / sides[1]), np.log((1 - sides[0]) / (1 - sides[1]))
        prior = np.log(toxic.mean() / (1 - toxic.mean()))
        false, missed = (1 - toxic) @ labels / (1 - toxic).sum(), toxic @ (1 - labels) / toxic.sum()
        false, missed = np.clip([false, missed], 1e-3, 0.1)
        label = np.where(labels > 0, np.log((1 - missed) / false), np.log(missed / (1 - false)))
        odds = prior + label + votes @ (weight * (speaks - silent)) + (weight * silent).sum()
        now = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(now - toxic).max() < 1e-4:
            break
        toxic = np.clip(now, 1e-4, 1 - 1e-4)
    return now


def fit_linear(rows: np.ndarray, terms: np.ndarray, width: int, target: np.ndarray, rounds: int = 400, decay: float = 0.3) -> np.ndarray:
    """Weights of a logistic regression on sparse 0/1 features (``rows[i]`` has ``terms[i]``); the last one is the intercept."""
    n = len(target)
    weights, speed = np.zeros(width + 1), np.zeros(width + 1)
    often = np.bincount(terms, minlength=width)
    step = 1 / np.r_[np.sqrt(often * max(1.0, len(terms) / n)) + 1, n / 4 + 1]
    for _ in range(rounds):
        ahead = weights + 0.9 * speed
        odds = ahead[-1] + np.bincount(rows, ahead[terms], minlength=n)
        wrong = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target
        slope = np.r_[np.bincount(terms, wrong[rows], minlength=width) + decay * ahead[:-1], wrong.sum()]
        speed = 0.9 * speed - 0.2 * step * slope
        weights = weights + speed
    return weights


class ToxicityModel(NamedTuple):
    """A linear classifier: the known terms by name, the weight of each at each level, and the intercept."""

    known: dict[str, int]
    weights: np.ndarray
    offset: float


def learn_toxicity(
    docs: DataFrame, labelled: DataFrame, sample_rows: int = 10_000, max_terms: int = 20_000, voters: int = 300
) -> ToxicityModel:
    """Train on the texts of ``docs`` whose ``doc_id`` is in ``labelled``.

    ``labelled`` has ``doc_id`` and ``toxic`` (0 or 1, NULL for unknown); at most
    ``sample_rows`` of its rows, drawn by a hash of the id, are used.  With no toxic
    or no clean example, every text will get the share of toxic ones as its score
    (0 without examples).
    """
    drawn = labelled.where("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    examples = materialize(texts.join(F.broadcast(drawn.select("doc_id", "toxic")), "doc_id").select("text", "toxic"))

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms()
        for batch in batches:
            met = Counter(chain.from_iterable(terms.counts(t.as_py()) for t in batch["text"]))
            yield pa.RecordBatch.from_arrays([pa.array(met.keys(), pa.string()), pa.array(met.values(), pa.int64())], ["term", "n"])

    common = (
        examples.where("toxic = 1").select("text").mapInArrow(count_terms, "term string, n long")
        .groupBy("term").agg(F.sum("n").alias("n")).where("n >= 3").orderBy(F.desc("n"), "term").limit(max_terms).collect()
    )
    names = [*PATTERNS, *(r["term"] for r in common if r["term"] not in PATTERNS)]
    known = {t: i for i, t in enumerate(names)}

    def list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms(known)
        for batch in batches:
            found = pa.array([present(terms, t.as_py()) for t in batch["text"]], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["toxic"], found], ["toxic", "terms"])

    kind = examples.schema["toxic"].dataType.simpleString()
    sample = examples.mapInArrow(list_terms, f"toxic {kind}, terms array<int>").toArrow().combine_chunks()
    labels, terms = sample["toxic"].to_numpy().astype(np.float64), sample["terms"].combine_chunks()
    rows = np.repeat(np.arange(len(labels), dtype=np.int32), np.asarray(terms.value_lengths()))
    weights, offset = _fit(labels, rows, np.asarray(terms.flatten()), len(names) * len(LEVELS), voters)
    used = {t: i for t, i in known.items() if t in PATTERNS or weights[i * len(LEVELS) : (i + 1) * len(LEVELS)].any()}
    return ToxicityModel(used, weights, offset)


def present(terms: Terms, text: bytes) -> list[int]:
    """The features of a text: a number for each known term and each level that it reaches."""
    return [t * len(LEVELS) + i for t, n in terms.counts(text).items() for i, level in enumerate(LEVELS) if n >= level]


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``docs`` with how likely each ``text`` is toxic, from 0 to 1, in ``column`` (an earlier one of that name is replaced).

    Nothing but the text enters a score.  NULL and empty texts are scored like
    texts without any sign of toxicity.
    """

    @F.arrow_udf("double")  # only scores come back from Python, while the rows stay in Spark
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms = Terms(model.known)
        for texts in batches:
            found = (present(terms, t.as_py() or b"") for t in texts)
            odds = np.array([model.offset + sum(model.weights[f].tolist()) for f in found])
            yield pa.array((1 + np.tanh(odds / 2)) / 2, pa.float64())

    kept = [F.col(f"`{c}`") for c in docs.columns if c != column]
    return docs.select(*kept, score(F.col("text").cast("binary")).alias(column))


def _fit(labels: np.ndarray, rows: np.ndarray, terms: np.ndarray, width: int, voters: int) -> tuple[np.ndarray, float]:
    """Weight of every term and the intercept; example ``rows[i]`` has ``terms[i]``."""
    rate = labels.mean() if len(labels) else 0.0
    if rate in (0.0, 1.0):
        return np.zeros(width), np.inf if rate else -np.inf
    often = np.bincount(terms, minlength=width)
    toxic = np.bincount(terms[labels[rows] > 0], minlength=width)
    clean = often - toxic
    # Evidence that toxic texts have a term more often; the bar rises with the number of terms tried.
    evidence = toxic * np.log(np.maximum(toxic, 1) / np.maximum(rate * often, 1e-9)) + clean * np.log(
        np.maximum(clean, 1) / np.maximum((1 - rate) * often, 1e-9)
    )
    telling = np.flatnonzero((toxic > rate * often) & (evidence > 0.5 * np.log(width)))
    telling = telling[np.argsort(-evidence[telling], kind="stable")]
    place = np.full(width, -1)
    place[telling] = np.arange(len(telling))
    kept = place[terms] >= 0
    rows, terms = rows[kept], place[terms[kept]]
    votes = np.zeros((len(labels), min(voters, len(telling))), np.float32)
    voting = terms < votes.shape[1]
    votes[rows[voting], terms[voting]] = 1
    fitted = fit_linear(rows, terms, len(telling), posterior_labels(votes, labels))
    weights = np.zeros(width)
    weights[telling] = fitted[:-1]
    return weights, float(fitted[-1])
