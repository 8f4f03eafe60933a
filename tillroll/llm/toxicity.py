"""Toxic text: a classifier learned from toxic examples and unlabelled text.

Only some toxic documents are known, and the rest of the corpus is unlabelled,
not clean. So the classifier minimises the non-negative positive-unlabelled
risk: the loss of calling unlabelled text clean, less the part that toxic
documents among it would cause at the given class prior, and never below zero.

A text is scored by its distinct words and the words' beginnings, hashed into a
table of weights. The score is a probability by the logistic function.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillroll.llm.batches import add_columns

FEATURES = 1 << 18
STEMS = range(3, 9)  # letters of a word's beginnings that count as features
# The classifier is fitted on at most this many examples of each kind.
TOXIC_ROWS = 3000
UNLABELLED_ROWS = 9000
# A feature is used if toxic examples have it more often than unlabelled text
# by so many standard deviations; the others would only add noise.
MIN_EXCESS = 4.0
# Texts with up to this many distinct words count as short.
USUAL_WORDS = 100
CACHED_WORDS = 400_000
_MARKS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def distinct_words(text: str | None) -> set[bytes]:
    return set((text or "").lower().encode().translate(_MARKS).split())


def word_features(word: bytes) -> list[int]:
    """The places of a word and of its beginnings in the table of weights."""
    letters = word.decode()
    stems = [letters[:n].encode() + b" " for n in STEMS if n <= len(letters)]
    return [xxh3_64_intdigest(x) % FEATURES for x in [word, *stems]]


def damping(n_words: np.ndarray | int) -> np.ndarray:
    """A long text meets more words by chance, so each of them counts less."""
    return np.sqrt(USUAL_WORDS / np.maximum(n_words, USUAL_WORDS))


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    _known: dict[bytes, float] = field(default_factory=dict, repr=False)

    def score(self, text: str | None) -> float:
        words, known = distinct_words(text), self._known
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in words.difference(known):
            known[word] = float(self.weights[word_features(word)].sum())
        total = self.bias + damping(len(words)) * sum(map(known.__getitem__, words))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit(toxic: list[tuple], unlabelled: list[tuple], prior: float, steps: int = 400) -> ToxicityModel:
    """Fit from (features, number of distinct words) of each example, with Adam
    and an L1 penalty."""
    def counts(rows: list[tuple]) -> np.ndarray:
        return np.bincount(np.concatenate([found for found, _ in rows]), minlength=FEATURES)

    expected = counts(unlabelled) * (len(toxic) / len(unlabelled))
    use = np.flatnonzero(counts(toxic) - expected >= MIN_EXCESS * np.sqrt(expected + 1))
    column = np.full(FEATURES, -1)
    column[use] = np.arange(len(use))

    def matrix(rows: list[tuple]) -> tuple:
        found = [column[x][column[x] >= 0] for x, _ in rows]
        row = np.repeat(np.arange(len(rows)), [len(x) for x in found])
        return row, np.concatenate([*found, np.empty(0, int)]), damping(np.array([n for _, n in rows]))

    positive, rest = matrix(toxic), matrix(unlabelled)
    w = np.zeros(len(use) + 1)  # the last is the bias
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)

    def chance(part: tuple) -> np.ndarray:
        row, at, damp = part
        return 1 / (1 + np.exp(-np.clip(w[-1] + damp * np.bincount(row, w[at], len(damp)), -30, 30)))

    def slope(part: tuple, by_row: np.ndarray) -> np.ndarray:
        row, at, damp = part
        return np.append(np.bincount(at, (damp * by_row)[row], len(use)), by_row.sum())

    for step in range(1, steps + 1):
        p, u = chance(positive), chance(rest)
        clean_risk = -np.log1p(-u + 1e-12).mean() + prior * np.log1p(-p + 1e-12).mean()
        called_clean = slope(rest, u / len(u)) - prior * slope(positive, p / len(p))
        if clean_risk >= 0:
            change = prior * slope(positive, (p - 1) / len(p)) + called_clean
        else:  # the estimate has gone below what is possible: step back
            change = -called_clean
        mean = 0.9 * mean + 0.1 * change
        square = 0.999 * square + 0.001 * change**2
        rate = 0.1 * (1 - step / (steps + 1))
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - rate * 0.05, 0)
    weights = np.zeros(FEATURES, np.float32)
    weights[use] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS, unlabelled_rows: int = UNLABELLED_ROWS,
    prior: float | None = None,
) -> ToxicityModel:
    """Fit on ``docs(doc_id, text)``, of which ``labels(doc_id, toxic)`` marks
    some as toxic; every other row is unlabelled text. ``prior`` is the part of
    all text that is toxic, by default that among the labelled rows. Without
    toxic examples all scores are near zero."""
    labels = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    n, n_toxic = labels.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    total = docs.count()
    if not n_toxic:
        return ToxicityModel(np.zeros(FEATURES, np.float32), -5.0)

    def sample(rows: DataFrame, size: int, most: int) -> list[tuple]:
        scale = 1 << 30
        rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(scale)) < int(scale * min(1, most / max(1, size))))

        def features(batch: pa.RecordBatch) -> list:
            texts = batch.column(0).to_pylist()
            words = [distinct_words(text) for text in texts]
            found = [[x for word in each for x in word_features(word)] for each in words]
            return [[np.unique(np.array(x, np.int32)).tobytes() for x in found], [len(x) for x in words]]

        found = add_columns(rows.select("text").limit(most), "found binary, n int", features).select("found", "n")
        return [(np.frombuffer(row.found, np.int32), row.n) for row in found.toLocalIterator()]

    marked = F.broadcast(labels.where("toxic = 1").select("doc_id").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * min(1, toxic_rows / n_toxic))
    ).limit(toxic_rows))
    toxic = sample(docs.join(marked, "doc_id", "left_semi"), 1, toxic_rows)
    unlabelled = sample(docs, total, unlabelled_rows)
    if not toxic or not unlabelled:
        return ToxicityModel(np.zeros(FEATURES, np.float32), -5.0)
    return fit(toxic, unlabelled, min(0.9, max(1e-4, prior or n_toxic / n)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the chance that the whole ``text`` is toxic.

    Null and empty texts get the score of a text without words. A column
    ``score`` gives way; an empty table gives an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")
    return add_columns(
        docs, "score double", lambda batch: [[sent.value.score(text) for text in batch.column(place).to_pylist()]]
    )
