"""Language identification by the character n-grams of a text.

The classifier is a sparse multinomial logistic regression on TF-IDF weights of
hashed character pairs and triples. It is trained with follow-the-regularised-
leader steps, whose elastic-net penalty keeps most weights at zero, and a
temperature fitted on rows set aside makes its scores honest probabilities.

Document frequencies are counted over all training rows; the weights are fitted
on a sample of at most ``SAMPLE_ROWS`` different texts, spread over the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import add_columns

FEATURES = 1 << 15
SAMPLE_ROWS = 6000
UNKNOWN = "und"


def ngrams(text: str) -> np.ndarray:
    """The hashed pairs and triples of characters, in lower case."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
    return np.concatenate([pairs, triples]) >> np.uint32(17)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # of each feature for each language, times its IDF
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, found: np.ndarray) -> np.ndarray:
        scores = (self.weights[found].mean(0) + self.bias) / self.temperature
        odds = np.exp(scores - scores.max())
        return odds / odds.sum()

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        chances = self.probabilities(ngrams(text))
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total[np.unique(ngrams(text))] += 1
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["feature", "n"])

    rows = docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    rows = rows.toPandas()
    total = np.zeros(FEATURES, np.int64)
    total[rows["feature"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return total


def _ftrl(rows: list, classes: int, alpha=1.0, beta=1.0, l1=0.02, l2=0.001, passes=3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases after a few passes over ``rows`` of (features, values,
    class). The last feature is the bias and has no penalty."""
    z = np.zeros((FEATURES + 1, classes))
    n = np.zeros_like(z)
    l1s = np.full((FEATURES + 1, 1), l1)
    l1s[-1] = 0

    def weights(at) -> np.ndarray:
        small = np.abs(z[at]) <= l1s[at]
        return np.where(small, 0, -(z[at] - np.sign(z[at]) * l1s[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(passes):
        for found, values, label in rows:
            w = weights(found)
            scores = values @ w
            chances = np.exp(scores - scores.max())
            chances /= chances.sum()
            chances[label] -= 1
            slope = values[:, None] * chances[None, :]
            z[found] += slope - (np.sqrt(n[found] + slope**2) - np.sqrt(n[found])) / alpha * w
            n[found] += slope**2
    w = weights(slice(None))
    return w[:-1], w[-1]


def train_language_model(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on ``docs(text, lang)``; rows without text or language are left out.
    Without any rows, every text is of unknown language."""
    docs = docs.where("text is not null and lang is not null").select("text", "lang")
    counted = docs.groupBy("lang").agg(F.count("*").alias("n"), F.countDistinct(F.xxhash64("text")).alias("texts")).collect()
    sizes = {row.lang: row.texts for row in counted}
    if not sizes:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    languages = sorted(sizes)
    share = sample_rows // len(languages)
    scale = 1 << 30
    place = F.pmod(F.xxhash64("text"), F.lit(scale))
    drawn = place < F.create_map(
        *[F.lit(x) for name in languages for x in (name, int(scale * min(1, share / sizes[name])))]
    )[F.col("lang")]
    # Copies of a text are drawn together and count once; each language has its own bound.
    texts = docs.where(drawn).distinct().withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy(place, "text")))
    idf = np.log((1 + sum(row.n for row in counted)) / (1 + _document_frequencies(docs))) + 0.1

    def features(batch: pa.RecordBatch) -> list:
        found = [np.unique(ngrams(text), return_counts=True) for text in batch.column(0).to_pylist()]
        return [[x.astype(np.int32).tobytes() for x, _ in found], [(n / n.sum()).tobytes() for _, n in found]]

    sample = add_columns(texts.where(F.col("nth") <= share).select("text", "lang"), "found binary, share binary", features)
    scale_up = 30.0  # shares of single n-grams are small; steps of usual size then suit them
    rows = []
    for row in sample.orderBy(F.xxhash64("found", "lang")).select("lang", "found", "share").toLocalIterator():
        found = np.frombuffer(row.found, np.int32)
        values = np.frombuffer(row.share) * idf[found] * scale_up
        rows.append((np.append(found, FEATURES), np.append(values, 1.0), languages.index(row.lang)))
    aside = rows[::5] if len(rows) >= 50 else []
    weights, bias = _ftrl([x for i, x in enumerate(rows) if i % 5 or not aside], len(languages))
    model = LanguageModel(languages, (weights * idf[:, None] * scale_up).astype(np.float32), bias)
    if aside:
        scores = np.array([values[:-1] @ weights[found[:-1]] + bias for found, values, _ in aside])
        labels = np.array([label for *_, label in aside])

        def loss(temperature: float) -> float:
            s = scores / temperature
            top = s.max(1)
            # One row more is counted as wrong: few rows can't show that errors never happen.
            sure = len(s) / (len(s) + 1)
            right = sure * s[np.arange(len(s)), labels] + (1 - sure) * s.mean(1)
            return float((np.log(np.exp(s - top[:, None]).sum(1)) + top - right).mean())

        model.temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0. Columns with
    these names give way; an empty table gives an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def compute(batch: pa.RecordBatch) -> list:
        found = [sent.value.predict(text) for text in batch.column(place).to_pylist()]
        return [[x for x, _ in found], [x for _, x in found]]

    return add_columns(docs, "lang_pred string, score double", compute)


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether the id, as text, falls into one of ``parts`` equal parts."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))
