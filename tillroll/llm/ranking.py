"""Ranked lexical search: the best documents for each query, by weighted terms.

A term counts the more, the rarer it is and the more often a document has it;
in long documents each occurrence counts less. That last part depends only on a
document's normaliser ``m``, a whole number made from its length. So the index
is cut into strata of documents with equal ``m``:

* within a stratum, the postings of a term are ordered by how often documents
  have it, and what an occurrence count is worth is worked out once for each;
* a query's best possible score in a stratum follows from the highest counts of
  its terms there. Strata are visited from the best on, and a query is done as
  soon as no other stratum can hold one of its best documents.

Spark deals the index out by ranges of ``m`` and document, so a length that very
many documents have is spread over several tasks. Each task finds its best
documents for every query, and the best of those are the result. All scores are
whole numbers and exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import add_columns, stage, utf8
from tillroll.llm.decontamination import normal_words

TOP = 10
# How much a document's length counts, in hundredths.
LENGTH_SHARE = 75
# The most query text searched for at once.
QUERY_BYTES = 1 << 20
# Strata are held together by a task until they have so many postings.
HELD_POSTINGS = 1 << 22


class Queries:
    """The terms of some queries, numbered, with how often each query has them."""

    def __init__(self, texts: list[bytes]):
        self.terms: dict[bytes, int] = {}
        self.found = []
        for text in texts:
            counts = Counter(normal_words(text))
            ids = [self.terms.setdefault(term, len(self.terms)) for term in counts]
            order = np.argsort(ids)
            self.found.append((np.array(ids, np.int64)[order], np.array(list(counts.values()), np.int64)[order]))


def term_weights(df: np.ndarray, documents: int) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)


def impact(tf: np.ndarray, m: np.ndarray | int) -> np.ndarray:
    """What ``tf`` occurrences are worth in a document with the normaliser ``m``."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


class Stratum:
    """Documents with one normaliser, and where and how often they have terms."""

    def __init__(self, m: int, docs: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tf: np.ndarray):
        place = np.repeat(np.arange(len(docs)), sizes)
        order = np.lexsort((-tf, terms))
        terms, tf = terms[order], tf[order]
        self.docs, self.place = docs, place[order]
        new = np.append(True, (terms[1:] != terms[:-1]) | (tf[1:] != tf[:-1]))[: len(terms)]
        worth = impact(tf[new], m)
        self.worth = worth[np.cumsum(new) - 1]
        self.starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[: len(terms)])
        self.terms = terms[self.starts]
        self.ends = np.append(self.starts[1:], len(terms))

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores of all documents. Doubles hold them exactly: a weight stays
        below 2**16 and a worth below 2**20."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        hit = self.terms[at] == terms
        starts, sizes = self.starts[at[hit]], (self.ends - self.starts)[at[hit]]
        rows = np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
        points = self.worth[rows] * np.repeat(weights[hit], sizes)
        return np.bincount(self.place[rows], points, len(self.docs)).astype(np.int64)


def _best(scores: np.ndarray, docs: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > top:
        least = np.partition(scores, len(scores) - top)[len(scores) - top]
        scores, docs = scores[scores >= least], docs[scores >= least]
    order = np.lexsort((docs, -scores))[:top]
    return scores[order], docs[order]


def bounds(strata: list[Stratum], queries: list[tuple]) -> np.ndarray:
    """For each query and stratum, a score that no document there exceeds."""
    terms = np.concatenate([terms for terms, _ in queries])
    weights = np.concatenate([weights for _, weights in queries]).astype(float)
    ends = np.cumsum([len(terms) for terms, _ in queries])
    out = np.empty((len(queries), len(strata)))
    highest = np.zeros(1 + max([int(terms.max(initial=0)), *(int(s.terms[-1]) for s in strata)]))
    for i, s in enumerate(strata):
        highest[s.terms] = s.worth[s.starts]
        sums = np.append(0, np.cumsum(weights * highest[terms]))[ends]
        out[:, i] = np.diff(sums, prepend=0)
        highest[s.terms] = 0
    return out


def search(strata: list[Stratum], queries: list[tuple], top: int, best: list[tuple]) -> list[tuple]:
    """The best (scores, documents) for each query among ``best`` and ``strata``.
    ``queries`` has the terms and their weights for each."""
    out = []
    for (terms, weights), most, (scores, docs) in zip(queries, bounds(strata, queries), best, strict=True):
        for i in np.argsort(-most, kind="stable").tolist():
            if most[i] <= 0 or len(scores) == top and most[i] < scores[-1]:
                break
            found = strata[i].scores(terms, weights)
            use = found >= (scores[-1] if len(scores) == top else 1)
            if use.any():
                scores, docs = _best(np.append(scores, found[use]), np.append(docs, strata[i].docs[use]), top)
        out.append((scores, docs))
    return out


def _read_terms(docs: DataFrame, known) -> DataFrame:
    """(doc_id, n, terms, tf): a document's length and its query terms."""

    def compute(batch: pa.RecordBatch) -> list:
        sizes, terms, counts = [], [], []
        for text in utf8(batch.column(1)):
            words = normal_words(text)
            found = Counter(filter(known.value.terms.__contains__, words))
            sizes.append(len(words))
            terms.append(np.fromiter(map(known.value.terms.__getitem__, found), np.int32, len(found)))
            counts.append(np.fromiter(found.values(), np.int32, len(found)))
        return [sizes, terms, counts]

    return add_columns(docs, "n long, terms array<int>, tf array<int>", compute).select("doc_id", "n", "terms", "tf")


def _document_frequencies(read: DataFrame, terms: int) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["term", "df"])

    rows = read.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    df = np.zeros(terms, np.int64)
    df[rows["term"].to_numpy(np.int64)] = rows["df"].to_numpy(np.int64)
    return df


def _search_all(docs: DataFrame, texts: list[bytes], top: int) -> DataFrame:
    """(query, doc_id, score): a few rows for each query, its best among them."""
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast(Queries(texts))
    read = stage(_read_terms(docs, known), "query-terms")
    documents, length = read.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = term_weights(_document_frequencies(read, len(known.value.terms)), documents)
    queries = spark.sparkContext.broadcast([(terms, n * weights[terms]) for terms, n in known.value.found])

    # The product of three counts may need more than 64 bits.
    m = F.expr(f"{100 - LENGTH_SHARE} + cast({LENGTH_SHARE} as decimal(38, 0)) * n * {documents} div {max(1, length)}")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = read.where("size(terms) > 0").withColumn("m", m.cast("long")).repartitionByRange(parts, "m", "doc_id")

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries.value)
        held: list[Stratum] = []
        postings = 0
        for batch in batches:
            ids, ms = (batch.column(name).to_numpy() for name in ("doc_id", "m"))
            sizes = batch.column("terms").value_lengths().to_numpy()
            terms, tf = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "tf"))
            ends = np.append(0, np.cumsum(sizes))
            cuts = np.append(np.flatnonzero(np.append(True, ms[1:] != ms[:-1])[: len(ms)]), len(ms)).tolist()
            for a, b in zip(cuts, cuts[1:], strict=False):
                x, y = ends[a], ends[b]
                held.append(Stratum(int(ms[a]), ids[a:b], sizes[a:b], terms[x:y], tf[x:y]))
            postings += len(terms)
            if postings >= HELD_POSTINGS:
                best, held, postings = search(held, queries.value, top, best), [], 0
        if held:
            best = search(held, queries.value, top, best)
        sizes = [len(scores) for scores, _ in best]
        columns = [np.repeat(np.arange(len(best)), sizes)]
        columns += [np.concatenate([x[i] for x in best] or [np.empty(0, np.int64)]) for i in (1, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["query", "doc_id", "score"])

    return index.sortWithinPartitions("m", "doc_id").mapInArrow(visit, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best of ``docs(doc_id, text)``
    for each row of ``queries(item_id, text)``; of equal scores the smaller id
    comes first. Documents without any of a query's terms are not listed.

    Null and empty texts have no terms. Rows without a ``doc_id`` are ignored;
    rows that share one are ranked as documents of their own. Repeated queries
    count once, and queries of one id with different texts are ranked apart.
    Other columns are ignored. Query text beyond ``query_bytes`` is searched for
    in further passes."""
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = queries.where("text is not null").select("item_id", "text").distinct()
    total = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = int(total // query_bytes) + 1
    spark = docs.sparkSession
    results = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        found = _search_all(docs, [row.text.encode() for row in rows], top)
        item_type = items.schema["item_id"].dataType.simpleString()
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"query long, item_id {item_type}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        results.append(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
