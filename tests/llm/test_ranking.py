"""Ranked search against scoring every document. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from tillroll.llm import ranking

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in word) for word in WORD.findall(text or "")]


def corpus() -> list[tuple]:
    draw = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Été", "漢字"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(draw.choices(words, weights, k=draw.choice([1, 5, 5, 5, 40, 300]))) for _ in range(300)]
    texts += [texts[0]] * 30 + ["", None, "?! ...", "w3 " * 5000]
    return [(i, text, 1.5) for i, text in enumerate(texts)] + [(None, "w1 w2", None), (7, "w1 w59", 0.0)]


QUERIES = [
    (1, "w1 W2 w59, w59"), (2, "w40"), (3, "nothing of this is there"), (4, None), (5, ""), (6, "ÉTÉ été Été 漢字 w0"),
    (1, "w1 W2 w59, w59"), (7, " ".join(f"w{i}" for i in range(60))), (None, "w5"),
]


def plain(docs: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    found = [(i, Counter(terms(text))) for i, text, _ in docs if i is not None]
    sizes = [sum(c.values()) for _, c in found]
    n, length = sum(1 for x in sizes if x), sum(sizes)
    df = Counter(t for _, c in found for t in c)
    out = []
    for item, text in set(queries):
        scored = []
        for (i, c), size in zip(found, sizes, strict=True):
            m = 25 + 75 * size * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms(text) if c[t]
            )
            if score:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:top], 1)]
    return out


@pytest.mark.parametrize(("top", "held", "query_bytes"), [(10, 1 << 22, 1 << 20), (3, 50, 40)])
def test_best_documents_equal_a_full_scan(spark, monkeypatch, top, held, query_bytes):
    monkeypatch.setattr(ranking, "HELD_POSTINGS", held)
    docs = spark.createDataFrame(corpus(), "doc_id long, text string, score double").repartition(4)
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    got = ranking.rank_documents(docs, queries, top, query_bytes).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain(corpus(), QUERIES, top), key=str)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame(corpus()[:5], "doc_id long, text string, score double")
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    assert ranking.rank_documents(docs.limit(0), queries).count() == 0
    assert ranking.rank_documents(docs, queries.limit(0)).count() == 0
