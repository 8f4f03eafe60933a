"""Repeated lines against a plain search over all lines. All texts are made up."""

import numpy as np
import pytest

from tillroll.llm import lines

NOTICE = "All rights reserved by the makers of this text."
OTHER = "Subscribe to our letter and never miss a thing"


def rows() -> list[tuple]:
    found = [(i, f"Text number {i} has a line of its own\n{NOTICE}\nshort") for i in range(40)]
    found += [(40 + i, f"  {OTHER.upper()}\t\n{OTHER}\nText {i} says something else here") for i in range(3)]
    found += [(50, "only two documents have this line"), (51, "only two documents have this line")]
    found += [(60, None), (61, ""), (62, "\n\n"), (63, "é" * 19), (64, "é" * 19), (65, "é" * 19)]
    found += [(70 + i, "é" * 20 + "\r") for i in range(4)]
    found += [(80, f"{NOTICE}\n{NOTICE}"), (80, f"{NOTICE}\n{NOTICE}"), (None, NOTICE)]
    return [(i, text, "mine") for i, text in found]


def plain(found: list[tuple]) -> list[tuple]:
    def key(line: str) -> str:
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))

    held: dict[str, set] = {}
    for i, text, _ in found:
        for line in (text or "").split("\n") if i is not None else []:
            if len(key(line)) >= 20:
                held.setdefault(key(line), set()).add(i)
    out = []
    for i, text, _ in found:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if i is None or len(held.get(key(x), ())) < 3 or max(held[key(x)]) == i]
        out.append((i, len(all_lines), len(all_lines) - len(kept), "\n".join(kept)))
    return out


def test_lines_of_many_documents_stay_in_the_last(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, kept string").repartition(5)
    got = [tuple(r) for r in lines.drop_repeated_lines(docs).collect()]
    want = plain(rows())
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(n for _, _, n, _ in want) > 40


def test_empty_table_gives_an_empty_one(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lines.drop_repeated_lines(docs).count() == 0


@pytest.mark.parametrize("parts", [1, 7])
def test_filter_suspects_every_repeat_and_few_others(spark, parts):
    texts = [(f"a line that only text {i} has\na line of two texts, {i // 2}",) for i in range(2000)]
    bits = lines.repeat_filter(spark.createDataFrame(texts, "text string").repartition(parts))
    repeats = [lines.line_key(f"a line of two texts, {i}".encode()) for i in range(1000)]
    others = [lines.line_key(f"a line that only text {i} has".encode()) for i in range(2000)]

    def suspected(keys: list[bytes]) -> np.ndarray:
        return lines.suspected(bits, np.frombuffer(b"".join(keys), np.uint64)[::2])

    assert suspected(repeats).all() and suspected(others).mean() < 0.01
