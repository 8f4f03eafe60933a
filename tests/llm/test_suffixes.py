"""Common beginnings of suffixes against a comparison of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.suffixes import common_beginnings, page_suffixes


@pytest.mark.parametrize("letters,parts", [(2, 13), (2, 1), (6, 5)])
def test_longest_beginnings_match_all_pairs(spark, letters, parts):
    draw = random.Random(letters)
    texts = []
    for node in range(24):
        codes = [draw.randint(1, letters) for _ in range(draw.choice([0, 3, 20, 60]))]
        texts.append((node % 3 - 1, node - 5, [*codes, 1000 + node]))
    texts += [(7, 90, [1] * 300 + [2000]), (8, 91, [*range(1, 9), 2001]), (8, 92, [*range(1, 9), 2002])]
    want = {}
    streams = [(host, node, page_suffixes(0, np.array(codes, np.uint32), 6)) for host, node, codes in texts]
    for host, node, own in streams:
        others = {s for h, n, found in streams if h == host and n != node for s in found}
        for suffix in own:
            length = max((next((i for i in range(6) if suffix[8 + 4 * i : 12 + 4 * i] != o[8 + 4 * i : 12 + 4 * i]), 6) for o in others), default=0)
            if length >= 3:
                want[node, suffix[8:]] = length
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        given = spark.createDataFrame(texts, "host long, node long, codes array<int>")
        rows = common_beginnings(given, 6, 3).select("node", F.inline("repeats")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert want and {(r.node, bytes(r.suffix)[8:]): r.length for r in rows} == want
    assert common_beginnings(given.where("false"), 6, 3).count() == 0
