"""Spellings, versions of transactions and rebuilds from the archive against plain models."""

import datetime as dt
from collections import Counter

import pytest

import model
from tablecheck import tables_dir
from tillroll.functions.names import canonical_text
from tillroll.operators import ledger
from tillroll.plans import ledger_reports
from tillroll.plans import ingest as run
from tillroll.schemas import LEDGER_COLUMNS

VALUES = LEDGER_COLUMNS[1:]


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=str)


def repaired(folder):
    """The first row of each id of the existing ledger, with NULL last."""
    kept = {}
    for row in model.read(folder, "ledger_history"):
        key = [(row[c] is None, row[c] if row[c] is not None else 0) for c in ledger.REPAIR_ORDER]
        if row["id"] not in kept or key < kept[row["id"]][0]:
            kept[row["id"]] = key, row
    return {i: row for i, (_, row) in kept.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_name_variants_share_a_canonical_form(spark, scale):
    folder = tables_dir(scale)
    counts = Counter(r["name"] for r in model.read(folder, "ledger_history") if r["name"] is not None)
    shared = Counter(canonical_text(name) for name in counts)
    want = [(canonical_text(n), n, count) for n, count in counts.items() if shared[canonical_text(n)] > 1]
    assert want and in_order(ledger_reports.name_variants(spark, folder).collect()) == in_order(want)


def standard(rows):
    counts = Counter(r[2] for r in rows if r[2] is not None)
    best = {}
    for name in sorted(counts, key=lambda n: (-counts[n], n)):
        best.setdefault(canonical_text(name), name)

    def category(text):
        word = (text or "").strip(" ")
        return word.upper() if word.isascii() and word.upper() in ("SELL", "BUY") else text

    return [(r[0], category(r[1]), best.get(canonical_text(r[2]), r[2]), *r[3:]) for r in rows]
