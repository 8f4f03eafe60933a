"""Cost of sales against a model that puts every single unit in order."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

import model
from tablecheck import tables_dir
from tillroll.operators import stock
from tillroll.plans import ledger_reports
from tillroll.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA


def unit_by_unit(rows: list[dict]) -> dict:
    units = defaultdict(list)
    for r in rows:
        amount = r["amount_inc_tax"]
        if r["category"] in ("BUY", "SELL") and (r["quantity"] or 0) >= 1 and amount is not None and amount >= 0:
            key = r["transaction_date"], r["id"], r["quantity"], amount
            units[r["name"], r["category"]].append(key)
    found = {}
    for (name, category), sales in units.items():
        if category != "SELL":
            continue
        worth = [float(a) / q for _, _, q, a in sorted(units.get((name, "BUY"), [])) for _ in range(q)]
        at = 0
        for day, _, quantity, amount in sorted(sales):
            row = found.setdefault((name, day.replace(day=1)), [0, Decimal(0), 0, 0.0])
            costs = worth[at : at + quantity]
            at += quantity
            for i, value in enumerate((quantity, amount, quantity - len(costs), sum(costs))):
                row[i] += value
    return found


def check(got, rows):
    want = unit_by_unit(rows)
    assert want and len(got) == len(want)
    for r in got:
        *exact, cost = want[r.name, r.month]
        assert [r.units_sold, r.sales_amount, r.uncosted_units] == exact
        assert r.cost == pytest.approx(cost, abs=1e-6)


def test_cost_equals_the_sum_over_single_units(spark):
    """Made-up rows: ties, days with many purchases, purchases that last for months,
    products that were never or not often enough bought, and rows that don't count."""
    draw = random.Random(11)
    rows = [
        (
            draw.choice(["a", "b", "B", None]), draw.choice(["BUY", "SELL", "SELL", "sell"]),
            draw.choice(["Lamp", "Lamp", "Mug", "", None]), draw.choice([1, 2, 3, 40, 0, -1, None]), Decimal("1.00"),
            draw.choice([Decimal("0.00"), Decimal("9.99"), Decimal("0.01"), Decimal("-1.00"), None]),
            dt.date(2022, draw.randint(1, 9), draw.choice([1, 1, 28])),
        )
        for _ in range(400)
    ]
    rows = [(r[0] or "c", *r[1:]) for r in rows]
    rows += [("s", "SELL", "Pen", 5, None, Decimal("5.00"), dt.date(2022, 1, 1)), rows[0], rows[0]]
    got = stock.cost_of_sales(spark.createDataFrame(rows, LEDGER_SCHEMA).repartition(5)).collect()
    check(got, [dict(zip(LEDGER_COLUMNS, r, strict=True)) for r in rows])
    assert stock.cost_of_sales(spark.createDataFrame([], LEDGER_SCHEMA)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cost_on_the_sample_ledger(spark, scale):
    folder = tables_dir(scale)
    check(ledger_reports.cost_of_sales(spark, folder).collect(), model.read(folder, "ledger_history"))
