"""Small ledgers with known answers, and bounds for the approximate reports."""

import datetime as dt
from decimal import Decimal

import pytest

from tablecheck import tables_dir
from tillroll.operators import approx, reports
from tillroll.plans import ledger_reports
from tillroll.schemas import LEDGER_SCHEMA

A = dt.date(2024, 5, 30)
B = dt.date(2024, 6, 11)
P = "Clay Mug"


def ledger(spark, rows):
    # Rows made up for the test: ids are generated, amounts are invented.
    full = [(f"t{i}", c, n, 1, None if a is None else Decimal(a), None if a is None else Decimal(a), d) for i, (c, n, a, d) in enumerate(rows)]
    return spark.createDataFrame(full, LEDGER_SCHEMA)


def one(df):
    return df.first()[0]


def test_empty_ledger(spark):
    empty = ledger(spark, [])
    assert one(reports.count_all(empty)) == 0
    assert one(reports.sum_amount(empty)) == Decimal("0.00")
    assert one(reports.sum_sell_amount(empty)) == Decimal("0.00")
    assert reports.balance_by_date(empty, P).count() == 0
    assert reports.cumulated_balance(empty, P).count() == 0
    assert reports.missing_business_days(empty).count() == 0


def test_counts_and_totals(spark):
    rows = [("SELL", P, "3.10", A), ("BUY", "Tin Lamp", "0.45", A), ("SELL", "Tin Lamp", "17.05", B), ("VOID", P, "2.00", B), ("SELL", P, None, A)]
    df = ledger(spark, rows)
    assert [one(reports.count_by_date(df, day)) for day in (A, B, B + dt.timedelta(1))] == [3, 2, 0]
    assert one(reports.count_all(df)) == 5
    assert one(reports.sum_amount(df)) == Decimal("22.60")
    assert one(reports.sum_sell_amount(df)) == Decimal("20.15")


def test_balances(spark):
    days = [A + dt.timedelta(i) for i in range(3)]
    rows = [("BUY", P, "8.25", days[2]), ("SELL", P, "4.00", days[0]), ("BUY", P, "5.50", days[0]), ("SELL", P, "11.75", days[1])]
    df = ledger(spark, rows + [("SELL", "Tin Lamp", "900", days[1])])
    daily = [Decimal("-1.50"), Decimal("11.75"), Decimal("-8.25")]
    assert [tuple(r) for r in reports.balance_by_date(df, P).collect()] == list(zip(days, daily, strict=True))
    running = [r.cumulated_balance for r in reports.cumulated_balance(df, P).collect()]
    assert running == [Decimal("-1.50"), Decimal("10.25"), Decimal("2.00")]
    assert reports.balance_by_date(df, P.lower()).count() == 0


def test_null_balance_keeps_running_total_null(spark):
    days = [dt.date(2024, 5, d) for d in (4, 6, 9)]
    df = ledger(spark, [("SELL", P, "10", days[0]), ("SELL", P, None, days[1]), ("SELL", P, "5", days[2])])
    got = [tuple(r)[1:] for r in reports.cumulated_balance(df, P).collect()]
    assert got == [(Decimal("10.00"), Decimal("10.00")), (None, None), (Decimal("5.00"), Decimal("15.00"))]


def test_other_categories_count_zero(spark):
    df = ledger(spark, [("VOID", P, None, A), ("sell", P, "10", A), ("SELL ", P, "10", A)])
    assert [tuple(r) for r in reports.balance_by_date(df, P).collect()] == [(A, Decimal("0.00"))]


def test_top_products_ties_and_missing_days(spark):
    df = ledger(spark, [("SELL", "b", "5", A), ("SELL", "a", "5", A), ("BUY", "c", "1", B), ("SELL", "d", None, B)])
    got = [tuple(r) for r in reports.top_products_by_balance(df, 2).collect()]
    assert got == [(1, "a", Decimal("5.00")), (2, "b", Decimal("5.00"))]
    assert reports.missing_business_days(df).count() == (B - A).days - 1


def test_approx_distinct_within_bounds(spark):
    folder = tables_dir("sf0.01")
    history = spark.read.parquet(f"{folder}/ledger_history.parquet")
    exact = history.select("id").distinct().count()
    estimate = one(ledger_reports.approx_distinct_ids(spark, folder))
    assert abs(estimate - exact) <= 0.05 * exact
    pairs = history.select("transaction_date", "id").distinct()
    exact_by_date = {r.transaction_date: r["count"] for r in pairs.groupBy("transaction_date").count().collect()}
    for r in ledger_reports.approx_distinct_ids_by_date(spark, folder).collect():
        e = exact_by_date[r.transaction_date]
        assert abs(r.distinct_ids - e) <= (2 if e < 40 else 0.05 * e)


def test_approx_quantiles_rank_bounds(spark):
    folder = tables_dir("sf0.01")
    history = spark.read.parquet(f"{folder}/ledger_history.parquet").where("amount_inc_tax IS NOT NULL")
    values = {}
    for r in history.select("name", "amount_inc_tax").collect():
        values.setdefault(r.name, []).append(r.amount_inc_tax)
    got = ledger_reports.approx_amount_quantiles_by_product(spark, folder).collect()
    assert len(got) == len(values)
    for r in got:
        xs = sorted(values[r.name])
        n = len(xs)
        assert r.amount_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r.name, q)


def test_approx_top_products_bounds(spark):
    folder = tables_dir("odd")
    history = spark.read.parquet(f"{folder}/ledger_history.parquet")
    n = history.count()
    exact = {r.name: r["count"] for r in history.groupBy("name").count().collect()}
    got = {r.name: r.approx_rows for r in ledger_reports.approx_top_products(spark, folder).collect()}
    for name, count in exact.items():
        if count >= 0.01 * n:
            assert name in got
    for name, rows in got.items():
        assert exact[name] >= 0.005 * n
        assert abs(rows - exact[name]) <= 0.005 * n


@pytest.mark.parametrize("share", [0.01, 0.2])
def test_approx_top_products_on_built_rows(spark, share):
    rows = [("SELL", "hot", "1", A)] * 300 + [("SELL", f"p{i}", "1", A) for i in range(700)]
    got = {r.name: r.approx_rows for r in approx.approx_top_products(ledger(spark, rows), share).collect()}
    assert got == {"hot": 300}
