"""Forecast and anomaly flags against plain versions and the ledger's own rows; landing-folder round trip."""

import datetime as dt
import math
import os
import random
import uuid
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablecheck import tables_dir
from tillroll.operators import anomalies, forecast, reports
from tillroll.schemas import LEDGER_SCHEMA

START = dt.date(2023, 1, 2)


def _made_up_ledger(days=70, seed=7):
    """Invented sales: a weekly pattern plus drift for one product, noise for
    another, and a product that starts late."""
    rng = random.Random(seed)
    rows = []
    for k in range(days):
        day = START + dt.timedelta(days=k)
        weekly = 50 if day.weekday() in (4, 5) else 10
        amount = Decimal(weekly + k).quantize(Decimal("0.01"))
        rows.append((f"a{k}", "SELL", "Lamp", 1, amount, amount, day))
        if k % 3:
            rows.append((f"b{k}", "BUY", "Lamp", 1, Decimal("4.00"), Decimal("4.80"), day))
        if k % 2:
            v = Decimal(rng.randint(1, 30)).quantize(Decimal("0.01"))
            rows.append((f"c{k}", "SELL", "Mug", 2, v, v, day))
        if k > days - 5:
            rows.append((f"d{k}", "SELL", "New", 1, Decimal("9.00"), Decimal("10.80"), day))
    return rows


def _numpy_forecast(rows, half_life, horizon):
    df = pd.DataFrame(rows, columns=["id", "category", "name", "quantity", "ex", "inc", "date"])
    df["signed"] = np.where(df.category == "SELL", df.inc.astype(float), np.where(df.category == "BUY", -df.inc.astype(float), 0.0))
    end = df.date.max()
    out = {}
    for name, g in df.groupby("name"):
        daily = g.groupby("date").signed.sum()
        t = np.arange(-(end - g.date.min()).days, 1)
        days = [end + dt.timedelta(days=int(i)) for i in t]
        y, w = np.array([daily.get(d, 0.0) for d in days]), 2.0 ** (t / half_life)
        mean, middle = np.average(y, weights=w), np.average(t, weights=w)
        var_t, var_y, cov = (np.average(x, weights=w) for x in ((t - middle) ** 2, (y - mean) ** 2, (t - middle) * (y - mean)))
        certain = max(0.0, 1 - forecast.NOISE * (var_t * var_y - cov**2) / (cov**2 * w.sum())) if cov**2 > 1e-12 else 0.0
        slope = certain * cov / (var_t + forecast.PRIOR_SPREAD)
        for h in range(1, horizon + 1):
            d = end + dt.timedelta(days=h)
            same = np.array([x.weekday() == d.weekday() for x in days])
            level = ((w * y)[same].sum() + forecast.PRIOR_WEEKDAYS * mean) / (w[same].sum() + forecast.PRIOR_WEEKDAYS)
            out[(name, d)] = min(max(level + slope * (h - middle), 2 * min(y.min(), 0)), 2 * max(y.max(), 0))
    return out


@pytest.mark.parametrize("half_life", [14, 91])
def test_forecast_matches_numpy(spark, half_life):
    rows = _made_up_ledger()
    got = forecast.daily_balance_forecast(spark.createDataFrame(rows, LEDGER_SCHEMA), half_life, 14).collect()
    want = _numpy_forecast(rows, half_life, 14)
    assert len(got) == len(want)
    for r in got:
        assert abs(float(r.forecast_balance) - want[(r.name, r.forecast_date)]) <= 0.011, (r.name, r.forecast_date)


def test_forecast_of_the_ledger_beats_a_recent_mean(spark):
    history = spark.read.parquet(f"{tables_dir('sf0.01')}/ledger_history.parquet")
    cut = history.agg(F.max("transaction_date")).first()[0] - dt.timedelta(days=28)
    found = forecast.daily_balance_forecast(history.where(F.col("transaction_date") <= F.lit(cut))).toPandas()
    daily = reports.balance_by_product_date(history).toPandas()
    daily["balance"] = daily.balance.astype(float)
    past, future = daily[daily.transaction_date <= cut], daily[daily.transaction_date > cut]
    recent = past[past.transaction_date > cut - dt.timedelta(days=28)].groupby("name").balance.sum() / 28
    actual = future.set_index(["name", "transaction_date"]).balance
    truth = np.array([actual.get(key, 0.0) for key in zip(found.name, found.forecast_date)])
    values = found.forecast_balance.astype(float)
    assert np.abs(values - truth).sum() < np.abs(found.name.map(recent).fillna(0) - truth).sum()
    largest = found.name.map(past.assign(size=past.balance.abs()).groupby("name")["size"].max())
    assert (values.abs() <= 2 * largest + 0.01).all()


def test_forecast_beats_naive_on_held_out_weeks(spark):
    rows = _made_up_ledger(days=84)
    cutoff = START + dt.timedelta(days=69)
    train = [r for r in rows if r[6] <= cutoff]
    got = forecast.daily_balance_forecast(spark.createDataFrame(train, LEDGER_SCHEMA), horizon_days=14)
    lamp = {r.forecast_date: float(r.forecast_balance) for r in got.collect() if r.name == "Lamp"}
    actual = {}
    for r in rows:
        if r[6] > cutoff and r[2] == "Lamp":
            actual[r[6]] = actual.get(r[6], 0.0) + (float(r[5]) if r[1] == "SELL" else -float(r[5]))
    daily = {}
    for r in train:
        if r[2] == "Lamp" and r[6] > cutoff - dt.timedelta(days=28):
            daily[r[6]] = daily.get(r[6], 0.0) + (float(r[5]) if r[1] == "SELL" else -float(r[5]))
    recent_mean = np.mean(list(daily.values()))
    model_error = np.mean([abs(lamp[d] - v) for d, v in actual.items()])
    naive_error = np.mean([abs(recent_mean - v) for d, v in actual.items()])
    assert model_error < 0.5 * naive_error


def _scores(values):
    """Robust scores in plain Python; None where there is no value."""
    def middle(xs):
        return sorted(xs)[max(math.ceil(0.5 * len(xs)) - 1, 0)]

    present = [x for x in values if x is not None]
    off = [abs(x - middle(present)) for x in present]
    spread = 1.4826 * middle(off) or 1.2533 * max(sum(off) / len(off), 0.01)
    return [None if x is None else (x - middle(present)) / spread for x in values]


def test_anomaly_flags_match_a_plain_version(spark):
    rng = random.Random(3)
    # Invented rows: ordinary prices with a few wild ones and wrong taxes.
    rows = []
    for i in range(200):
        unit = Decimal(rng.randint(900, 1100)) / 100 if i % 2 else Decimal("7.35")
        q = rng.randint(1, 4)
        ex = unit * q * (10 if i % 37 == 0 else 1)
        inc = ex if i % 53 == 0 else (ex * Decimal("1.2")).quantize(Decimal("0.01"), ROUND_HALF_UP)
        rows.append((f"r{i}", "SELL", "Lamp" if i % 2 else "Mug", q, ex, inc, START))
    rows.append(("z0", "SELL", "Lamp", 0, Decimal("5.00"), None, START))
    want = {r[0] for r in rows if r[5] == r[4]}
    for name in ("Lamp", "Mug"):
        own = [r for r in rows if r[2] == name]
        for values in ([float(r[4]) / r[3] if r[3] else None for r in own], [float(r[4]) for r in own]):
            want |= {r[0] for r, score in zip(own, _scores(values)) if score is not None and abs(score) > 3.5}
    got = {r.id for r in anomalies.amount_anomaly_flags(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()}
    assert got == want
    assert {"r0", "r37", "r53", "r74"} <= got


def test_wrong_taxes_of_the_ledger_are_found(spark):
    history = spark.read.parquet(f"{tables_dir()}/ledger_history.parquet")
    right = F.col("amount_inc_tax") == F.round(F.col("amount_excl_tax") * F.lit(Decimal("1.2")), 2)
    flags = anomalies.amount_anomaly_flags(history).where(F.array_contains("reasons", "wrong_tax"))
    assert flags.where(right).count() == 0
    assert flags.count() >= 0.95 * history.where(~right).count() > 0


def test_short_histories(spark):
    rows = _made_up_ledger(days=2)
    got = forecast.daily_balance_forecast(spark.createDataFrame(rows, LEDGER_SCHEMA), horizon_days=3).collect()
    assert len(got) == 3 * len({r[2] for r in rows})
    assert all(r.forecast_balance is not None for r in got)
