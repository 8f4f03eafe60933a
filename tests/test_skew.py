"""Results stay exact when one upload, one id or one product holds a third of
the rows (the shapes that would overload a single task if grouped naively)."""

import datetime as dt
import os
import uuid
from decimal import Decimal

import pandas as pd

from tillroll.operators import reports
from tillroll.plans import ingest as run
from tillroll.schemas import LEDGER_SCHEMA, LINE_SCHEMA, UPLOAD_SCHEMA
from tillroll.sources.lake import Lake

HEADER = "id,category,description,quantity,amount_excl_tax,amount_inc_tax"


def test_hot_upload_and_hot_id(spark, scratch):
    # Made-up uploads: upload 1 holds a third of all lines, and within it one
    # id repeats on 600 lines; the other ids appear once.
    t0 = dt.datetime(2023, 5, 1, 9, 0)
    uploads = [(1, "retail_01_05_2023.csv", t0)] + [
        (u, f"retail_{u:02d}_05_2023.csv", t0 + dt.timedelta(hours=u)) for u in range(2, 8)
    ]
    lines = [(1, 1, HEADER)]
    lines += [(1, 2 + k, "hot,SELL,Lamp,1,1.00,1.20") for k in range(600)]
    lines += [(1, 602 + k, f"u1-{k},SELL,Lamp,1,1.00,1.20") for k in range(400)]
    for u in range(2, 8):
        lines.append((u, 1, HEADER))
        lines += [(u, 2 + k, f"u{u}-{k},BUY,Mug,1,2.00,2.40") for k in range(330)]
        lines.append((u, 400, "u1-0,SELL,Lamp,9,9.00,10.80"))
    lake = Lake(os.path.join(scratch, f"skew-{uuid.uuid4().hex}"))
    result = run.ingest(
        spark,
        spark.createDataFrame(uploads, UPLOAD_SCHEMA),
        spark.createDataFrame(lines, LINE_SCHEMA),
        lake,
    )
    appended = {r.id: r for r in result.appended_rows().collect()}
    assert "hot" not in appended
    assert len(appended) == 400 + 6 * 330
    assert appended["u1-0"].quantity == 1
    recon = {r.upload_id: r for r in result.reconciliation.collect()}
    assert (recon[1].raw_rows, recon[1].duplicated, recon[1].appended) == (1000, 600, 400)
    assert all(recon[u].already_loaded == 1 for u in range(2, 8))


def test_hot_product_running_totals(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=k) for k in range(40)]
    rows = []
    for i in range(3000):
        day = days[i % 40]
        name = "Hot" if i % 3 == 0 else f"P{i % 50}"
        category = "SELL" if i % 4 else "BUY"
        amount = Decimal(i % 17 + 1)
        rows.append((f"r{i}", category, name, 1, amount, amount, day))
    got = reports.cumulated_balance_all_products(spark.createDataFrame(rows, LEDGER_SCHEMA)).toPandas()
    frame = pd.DataFrame(rows, columns=["id", "category", "name", "quantity", "ex", "inc", "date"])
    frame["signed"] = [float(r.inc) if r.category == "SELL" else -float(r.inc) for r in frame.itertuples()]
    daily = frame.groupby(["name", "date"]).signed.sum().reset_index().sort_values(["name", "date"])
    daily["running"] = daily.groupby("name").signed.cumsum()
    merged = got.merge(daily, left_on=["name", "transaction_date"], right_on=["name", "date"])
    assert len(merged) == len(daily) == len(got)
    assert all(abs(float(a) - b) < 1e-6 for a, b in zip(merged.cumulated_balance, merged.running))


def test_previous_upload_of_a_much_reused_name(spark):
    from tillroll.operators.manifest import previous_upload_of_name, uploads_in_ranges
    from tillroll.plans.ingest import stage
    from tillroll.sources.lake import fresh_folder

    t0 = dt.datetime(2023, 1, 1)
    # Made-up uploads: a third reuse one name, with ties on the upload time.
    rows = [(i, "retail_export.csv" if i % 3 == 0 else f"retail_{i % 7 + 1}_1_2023.csv", t0 + dt.timedelta(minutes=i // 2)) for i in range(300)]
    df = spark.createDataFrame(rows, UPLOAD_SCHEMA)
    ranged = stage(spark, uploads_in_ranges(df, partitions=7), fresh_folder(spark, "test-ranges"))
    got = {r.upload_id: r.previous_upload_id for r in previous_upload_of_name(ranged).collect()}
    frame = pd.DataFrame(rows, columns=["upload_id", "file_name", "uploaded_at"]).sort_values(["file_name", "uploaded_at", "upload_id"])
    frame["previous"] = frame.groupby("file_name").upload_id.shift(1)
    want = {int(r.upload_id): (None if pd.isna(r.previous) else int(r.previous)) for r in frame.itertuples()}
    assert got == want
