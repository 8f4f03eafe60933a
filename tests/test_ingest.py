"""The ingest on small uploads built here, and on the sample tables."""

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest

import model
from tablecheck import tables_dir
from tillroll.plans import ingest as run
from tillroll.plans import ingest_jobs
from tillroll.schemas import LEDGER_SCHEMA, LINE_SCHEMA, UPLOAD_SCHEMA
from tillroll.sources.lake import Lake, read_ledger

HEADER = "id,category,description,quantity,amount_excl_tax,amount_inc_tax"
T0 = dt.datetime(2023, 3, 1, 8, 0, 0)

# Made-up uploads for the test: ids, products and amounts are invented.
UPLOADS = [
    (1, "retail_01_03_2023.csv", T0),
    (2, "retail_1_3_2023_b.csv", T0 + dt.timedelta(hours=1)),
    (3, "retail_02_03_2023.csv", T0 + dt.timedelta(hours=2)),
    (4, "retail_02_03_2023.csv", T0 + dt.timedelta(hours=3)),
    (5, "retail_31_02_2023.csv", T0),
    (6, "retail_03_03_2023.CSV", T0),
    (7, "retail_04_03_2023.csv", T0),
    (8, "retail_05_03_2023.csv", T0),
    (9, "retail_06_03_2023.csv", T0),
]
LINES = {
    1: [
        "﻿" + HEADER + "\r",
        "a1,SELL,Widget,2,10.00,12.00\r",
        "a2,BUY,Widget,1,5.00,6.00\r",
        "a2,BUY,Widget,1,5.00,6.00\r",
        "a3,SELL,Widget,ERROR,5.00,6.00\r",
        "a3,SELL,Widget,1,5.00,6.00\r",
        "a4,BUY,Widget,,5.00,6.00\r",
        "a5,SELL,Widget,1,5.00,\r",
        "a6,VOID,Widget,1,5.00,6.00\r",
        "a7,sell,Widget,1,5.00,6.00\r",
        'a8,BUY,"Gadget, ""XL""",1,2.50,3.00\r',
        "a9,SELL,Widget,1,ERROR,6.00\r",
        "\r",
    ],
    2: [
        '"amount_inc_tax","quantity","amount_excl_tax","id","description","category"',
        "14.40,3,12.00,b1,Widget,SELL",
        "7.20,1,6.00,a1,Widget,BUY",
        "1.21,4.7,1.005,b2,Widget,SELL",
        "1.21, -1.5 ,1e3,b3,Widget,SELL",
        "1.21,2,1.00,b4,Widget",
        "1.21,2,1.00,b5,Widget,SELL,extra",
        "1.21,NaN,1.00,b6,Widget,SELL",
        "N/A,1,1.00,b7,Widget,SELL",
        ",1,1.00,,Widget,SELL",
    ],
    3: [HEADER, "c1,SELL,Lamp,1,1.00,1.20", "c2,SELL,Lamp,1,1.00,1.20"],
    4: [HEADER, "c1,SELL,Lamp,1,9.00,10.80", "c3,BUY,Lamp,1,1.00,1.20"],
    5: [HEADER, "d1,SELL,Lamp,1,1.00,1.20"],
    6: [HEADER, "d2,SELL,Lamp,1,1.00,1.20"],
    7: ["id,category,desc,quantity,amount_excl_tax,amount_inc_tax", "d3,SELL,Lamp,1,1.00,1.20"],
    8: [HEADER],
    9: [],
}
HISTORY = [("c2", "SELL", "Lamp", 1, Decimal("1.00"), Decimal("1.20"), dt.date(2022, 1, 14))]


@pytest.fixture()
def inputs(spark):
    uploads = spark.createDataFrame(UPLOADS, UPLOAD_SCHEMA)
    lines = spark.createDataFrame(
        [(u, i + 1, text) for u, texts in LINES.items() for i, text in enumerate(texts)], LINE_SCHEMA
    )
    history = spark.createDataFrame(HISTORY, LEDGER_SCHEMA)
    return uploads, lines, history


@pytest.fixture()
def lake(scratch):
    return Lake(os.path.join(scratch, f"lake-{uuid.uuid4().hex}"))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ingest_end_to_end(spark, inputs, lake):
    uploads, lines, history = inputs
    run.import_history(spark, history, lake)
    result = run.ingest(spark, uploads, lines, lake)

    appended = {r.id: r for r in result.appended_rows().collect()}
    assert sorted(appended) == ["a1", "a3", "a5", "a6", "a7", "a8", "b1", "b2", "b3", "b4", "b7", "c1", "c3"]
    # the first delivery of a1 (upload 1) wins over upload 2
    assert appended["a1"].category == "SELL" and appended["a1"].transaction_date == dt.date(2023, 3, 1)
    assert appended["a5"].amount_inc_tax is None
    assert appended["a8"].name == 'Gadget, "XL"'
    # truncation toward zero, half-up rounding, exponent
    assert appended["b2"].quantity == 4 and appended["b2"].amount_excl_tax == Decimal("1.01")
    assert appended["b3"].quantity == -1 and appended["b3"].amount_excl_tax == Decimal("1000.00")
    # a short row lacking only its category loads with a NULL category
    assert appended["b4"].category is None
    # a missing amount is not a reject
    assert appended["b7"].amount_inc_tax is None
    # c1 first came in upload 3; the replacement upload 4 does not change it
    assert appended["c1"].amount_excl_tax == Decimal("1.00")

    recon = {r.upload_id: r for r in result.reconciliation.collect()}
    assert set(recon) == {1, 2, 3, 4, 7, 8, 9}
    for r in recon.values():
        assert r.raw_rows == r.rejected + r.duplicated + r.already_loaded + r.appended
    assert (recon[1].raw_rows, recon[1].rejected, recon[1].duplicated, recon[1].appended) == (11, 3, 2, 6)
    assert (recon[2].raw_rows, recon[2].rejected, recon[2].already_loaded, recon[2].appended) == (9, 3, 1, 5)
    assert (recon[3].already_loaded, recon[3].appended) == (1, 1)
    assert (recon[4].already_loaded, recon[4].appended) == (1, 1)
    assert recon[7].header_ok is False and recon[7].raw_rows == 0
    assert recon[9].header_ok is False

    reasons = _rows(spark.read.parquet(lake.quarantine), ["upload_id", "id", "reason"])
    assert reasons == [
        (1, "a3", "bad_quantity"),
        (1, "a4", "bad_quantity"),
        (1, "a9", "bad_amount_excl_tax"),
        (2, "", "missing_id"),
        (2, "b5", "too_many_fields"),
        (2, "b6", "bad_quantity"),
    ]

    ledger = read_ledger(spark, lake.ledger)
    assert ledger.count() == len(HISTORY) + len(appended)


def test_archive_keeps_latest_bytes(spark, inputs, lake):
    uploads, lines, _ = inputs
    run.ingest(spark, uploads, lines, lake)
    archive = spark.read.schema(run.ARCHIVE_SCHEMA).parquet(lake.archive)
    content = {r.file_name: (r.upload_id, bytes(r.content)) for r in archive.collect()}
    assert content["retail_02_03_2023.csv"] == (4, ("\n".join(LINES[4]) + "\n").encode("utf-8"))
    assert content["retail_06_03_2023.csv"] == (9, b"")
    assert content["retail_01_03_2023.csv"][1].startswith("﻿".encode("utf-8"))
    assert "retail_31_02_2023.csv" not in content and "retail_03_03_2023.CSV" not in content
    dates = {r.file_name: (r.year, r.month, r.day) for r in archive.collect()}
    assert dates["retail_1_3_2023_b.csv"] == (2023, 3, 1)

    clean = spark.read.schema(run.CLEAN_SCHEMA).parquet(lake.clean)
    by_file = _rows(clean.where("file_name = 'retail_02_03_2023.csv'"), ["line_no", "id"])
    assert by_file == [(2, "c1"), (3, "c3")]
    # duplicates are still present in the clean sink
    assert clean.where("file_name = 'retail_01_03_2023.csv' AND id = 'a2'").count() == 2


def test_replay_appends_nothing_and_replaces_outputs(spark, inputs, lake):
    uploads, lines, history = inputs
    run.import_history(spark, history, lake)
    first = run.ingest(spark, uploads, lines, lake)
    counts = {
        name: spark.read.parquet(path).count()
        for name, path in [("q", lake.quarantine), ("a", lake.archive), ("c", lake.clean)]
    }
    again = run.ingest(spark, uploads, lines, lake)
    assert again.appended.count() == 0
    assert read_ledger(spark, lake.ledger).count() == len(HISTORY) + first.appended.count()
    for name, path in [("q", lake.quarantine), ("a", lake.archive), ("c", lake.clean)]:
        assert spark.read.parquet(path).count() == counts[name]


def test_resumed_run_appends_each_id_once(spark, inputs, lake):
    uploads, lines, history = inputs
    run.import_history(spark, history, lake)
    early = uploads.where("upload_id IN (1, 5, 6)")
    run.ingest(spark, early, lines, lake)
    run.ingest(spark, uploads, lines, lake)
    ledger = read_ledger(spark, lake.ledger)
    assert ledger.groupBy("id").count().where("count > 1").count() == 0
    appended = ingest_jobs.appended_since_history(spark, lake, history)
    assert appended.count() == 13


def test_refuses_rows_without_date(spark, lake):
    rows = spark.createDataFrame([("x1", "SELL", "Lamp", 1, Decimal("1.00"), Decimal("1.20"), None)], LEDGER_SCHEMA)
    with pytest.raises(Exception, match="transaction_date"):
        run.ledger.write_ledger(rows, lake.ledger)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_etl_run_matches_model(spark, scale):
    folder = tables_dir(scale)
    got = _rows(ingest_jobs.etl_run(spark, folder), model.LEDGER)
    want = sorted(tuple(r[c] for c in model.LEDGER) for r in model.etl_run(folder))
    assert got == want


def test_backfill_and_reports_after_ingest(spark):
    folder = tables_dir("sf0.001")
    backfill = _rows(ingest_jobs.archive_backfill(spark, folder), model.LEDGER)
    want = sorted(tuple(r[c] for c in model.LEDGER) for r in model.first_per_id(model.stages(folder)["batch"], set()))
    assert backfill == want
    history = model.read(folder, "ledger_history")
    appended = model.etl_run(folder)
    day = dt.date(2022, 1, 14)
    expected = sum(1 for r in history + appended if r["transaction_date"] == day)
    assert ingest_jobs.count_by_date_after_ingest(spark, folder).first().transaction_count == expected


def test_read_only_reconciliation_equals_the_ingest_account(spark, inputs, lake):
    uploads, lines, history = inputs
    run.import_history(spark, history, lake)
    written = run.ingest(spark, uploads, lines, lake).reconciliation.drop("batch_id")
    planned = run.plan_reconciliation(uploads, lines, history)
    assert _rows(planned, planned.columns) == _rows(written, planned.columns)


def test_empty_batch_leaves_the_ledger_unchanged(spark, inputs, lake):
    uploads, lines, history = inputs
    run.import_history(spark, history, lake)
    result = run.ingest(spark, uploads.limit(0), lines.limit(0), lake)
    assert result.appended.count() == 0
    assert result.reconciliation.count() == 0
    assert _rows(read_ledger(spark, lake.ledger), LEDGER_SCHEMA.names) == _rows(history, LEDGER_SCHEMA.names)


def test_staged_reconciliation_equals_the_ingest_account(spark, inputs, lake, scratch):
    uploads, lines, history = inputs
    run.import_history(spark, history, lake)
    written = run.ingest(spark, uploads, lines, lake).reconciliation.drop("batch_id")
    staged = run.plan_reconciliation(uploads, lines, history, work_dir=os.path.join(scratch, f"rec-{uuid.uuid4().hex}"))
    assert _rows(staged, staged.columns) == _rows(written, staged.columns)


def test_small_files_are_written_by_many_tasks(spark, scratch):
    days = "explode(sequence(date'2023-01-01', date'2023-02-28')) as day"
    rows = spark.range(3).selectExpr("id as upload_id", days).selectExpr(
        "upload_id", "year(day) as year", "month(day) as month", "day(day) as day", "concat('f', upload_id) as file_name"
    )
    path = os.path.join(scratch, f"files-{uuid.uuid4().hex}")
    run.write_file_folders(rows, path)
    written = spark.read.parquet(path).selectExpr("*", "regexp_extract(_metadata.file_name, 'part-([0-9]+)', 1) as task")
    assert written.count() == 3 * 59
    assert written.select("task").distinct().count() > 4
    by_day = written.groupBy("year", "month", "day").agg({"task": "approx_count_distinct"}).collect()
    assert sum(row[3] > 1 for row in by_day) < 8


def test_archive_has_a_folder_for_each_date(spark, inputs, lake):
    uploads, lines, _ = inputs
    run.ingest(spark, uploads, lines, lake)
    for path in (lake.archive, lake.clean):
        places = {r[0].split(path)[1] for r in spark.read.parquet(path).select("_metadata.file_path").distinct().collect()}
        assert places and all(place.count("/") == 4 for place in places)


@pytest.mark.parametrize("stop", [False, True])
def test_replaced_file_leaves_others_of_its_date(spark, inputs, lake, monkeypatch, stop):
    uploads, lines, _ = inputs
    other = spark.createDataFrame([(10, "shop_02_03_2023.csv", T0)], UPLOAD_SCHEMA)
    more = lines.unionByName(lines.where("upload_id = 3").selectExpr("10L as upload_id", "line_no", "line_text"))
    run.ingest(spark, uploads.where("upload_id = 3").unionByName(other), more, lake)
    if stop:
        # The run ends when the new dates are complete but not yet in the tables.
        with monkeypatch.context() as patch:
            patch.setattr(run, "_end_replacement", lambda *_: None)
            run.ingest(spark, uploads.where("upload_id = 4"), more, lake)
        run.ingest(spark, uploads.where("upload_id = 1"), more, lake)
    else:
        run.ingest(spark, uploads.where("upload_id in (1, 4)"), more, lake)
    names = {"retail_01_03_2023.csv": 1, "retail_02_03_2023.csv": 4, "shop_02_03_2023.csv": 10}
    archive = spark.read.schema(run.ARCHIVE_SCHEMA).parquet(lake.archive).collect()
    assert {r.file_name: r.upload_id for r in archive} == names and len(archive) == 3
    clean = _rows(run.clean_table(spark, lake).where("day = 2"), ["upload_id", "id"])
    assert clean == [(4, "c1"), (4, "c3"), (10, "c1"), (10, "c2")]


def test_file_folders_are_listed_by_date(spark, scratch):
    rows = spark.range(34 * 34).selectExpr("id as upload_id", "date_add(date'2023-01-01', cast(id % 34 as int)) as day").selectExpr(
        "upload_id", "year(day) as year", "month(day) as month", "day(day) as day", "concat('f', upload_id) as file_name"
    )
    path = os.path.join(scratch, f"files-{uuid.uuid4().hex}")
    run.write_file_folders(rows, path)
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "list the files")
    try:
        found = run.read_file_folders(spark, path, rows.schema)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup(group) for s in status.getJobInfo(job).stageIds]
    assert sum(status.getStageInfo(s).numTasks for s in stages) <= 34
    assert _rows(found, rows.columns) == _rows(rows, rows.columns)
    empty = f"{path}-empty"
    run.write_file_folders(rows.limit(0), empty)
    assert run.read_file_folders(spark, empty, rows.schema).count() == 0
