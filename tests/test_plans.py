"""Physical plans keep the properties the jobs rely on at scale."""

import datetime as dt
from decimal import Decimal

from tablecheck import tables_dir
from tillroll.operators import dedup, ledger, reports, validation
from tillroll.plans import landing_reports, ledger_reports
from tillroll.schemas import LEDGER_SCHEMA


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def landing(spark):
    return [spark.read.parquet(f"{tables_dir()}/{name}.parquet") for name in ("upload_files", "landing_lines")]


def test_product_filter_and_columns_reach_the_scan(spark):
    text = plan(ledger_reports.cumulated_balance(spark, tables_dir()))
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,Lumo Halo Speaker Mini)]" in text
    assert "ReadSchema: struct<category:string,name:string,amount_inc_tax:decimal(18,2),transaction_date:date>" in text


def test_running_totals_window_over_daily_aggregates(spark):
    text = plan(ledger_reports.cumulated_balance_all_products(spark, tables_dir()))
    assert text.index("Window") < text.index("HashAggregate")
    assert "partial_sum" in text


def test_no_python_in_ledger_and_landing_reports(spark):
    folder = tables_dir()
    for df in [
        ledger_reports.balance_by_product_date(spark, folder),
        landing_reports.conflicting_ids(spark, folder),
        landing_reports.loadable_batch(*landing(spark)),
        validation.reject_rows(*landing(spark)),
    ]:
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_first_delivery_is_an_aggregation_not_a_window(spark):
    batch = landing_reports.loadable_batch(*landing(spark))
    text = plan(dedup.first_delivery(batch))
    assert "Window" not in text
    assert "partial_min" in text


def test_small_batch_is_broadcast_against_the_ledger(spark):
    rows = [("n1", "SELL", "Lamp", 1, Decimal("1.00"), Decimal("1.20"), dt.date(2023, 1, 1))]
    candidates = spark.createDataFrame(rows, LEDGER_SCHEMA)
    history = spark.read.parquet(f"{tables_dir()}/ledger_history.parquet")
    text = plan(ledger.new_rows(candidates, history))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    assert "ReadSchema: struct<id:string>" in text


def test_new_rows_may_be_shuffled(spark):
    rows = [("n1", "SELL", "Lamp", 1, Decimal("1.00"), Decimal("1.20"), dt.date(2023, 1, 1))]
    candidates = spark.createDataFrame(rows, LEDGER_SCHEMA)
    history = spark.read.parquet(f"{tables_dir()}/ledger_history.parquet")
    known = history.limit(5).collect()
    candidates = candidates.unionByName(spark.createDataFrame(known, LEDGER_SCHEMA))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = ledger.new_rows(candidates, history)
        assert "LeftAnti" in plan(got) and "Broadcast" not in plan(got)
        assert [r.id for r in got.collect()] == ["n1"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_each_line_is_parsed_once(spark):
    text = plan(landing_reports.loadable_batch(*landing(spark)))
    scans = [x for x in text.splitlines() if "FileScan" in x and "line_text" in x]
    assert len(scans) == 2  # the header lines and the data lines
    joins = [x for x in plan(validation.reject_rows(*landing(spark))).splitlines() if "HashJoin" in x or "MergeJoin" in x]
    assert joins and not any("regexp" in x for x in joins)


def test_report_sums_are_exact_decimals(spark):
    df = reports.sum_amount(spark.read.parquet(f"{tables_dir()}/ledger_history.parquet"))
    assert df.schema["total_amount_inc_tax"].dataType.simpleString() == "decimal(28,2)"
