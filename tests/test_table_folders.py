"""Large tables are folders of part files; repeated runs share one lake."""

import os

from pyspark.sql import functions as F

from tillroll.functions.numbers import amount_value
from tillroll.plans import ingest as run
from tillroll.plans import landing_reports, ledger_reports, stream_jobs
from tillroll.sources import tables
from tillroll.sources.lake import Lake, fresh_folder


def rows(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=str)


def test_streams_read_tables_stored_as_folders(spark):
    source, folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), fresh_folder(spark, "part-files")
    for name in (tables.UPLOADS, tables.LINES, tables.HISTORY):
        tables.read_table(spark, source, name).repartition(3).write.parquet(tables.table_path(folder, name))
    batch = rows(ledger_reports.daily_counts(spark, source))
    assert batch and rows(stream_jobs.stream_daily_counts(spark, folder)) == batch
    assert rows(stream_jobs.stream_daily_counts(spark, source)) == batch
    late = rows(landing_reports.late_uploads(spark, source))
    assert late and rows(stream_jobs.stream_late_upload_alerts(spark, folder)) == late


def test_a_later_run_keeps_the_rejects_of_an_earlier_one(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    uploads, lines = tables.uploads(spark, source), tables.lines(spark, source)
    lake = Lake.fresh(spark, "two-runs")
    counts = []
    for part in (0, 1):
        own = uploads.where(F.col("upload_id") % 2 == part)
        run.ingest(spark, own, lines.join(own.select("upload_id"), "upload_id", "left_semi"), lake)
        counts.append(spark.read.parquet(lake.quarantine).count())
    assert 0 < counts[0] < counts[1]


def test_amounts_are_rounded_once(spark):
    texts = {"0.004" + "9" * 32: "0.00", "0.005": "0.01", "-0.005": "-0.01", "12345678.9949999": "12345678.99", ".5": "0.50", "7.": "7.00", "1e3": "1000.00"}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", amount_value(F.col("t")).cast("string")).collect()
    assert {t: value for t, value in found} == texts
