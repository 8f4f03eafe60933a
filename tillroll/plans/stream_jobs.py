"""Streaming jobs over the input tables.

Each job reads its table with the Parquet file source, runs the stream until everything
present has been processed (``availableNow``), and returns the result read
from the stream's sink. The same functions in ``tillroll.streaming`` run
continuously when started with ``available_now=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import manifest
from tillroll.sources import tables
from tillroll.sources.lake import Lake
from tillroll.streaming import ledger_streams as ls
from tillroll.streaming import upload_streams as us


def _source(tables_dir: str, name: str) -> str:
    """The table's path as a pattern, with which a stream reads a single file
    and a folder of part files alike."""
    return f"{tables.table_path(tables_dir, name)[:-1]}[t]"


def _uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return us.upload_stream(spark, _source(tables_dir, tables.UPLOADS))


def _ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.ledger_stream(spark, _source(tables_dir, tables.HISTORY))


def _streamed_ingest(spark: SparkSession, tables_dir: str) -> Lake:
    lake = Lake.fresh(spark, "stream-ingest", base=(tables.table_path(tables_dir, tables.HISTORY),))
    query = us.start_ingest(spark, _uploads(spark, tables_dir), lambda: tables.lines(spark, tables_dir), lake)
    us.run_to_end(spark, query)
    return lake


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the streaming ingest appended to the ledger."""
    return us.appended_rows(spark, _streamed_ingest(spark, tables_dir))


def stream_upload_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-upload accounting written by each micro-batch of the streaming ingest."""
    return us.reconciliation(spark, _streamed_ingest(spark, tables_dir))


def _ledger_report(spark: SparkSession, tables_dir: str, report: ls.StreamReport) -> str:
    root = Lake.fresh(spark, f"stream-{report.name}").root
    sink = f"{root}/sink"
    query = ls.run_report(spark, report, _ledger_rows(spark, tables_dir), sink, f"{root}/_checkpoint")
    us.run_to_end(spark, query)
    return sink


def stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per date, kept up to date by a streaming aggregation over ledger rows."""
    return ls.read_report(spark, ls.DAILY_COUNTS, _ledger_report(spark, tables_dir, ls.DAILY_COUNTS))


def stream_balance_by_product_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance per product and date, kept up to date as ledger rows stream in."""
    sink = _ledger_report(spark, tables_dir, ls.PRODUCT_DAILY_BALANCE)
    return ls.read_report(spark, ls.PRODUCT_DAILY_BALANCE, sink)


def stream_cumulated_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily balances maintained by the stream, with running totals per product."""
    sink = _ledger_report(spark, tables_dir, ls.PRODUCT_DAILY_BALANCE)
    return ls.read_cumulated_balance(spark, sink)


def stream_sell_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of 'SELL' amounts with tax over streamed ledger rows."""
    return ls.read_sell_total(spark, _ledger_report(spark, tables_dir, ls.SELL_TOTAL))


def stream_late_upload_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for uploads landing two or more days after their business date."""
    root = Lake.fresh(spark, "stream-late-uploads").root
    uploads = _uploads(spark, tables_dir)
    query = us.start_late_upload_alerts(spark, uploads, f"{root}/alerts", f"{root}/_checkpoint")
    us.run_to_end(spark, query)
    return spark.read.schema(manifest.late_uploads(uploads).schema).parquet(f"{root}/alerts")


def stream_reject_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload with a good header: data rows and rejects, counted as uploads stream in."""
    lake = Lake.fresh(spark, "stream-rejects")
    query = us.start_reject_monitor(spark, _uploads(spark, tables_dir), lambda: tables.lines(spark, tables_dir), lake)
    us.run_to_end(spark, query)
    return us.reject_monitor(spark, lake)
