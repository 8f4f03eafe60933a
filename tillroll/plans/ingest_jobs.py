"""Ingest jobs over the input tables, each writing a fresh lake.

Every job takes a Spark session and the folder holding ``upload_files``,
``landing_lines`` and ``ledger_history``. It creates a new lake folder under
the shared checkpoint directory (or uses the ``lake`` it is given), runs the
ingest, and returns a DataFrame that reads what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import manifest, reports, validation
from tillroll.plans import ingest as run
from tillroll.schemas import LEDGER_COLUMNS
from tillroll.sources import tables
from tillroll.sources.lake import Lake, fresh_folder, ledger_table

ARCHIVE_COLUMNS = ("year", "month", "day", "file_name", "upload_id", "content")
CLEAN_SINK_COLUMNS = (
    "year",
    "month",
    "day",
    "file_name",
    "line_no",
    "id",
    "category",
    "description",
    "quantity",
    "amount_excl_tax",
    "amount_inc_tax",
)


def history_lake(spark: SparkSession, tables_dir: str, label: str = "ingest") -> Lake:
    """A new lake whose ledger starts as the existing ledger, used in place."""
    return Lake.fresh(spark, label, base=(tables.table_path(tables_dir, tables.HISTORY),))


def ingest_over_history(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> run.IngestResult:
    """Ingest every upload into a lake whose ledger starts as the existing one."""
    lake = lake or history_lake(spark, tables_dir)
    return run.ingest(spark, tables.uploads(spark, tables_dir), tables.lines(spark, tables_dir), lake)


def etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows appended to the ledger by a batch ingest of all uploads."""
    return ingest_over_history(spark, tables_dir).appended_rows()


def ledger_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ledger after the ingest: history rows plus appended rows."""
    result = ingest_over_history(spark, tables_dir)
    return ledger_table(spark, result.lake)


def history_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The existing ledger copied row for row into a date-partitioned table."""
    lake = Lake.fresh(spark, "history")
    return run.import_history(spark, tables.history(spark, tables_dir), lake)


HISTORY_IMPORT_SQL = (
    "SELECT id, category, name, quantity, amount_excl_tax, amount_inc_tax, transaction_date "
    "FROM ledger_history"
)


def archive_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A ledger rebuilt from the uploads alone, starting empty."""
    lake = Lake.fresh(spark, "backfill")
    result = run.ingest(spark, tables.uploads(spark, tables_dir), tables.lines(spark, tables_dir), lake)
    return result.appended_rows()


def ingest_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows appended by a second ingest over the same uploads: none."""
    first = ingest_over_history(spark, tables_dir)
    again = run.ingest(
        spark, tables.uploads(spark, tables_dir), tables.lines(spark, tables_dir), first.lake
    )
    return again.appended_rows()


def upload_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loadable upload: data rows, rejected, duplicated, already loaded and
    appended by a batch ingest over the existing ledger. A read-only plan; the
    ingest itself writes the same account to the lake's reconciliation table."""
    return run.plan_reconciliation(
        tables.uploads(spark, tables_dir),
        tables.lines(spark, tables_dir),
        tables.history(spark, tables_dir),
        work_dir=fresh_folder(spark, "reconciliation"),
    )


def _archive_tables(spark: SparkSession, tables_dir: str):
    uploads = tables.uploads(spark, tables_dir)
    lines = tables.lines(spark, tables_dir)
    checked = validation.header_check(manifest.landing_manifest(uploads), lines)
    latest = run.latest_upload_per_name(checked)
    return checked, latest, lines


def raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bytes of the latest upload of every loadable file name, written
    partitioned by business year, month, day and file name."""
    lake = Lake.fresh(spark, "archive")
    _, latest, lines = _archive_tables(spark, tables_dir)
    run.write_file_folders(run.archive_content(latest, lines), lake.archive)
    return run.read_file_folders(spark, lake.archive, run.ARCHIVE_SCHEMA).select(*ARCHIVE_COLUMNS)


def clean_parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean rows (before the duplicate drop) of the latest upload of every
    file name, one partition per file."""
    lake = Lake.fresh(spark, "clean")
    checked, latest, lines = _archive_tables(spark, tables_dir)
    clean = validation.clean_of(validation.classify(validation.csv_scan_checked(checked, lines)))
    run.write_file_folders(run.clean_rows_of_latest(latest, clean), lake.clean)
    return run.read_file_folders(spark, lake.clean, run.CLEAN_SCHEMA).select(*CLEAN_SINK_COLUMNS)


def _ledger_after_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_table(spark, ingest_over_history(spark, tables_dir).lake)


def count_by_date_after_ingest(spark: SparkSession, tables_dir: str, day=reports.DEFAULT_DAY) -> DataFrame:
    """Ledger rows on one date (2022-01-14 by default) after the ingest, late files included."""
    return reports.count_by_date(_ledger_after_ingest(spark, tables_dir), day)


def sum_sell_amount_after_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total amount with tax of 'SELL' rows in the ledger after the ingest."""
    return reports.sum_sell_amount(_ledger_after_ingest(spark, tables_dir))


def cumulated_balance_after_ingest(
    spark: SparkSession, tables_dir: str, product: str = reports.DEFAULT_PRODUCT
) -> DataFrame:
    """Daily balance and running total of one product in the ledger after the ingest."""
    return reports.cumulated_balance(_ledger_after_ingest(spark, tables_dir), product)


def daily_counts_after_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows per date after the ingest."""
    return reports.daily_counts(_ledger_after_ingest(spark, tables_dir))


def appended_since_history(spark: SparkSession, lake: Lake, history: DataFrame) -> DataFrame:
    """Ledger rows whose id the original history lacks: everything ingests
    appended, whichever runs did it."""
    ledger = ledger_table(spark, lake)
    return ledger.join(history.select("id").distinct(), "id", "left_anti").select(*LEDGER_COLUMNS)

