"""Reading the input tables by name from a folder of Parquet files.

The feed comes as three tables: ``upload_files`` (one row per upload into the
landing folder), ``landing_lines`` (the text of every upload, one row per
line) and ``ledger_history`` (the ledger before those uploads). Explicit
schemas keep types stable and let Spark prune columns at the scan.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import LEDGER_SCHEMA, LINE_SCHEMA, UPLOAD_SCHEMA

UPLOADS = "upload_files"
LINES = "landing_lines"
HISTORY = "ledger_history"

_SCHEMAS = {UPLOADS: UPLOAD_SCHEMA, LINES: LINE_SCHEMA, HISTORY: LEDGER_SCHEMA}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; known tables get their fixed schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, UPLOADS)


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES)


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HISTORY)
