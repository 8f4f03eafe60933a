"""Reports kept up to date while ledger rows stream in.

The ledger rows are read with the Parquet file source; each report is a
stateful streaming aggregation in ``update`` mode with a checkpoint, written
through the versioned sink of ``tillroll.streaming.sinks``. There is no
watermark: a row for an old date still updates its group, as the reports
must equal their batch versions once every row has arrived. State holds one
entry per group (per date, per product and date), not per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.amounts import balance_sum
from tillroll.operators.reports import with_running_total
from tillroll.schemas import LEDGER_SCHEMA, SELL, TOTAL
from tillroll.streaming import sinks


def ledger_stream(
    spark: SparkSession, source_dir: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ledger rows arriving as Parquet files in ``source_dir`` (optionally
    only the files matching ``glob``)."""
    reader = spark.readStream.schema(LEDGER_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


@dataclass(frozen=True)
class StreamReport:
    """One streaming report: its aggregation, its keys and value columns."""

    name: str
    keys: tuple[str, ...]
    values: tuple[str, ...]
    schema: T.StructType

    def aggregate(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError


class DailyCounts(StreamReport):
    def aggregate(self, rows):
        return rows.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("transaction_count"))


class ProductDailyBalance(StreamReport):
    def aggregate(self, rows):
        return rows.groupBy("name", "transaction_date").agg(balance_sum().alias("balance"))


class SellTotal(StreamReport):
    def aggregate(self, rows):
        sells = rows.where(F.col("category") == SELL)
        return sells.agg(F.sum("amount_inc_tax").alias("sell_amount_inc_tax"))


DAILY_COUNTS = DailyCounts(
    "daily_counts",
    ("transaction_date",),
    ("transaction_count",),
    T.StructType(
        [T.StructField("transaction_date", T.DateType()), T.StructField("transaction_count", T.LongType())]
    ),
)
PRODUCT_DAILY_BALANCE = ProductDailyBalance(
    "product_daily_balance",
    ("name", "transaction_date"),
    ("balance",),
    T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("transaction_date", T.DateType()),
            T.StructField("balance", TOTAL),
        ]
    ),
)
SELL_TOTAL = SellTotal(
    "sell_total",
    (),
    ("sell_amount_inc_tax",),
    T.StructType([T.StructField("sell_amount_inc_tax", T.DecimalType(28, 2))]),
)


def run_report(
    spark: SparkSession,
    report: StreamReport,
    rows: DataFrame,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
):
    """Start the streaming aggregation; with ``available_now`` it processes
    everything present and stops, otherwise it runs every ``interval``.
    Returns the ``StreamingQuery``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, batch_id, sink_path)

    writer = (
        report.aggregate(rows)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_report(spark: SparkSession, report: StreamReport, sink_path: str) -> DataFrame:
    return sinks.latest_per_key(spark, sink_path, list(report.keys), list(report.values), report.schema)


def read_sell_total(spark: SparkSession, sink_path: str) -> DataFrame:
    """The running SELL total; 0 before any SELL row has arrived."""
    latest = read_report(spark, SELL_TOTAL, sink_path)
    return latest.agg(
        F.coalesce(F.max("sell_amount_inc_tax"), F.lit(0)).cast(TOTAL).alias("sell_amount_inc_tax")
    )


def read_cumulated_balance(spark: SparkSession, sink_path: str) -> DataFrame:
    """Daily balances with running totals per product, from the balance sink.

    A late row changes its day and every later running total of the product,
    so running totals are derived at read time from the maintained daily
    balances (one row per product and day) instead of being stored."""
    daily = read_report(spark, PRODUCT_DAILY_BALANCE, sink_path)
    return with_running_total(daily, ["name"], "transaction_date").select(
        "name", "transaction_date", "balance", "cumulated_balance"
    )
