"""Jobs that learn from the ledger: balance forecast and amount anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import anomalies, forecast
from tillroll.sources import tables


def daily_balance_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's daily SELL minus BUY balance for the four weeks after
    the last ledger date."""
    return forecast.daily_balance_forecast(tables.history(spark, tables_dir))


def amount_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose unit price or tax ratio is an outlier for the product."""
    return anomalies.amount_anomaly_flags(tables.history(spark, tables_dir))
