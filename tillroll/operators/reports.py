"""Reports over a ledger DataFrame (the seven ledger columns).

Every report is a declarative plan: filters reach the Parquet scan, only the
needed columns are read, and aggregations run partial-then-final so a hot
product or date is collapsed on the map side before any shuffle. Running
totals are computed over *daily* balances, so a window partition holds at
most one row per calendar day of a product, whatever the ledger size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import balance_sum, signed_amount, total_or_zero
from tillroll.schemas import BUY, LEDGER_COLUMNS, RUNNING_TOTAL, SELL, TOTAL

DEFAULT_DAY = dt.date(2022, 1, 14)
DEFAULT_PRODUCT = "Lumo Halo Speaker Mini"


def _day(day) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def filter_by_date(ledger: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    return ledger.where(F.col("transaction_date") == F.lit(_day(day)))


def filter_by_product(ledger: DataFrame, product: str = DEFAULT_PRODUCT) -> DataFrame:
    """Exact, case- and space-sensitive product match."""
    return ledger.where(F.col("name") == F.lit(product))


def count_all(ledger: DataFrame) -> DataFrame:
    """All rows, repeats included: one row ``transaction_count``."""
    return ledger.agg(F.count(F.lit(1)).alias("transaction_count"))


def count_by_date(ledger: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Rows on one date; 0 when there is none."""
    return count_all(filter_by_date(ledger, day))


def sum_amount(ledger: DataFrame) -> DataFrame:
    """Sum of amount_inc_tax over every category, signs as stored."""
    return ledger.agg(total_or_zero(F.col("amount_inc_tax")).alias("total_amount_inc_tax"))


def sum_sell_amount(ledger: DataFrame) -> DataFrame:
    """Sum of amount_inc_tax over rows whose category is exactly SELL."""
    sells = ledger.where(F.col("category") == SELL)
    return sells.agg(total_or_zero(F.col("amount_inc_tax")).alias("sell_amount_inc_tax"))


def ledger_day_extract(ledger: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    return filter_by_date(ledger, day).select(*LEDGER_COLUMNS)


def product_rows(ledger: DataFrame, product: str = DEFAULT_PRODUCT) -> DataFrame:
    return filter_by_product(ledger, product).select(*LEDGER_COLUMNS)


def signed_amounts(ledger: DataFrame) -> DataFrame:
    """Every ledger row with its signed amount: the amount with tax for a sale,
    its negative for a purchase, 0 for any other category."""
    return ledger.select(
        "id", "category", "name", "transaction_date", "amount_inc_tax", signed_amount().alias("signed_amount")
    )


def balance_by_product_date(ledger: DataFrame) -> DataFrame:
    """SELL minus BUY (tax included) per (name, transaction_date)."""
    return ledger.groupBy("name", "transaction_date").agg(balance_sum().alias("balance"))


def with_running_total(balances: DataFrame, partition: list[str], order: str) -> DataFrame:
    """Add ``cumulated_balance``: the sum of the non-NULL balances up to and
    including each row, NULL on a row whose own balance is NULL."""
    frame = (
        Window.partitionBy(*partition)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = F.sum("balance").over(frame).cast(RUNNING_TOTAL)
    return balances.withColumn(
        "cumulated_balance", F.when(F.col("balance").isNotNull(), running)
    )


def balance_by_date(ledger: DataFrame, product: str = DEFAULT_PRODUCT) -> DataFrame:
    """For one product, the balance per date, in date order."""
    daily = balance_by_product_date(filter_by_product(ledger, product))
    return daily.select("transaction_date", "balance").orderBy("transaction_date")


def cumulated_balance(ledger: DataFrame, product: str = DEFAULT_PRODUCT) -> DataFrame:
    """For one product, the daily balance and its running total, in date order."""
    daily = balance_by_product_date(filter_by_product(ledger, product))
    return (
        with_running_total(daily, ["name"], "transaction_date")
        .select("transaction_date", "balance", "cumulated_balance")
        .orderBy("transaction_date")
    )


def cumulated_balance_all_products(ledger: DataFrame) -> DataFrame:
    """Daily balance and running total for every product. The window sees one
    row per (product, day), so a hot product costs its number of days."""
    daily = balance_by_product_date(ledger)
    return with_running_total(daily, ["name"], "transaction_date").select(
        "name", "transaction_date", "balance", "cumulated_balance"
    )


def daily_counts(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("transaction_count"))


def daily_totals(ledger: DataFrame) -> DataFrame:
    amount = F.col("amount_inc_tax")
    category = F.col("category")
    return ledger.groupBy("transaction_date").agg(
        total_or_zero(amount).alias("total_amount_inc_tax"),
        total_or_zero(F.when(category == SELL, amount)).alias("sell_amount"),
        total_or_zero(F.when(category == BUY, amount)).alias("buy_amount"),
    )


def monthly_balance_by_product(ledger: DataFrame) -> DataFrame:
    month = F.trunc(F.col("transaction_date"), "month").alias("month")
    return ledger.groupBy("name", month).agg(balance_sum().alias("balance"))


def category_totals(ledger: DataFrame) -> DataFrame:
    """Row count and total per category text as stored ('SELL ' is its own)."""
    return ledger.groupBy("category").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        total_or_zero(F.col("amount_inc_tax")).alias("total_amount_inc_tax"),
    )


def top_products_by_balance(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` names with the largest overall balance, ties by name; ranked
    1..k. The per-name balances are aggregated in parallel; only the final
    top-k (a ``TakeOrderedAndProject``) reaches a single task."""
    per_name = (
        ledger.groupBy("name")
        .agg(balance_sum().alias("balance"))
        .where(F.col("balance").isNotNull())
    )
    top = per_name.orderBy(F.col("balance").desc(), F.col("name").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("balance").desc(), F.col("name").asc()))
    return top.select(rank.cast("int").alias("rank"), "name", "balance")


def cumulated_balance_as_of(ledger: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Per name, the balance of all rows on or before ``day`` and its last date."""
    upto = ledger.where(F.col("transaction_date") <= F.lit(_day(day)))
    return upto.groupBy("name").agg(
        F.max("transaction_date").alias("last_date"),
        balance_sum().alias("balance_to_date"),
    )


def product_first_last_dates(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("name").agg(
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_distinct("transaction_date").alias("active_days"),
    )


def missing_business_days(ledger: DataFrame) -> DataFrame:
    """Calendar days between the first and last ledger date with no row.

    The calendar is generated from the two bounds (one row, then exploded), so
    its size is the number of days spanned, not the number of rows; the
    present dates are a distinct set of the same bound."""
    dates = ledger.select("transaction_date").where(F.col("transaction_date").isNotNull())
    present = dates.distinct()
    bounds = dates.agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("missing_date")
    )
    return calendar.join(
        present, calendar["missing_date"] == present["transaction_date"], "left_anti"
    )


def null_amount_rows(ledger: DataFrame) -> DataFrame:
    excl_null = F.col("amount_excl_tax").isNull()
    inc_null = F.col("amount_inc_tax").isNull()
    return (
        ledger.where(excl_null | inc_null)
        .groupBy("transaction_date", "category")
        .agg(
            F.count(F.when(excl_null, 1)).alias("null_excl"),
            F.count(F.when(inc_null, 1)).alias("null_inc"),
        )
    )



def sell_share_by_month(ledger: DataFrame) -> DataFrame:
    """Per calendar month and product, the SELL amount (tax included) and its
    share of the month's SELL total. Two aggregations, the second over the
    (small) per-product monthly totals; no window over raw rows."""
    sells = ledger.where((F.col("category") == SELL) & F.col("amount_inc_tax").isNotNull())
    month = F.trunc(F.col("transaction_date"), "month").alias("month")
    per_product = sells.groupBy(month, "name").agg(F.sum("amount_inc_tax").cast(TOTAL).alias("sell_amount"))
    per_month = per_product.groupBy("month").agg(F.sum("sell_amount").alias("month_total"))
    share = F.when(F.col("month_total") != 0, F.col("sell_amount").cast("double") / F.col("month_total").cast("double"))
    return per_product.join(per_month, "month").select("month", "name", "sell_amount", share.alias("share"))
