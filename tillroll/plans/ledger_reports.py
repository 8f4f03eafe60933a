"""Report jobs over the existing ledger (``ledger_history``).

Each job takes a Spark session and the folder holding the input tables and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over tables registered under their own names; the tests run them
in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import approx, quality, reports, stock
from tillroll.plans.ingest import stage
from tillroll.sources import tables
from tillroll.sources.lake import fresh_folder, read_ledger

SIGNED = (
    "CASE WHEN category = 'SELL' THEN amount_inc_tax "
    "WHEN category = 'BUY' THEN -amount_inc_tax ELSE 0 END"
)


def count_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ledger rows, repeated rows and ids included."""
    return reports.count_all(tables.history(spark, tables_dir))


COUNT_ALL_SQL = "SELECT count(*) AS transaction_count FROM ledger_history"


def count_by_date(spark: SparkSession, tables_dir: str, day=reports.DEFAULT_DAY) -> DataFrame:
    """Ledger rows on one date (2022-01-14 by default); 0 when none."""
    return reports.count_by_date(tables.history(spark, tables_dir), day)


COUNT_BY_DATE_SQL = (
    "SELECT count(*) AS transaction_count FROM ledger_history "
    "WHERE transaction_date = DATE '2022-01-14'"
)


def sum_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of amount_inc_tax over every row and category, signs as stored; 0 when empty."""
    return reports.sum_amount(tables.history(spark, tables_dir))


SUM_AMOUNT_SQL = (
    "SELECT CAST(coalesce(sum(amount_inc_tax), 0) AS DECIMAL(28,2)) AS total_amount_inc_tax "
    "FROM ledger_history"
)


def sum_sell_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of amount_inc_tax over rows whose category is exactly 'SELL'; 0 when none."""
    return reports.sum_sell_amount(tables.history(spark, tables_dir))


SUM_SELL_AMOUNT_SQL = (
    "SELECT CAST(coalesce(sum(amount_inc_tax), 0) AS DECIMAL(28,2)) AS sell_amount_inc_tax "
    "FROM ledger_history WHERE category = 'SELL'"
)


def balance_by_date(spark: SparkSession, tables_dir: str, product=reports.DEFAULT_PRODUCT) -> DataFrame:
    """For one product (exact name), SELL minus BUY tax included per date, in date order."""
    return reports.balance_by_date(tables.history(spark, tables_dir), product)


BALANCE_BY_DATE_SQL = f"""
SELECT transaction_date, CAST(sum({SIGNED}) AS DECIMAL(28,2)) AS balance
FROM ledger_history WHERE name = 'Lumo Halo Speaker Mini'
GROUP BY transaction_date ORDER BY transaction_date
"""


def cumulated_balance(spark: SparkSession, tables_dir: str, product=reports.DEFAULT_PRODUCT) -> DataFrame:
    """For one product, the daily balance and its running total, in date order."""
    return reports.cumulated_balance(tables.history(spark, tables_dir), product)


CUMULATED_BALANCE_SQL = f"""
WITH daily AS (
  SELECT transaction_date, CAST(sum({SIGNED}) AS DECIMAL(28,2)) AS balance
  FROM ledger_history WHERE name = 'Lumo Halo Speaker Mini' GROUP BY transaction_date)
SELECT transaction_date, balance,
       CASE WHEN balance IS NOT NULL THEN CAST(sum(balance) OVER (ORDER BY transaction_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) END AS cumulated_balance
FROM daily ORDER BY transaction_date
"""


def ledger_day_extract(spark: SparkSession, tables_dir: str, day=reports.DEFAULT_DAY) -> DataFrame:
    """Every ledger row of one date, verbatim."""
    return reports.ledger_day_extract(tables.history(spark, tables_dir), day)


LEDGER_DAY_EXTRACT_SQL = (
    "SELECT id, category, name, quantity, amount_excl_tax, amount_inc_tax, transaction_date "
    "FROM ledger_history WHERE transaction_date = DATE '2022-01-14'"
)


def product_rows(spark: SparkSession, tables_dir: str, product=reports.DEFAULT_PRODUCT) -> DataFrame:
    """Every ledger row of one product (exact name), verbatim."""
    return reports.product_rows(tables.history(spark, tables_dir), product)


PRODUCT_ROWS_SQL = (
    "SELECT id, category, name, quantity, amount_excl_tax, amount_inc_tax, transaction_date "
    "FROM ledger_history WHERE name = 'Lumo Halo Speaker Mini'"
)


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows per transaction date."""
    return reports.daily_counts(tables.history(spark, tables_dir))


DAILY_COUNTS_SQL = (
    "SELECT transaction_date, count(*) AS transaction_count FROM ledger_history "
    "GROUP BY transaction_date"
)


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: total amount with tax, and the SELL and BUY totals."""
    return reports.daily_totals(tables.history(spark, tables_dir))


DAILY_TOTALS_SQL = """
SELECT transaction_date,
       CAST(coalesce(sum(amount_inc_tax), 0) AS DECIMAL(28,2)) AS total_amount_inc_tax,
       CAST(coalesce(sum(amount_inc_tax) FILTER (WHERE category = 'SELL'), 0) AS DECIMAL(28,2)) AS sell_amount,
       CAST(coalesce(sum(amount_inc_tax) FILTER (WHERE category = 'BUY'), 0) AS DECIMAL(28,2)) AS buy_amount
FROM ledger_history GROUP BY transaction_date
"""


def balance_by_product_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SELL minus BUY tax included for every (product, date)."""
    return reports.balance_by_product_date(tables.history(spark, tables_dir))


BALANCE_BY_PRODUCT_DATE_SQL = f"""
SELECT name, transaction_date, CAST(sum({SIGNED}) AS DECIMAL(28,2)) AS balance
FROM ledger_history GROUP BY name, transaction_date
"""


def cumulated_balance_all_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily balance and running total for every product."""
    return reports.cumulated_balance_all_products(tables.history(spark, tables_dir))


CUMULATED_BALANCE_ALL_PRODUCTS_SQL = f"""
WITH daily AS (
  SELECT name, transaction_date, CAST(sum({SIGNED}) AS DECIMAL(28,2)) AS balance
  FROM ledger_history GROUP BY name, transaction_date)
SELECT name, transaction_date, balance,
       CASE WHEN balance IS NOT NULL THEN CAST(sum(balance) OVER (PARTITION BY name ORDER BY transaction_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) END AS cumulated_balance
FROM daily
"""


def monthly_balance_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SELL minus BUY tax included per product and calendar month."""
    return reports.monthly_balance_by_product(tables.history(spark, tables_dir))


MONTHLY_BALANCE_BY_PRODUCT_SQL = f"""
SELECT name, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       CAST(sum({SIGNED}) AS DECIMAL(28,2)) AS balance
FROM ledger_history GROUP BY name, month
"""


def category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and total amount per category text as stored."""
    return reports.category_totals(tables.history(spark, tables_dir))


CATEGORY_TOTALS_SQL = """
SELECT category, count(*) AS transaction_count,
       CAST(coalesce(sum(amount_inc_tax), 0) AS DECIMAL(28,2)) AS total_amount_inc_tax
FROM ledger_history GROUP BY category
"""


def top_products_by_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the highest overall balance, ranked."""
    return reports.top_products_by_balance(tables.history(spark, tables_dir))


TOP_PRODUCTS_BY_BALANCE_SQL = f"""
WITH per_name AS (
  SELECT name, CAST(sum({SIGNED}) AS DECIMAL(28,2)) AS balance FROM ledger_history GROUP BY name)
SELECT CAST(row_number() OVER (ORDER BY balance DESC, name ASC) AS INTEGER) AS rank, name, balance
FROM per_name WHERE balance IS NOT NULL ORDER BY balance DESC, name ASC LIMIT 10
"""


def cumulated_balance_as_of(spark: SparkSession, tables_dir: str, day=reports.DEFAULT_DAY) -> DataFrame:
    """Per product, the balance of all rows up to a date and the last date."""
    return reports.cumulated_balance_as_of(tables.history(spark, tables_dir), day)


CUMULATED_BALANCE_AS_OF_SQL = f"""
SELECT name, max(transaction_date) AS last_date, CAST(sum({SIGNED}) AS DECIMAL(28,2)) AS balance_to_date
FROM ledger_history WHERE transaction_date <= DATE '2022-01-14' GROUP BY name
"""


def product_first_last_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: first and last date, rows and active days."""
    return reports.product_first_last_dates(tables.history(spark, tables_dir))


PRODUCT_FIRST_LAST_DATES_SQL = """
SELECT name, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(*) AS transaction_count, count(DISTINCT transaction_date) AS active_days
FROM ledger_history GROUP BY name
"""


def missing_business_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days between the first and last ledger date without rows."""
    return reports.missing_business_days(tables.history(spark, tables_dir))


MISSING_BUSINESS_DAYS_SQL = """
WITH bounds AS (SELECT min(transaction_date) AS lo, max(transaction_date) AS hi FROM ledger_history),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date
         FROM bounds WHERE lo IS NOT NULL)
SELECT missing_date FROM days
WHERE missing_date NOT IN (SELECT transaction_date FROM ledger_history WHERE transaction_date IS NOT NULL)
"""


def null_amount_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a missing amount, counted per date and category."""
    return reports.null_amount_rows(tables.history(spark, tables_dir))


NULL_AMOUNT_ROWS_SQL = """
SELECT transaction_date, category,
       count(*) FILTER (WHERE amount_excl_tax IS NULL) AS null_excl,
       count(*) FILTER (WHERE amount_inc_tax IS NULL) AS null_inc
FROM ledger_history WHERE amount_excl_tax IS NULL OR amount_inc_tax IS NULL
GROUP BY transaction_date, category
"""


def ledger_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids stored more than once, with their number of distinct versions."""
    return quality.ledger_duplicate_ids(tables.history(spark, tables_dir))


LEDGER_DUPLICATE_IDS_SQL = """
WITH versions AS (
  SELECT id, category, name, quantity, amount_excl_tax, amount_inc_tax, transaction_date, count(*) AS copies
  FROM ledger_history GROUP BY ALL)
SELECT id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS version_count
FROM versions GROUP BY id HAVING sum(copies) >= 2
"""


def tax_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose amount with tax is not the amount without tax plus 20%."""
    return quality.tax_mismatch(tables.history(spark, tables_dir))


TAX_MISMATCH_SQL = """
SELECT id, category, name, quantity, amount_excl_tax, amount_inc_tax, transaction_date,
       CAST(round(amount_excl_tax * CAST(1.2 AS DECIMAL(2,1)), 2) AS DECIMAL(18,2)) AS expected_inc_tax
FROM ledger_history
WHERE amount_excl_tax IS NOT NULL AND amount_inc_tax IS NOT NULL
  AND amount_inc_tax <> CAST(round(amount_excl_tax * CAST(1.2 AS DECIMAL(2,1)), 2) AS DECIMAL(18,2))
"""


def sell_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's SELL amount per month and its share of the month's SELL total."""
    return reports.sell_share_by_month(tables.history(spark, tables_dir))


SELL_SHARE_BY_MONTH_SQL = """
WITH per_product AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, name,
         CAST(sum(amount_inc_tax) AS DECIMAL(28,2)) AS sell_amount
  FROM ledger_history WHERE category = 'SELL' AND amount_inc_tax IS NOT NULL GROUP BY 1, 2),
per_month AS (SELECT month, sum(sell_amount) AS month_total FROM per_product GROUP BY month)
SELECT p.month, p.name, p.sell_amount,
       CASE WHEN m.month_total <> 0 THEN CAST(p.sell_amount AS DOUBLE) / CAST(m.month_total AS DOUBLE) END AS share
FROM per_product p JOIN per_month m ON p.month = m.month
"""


def ledger_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger read by location: every row, the seven ledger columns; a
    ledger that does not exist yet reads as empty."""
    return read_ledger(spark, tables.table_path(tables_dir, tables.HISTORY))


LEDGER_SCAN_SQL = (
    "SELECT id, category, name, quantity, amount_excl_tax, amount_inc_tax, transaction_date FROM ledger_history"
)


def signed_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger row's contribution to the SELL minus BUY balance."""
    return reports.signed_amounts(tables.history(spark, tables_dir))


SIGNED_AMOUNT_SQL = f"""
SELECT id, category, name, transaction_date, amount_inc_tax, CAST({SIGNED} AS DECIMAL(18,2)) AS signed_amount
FROM ledger_history
"""


def staged_names(spark: SparkSession, ledger: DataFrame) -> DataFrame:
    """The distinct names of ``ledger`` with their canonical forms, written once."""
    return stage(spark, quality.canonical_names(ledger), fresh_folder(spark, "names"))


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names that differ only in case, spacing or Unicode form."""
    return quality.name_variants(staged_names(spark, tables.history(spark, tables_dir)))


def cost_of_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's monthly sales, and what the units sold had cost when bought."""
    return stock.cost_of_sales(tables.history(spark, tables_dir))


def approx_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct ids (HyperLogLog++, 1% deviation)."""
    return approx.approx_distinct_ids(tables.history(spark, tables_dir))


def approx_distinct_ids_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ids per date."""
    return approx.approx_distinct_ids_by_date(tables.history(spark, tables_dir))


def approx_amount_quantiles_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of amount with tax per product."""
    return approx.approx_amount_quantiles_by_product(tables.history(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding at least 1% of the rows, with approximate counts."""
    return approx.approx_top_products(tables.history(spark, tables_dir))
