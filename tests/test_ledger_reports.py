"""Ledger reports against equivalent SQL statements, run in DuckDB on the same tables."""

import pytest

from tablecheck import duck, rows_of_duck, rows_of_spark, tables_dir
from tillroll.plans import ledger_reports as jobs

CASES = [
    (jobs.count_all, jobs.COUNT_ALL_SQL),
    (jobs.count_by_date, jobs.COUNT_BY_DATE_SQL),
    (jobs.sum_amount, jobs.SUM_AMOUNT_SQL),
    (jobs.sum_sell_amount, jobs.SUM_SELL_AMOUNT_SQL),
    (jobs.balance_by_date, jobs.BALANCE_BY_DATE_SQL),
    (jobs.cumulated_balance, jobs.CUMULATED_BALANCE_SQL),
    (jobs.ledger_day_extract, jobs.LEDGER_DAY_EXTRACT_SQL),
    (jobs.product_rows, jobs.PRODUCT_ROWS_SQL),
    (jobs.daily_counts, jobs.DAILY_COUNTS_SQL),
    (jobs.daily_totals, jobs.DAILY_TOTALS_SQL),
    (jobs.balance_by_product_date, jobs.BALANCE_BY_PRODUCT_DATE_SQL),
    (jobs.cumulated_balance_all_products, jobs.CUMULATED_BALANCE_ALL_PRODUCTS_SQL),
    (jobs.monthly_balance_by_product, jobs.MONTHLY_BALANCE_BY_PRODUCT_SQL),
    (jobs.category_totals, jobs.CATEGORY_TOTALS_SQL),
    (jobs.top_products_by_balance, jobs.TOP_PRODUCTS_BY_BALANCE_SQL),
    (jobs.cumulated_balance_as_of, jobs.CUMULATED_BALANCE_AS_OF_SQL),
    (jobs.product_first_last_dates, jobs.PRODUCT_FIRST_LAST_DATES_SQL),
    (jobs.missing_business_days, jobs.MISSING_BUSINESS_DAYS_SQL),
    (jobs.null_amount_rows, jobs.NULL_AMOUNT_ROWS_SQL),
    (jobs.ledger_duplicate_ids, jobs.LEDGER_DUPLICATE_IDS_SQL),
    (jobs.tax_mismatch, jobs.TAX_MISMATCH_SQL),
    (jobs.sell_share_by_month, jobs.SELL_SHARE_BY_MONTH_SQL),
    (jobs.ledger_scan, jobs.LEDGER_SCAN_SQL),
    (jobs.signed_amount, jobs.SIGNED_AMOUNT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, job, sql):
    got = rows_of_spark(job(spark, tables_dir(scale)))
    want = rows_of_duck(duck(scale), sql)
    assert got == want


def test_ordered_reports_are_in_date_order(spark):
    for job in (jobs.balance_by_date, jobs.cumulated_balance):
        dates = [r.transaction_date for r in job(spark, tables_dir("sf0.001")).collect()]
        assert dates == sorted(dates) and dates


def test_last_cumulated_equals_sum_of_balances(spark):
    rows = jobs.cumulated_balance(spark, tables_dir("odd")).collect()
    total = sum(r.balance for r in rows if r.balance is not None)
    last = [r.cumulated_balance for r in rows if r.cumulated_balance is not None][-1]
    assert last == total
