"""Daily balance forecast per product: weekday profile plus trend.

All daily SELL minus BUY balances of a product count (days without rows are 0),
with weights that halve every ``half_life`` days, so old history fades out
instead of ending at a fixed day:

* the weighted mean of each weekday carries the weekly pattern. It is drawn to
  the product's own mean while few such weekdays have been seen;
* the weighted slope of balance over time carries the drift. It is drawn to 0
  while the history is short, and counts only as far as it stands out from the
  noise of the daily balances.

A forecast never exceeds twice the largest daily balance seen so far, on either
side of 0. Everything is a grouped aggregate over daily balances, whatever the
number of ledger rows behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.reports import balance_by_product_date
from tillroll.schemas import TOTAL

HALF_LIFE_DAYS = 91
HORIZON_DAYS = 28
# The means behave as if this many more such weekdays had been average, and the
# trend as if days this far apart (squared) had shown none.
PRIOR_WEEKDAYS = 4.0
PRIOR_SPREAD = 100.0
# A slope of this many standard errors (squared) or fewer is noise.
NOISE = 4.0


def daily_balance_forecast(
    ledger: DataFrame, half_life: float = HALF_LIFE_DAYS, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """One row per product and future day: name, forecast_date, days_ahead,
    forecast_balance, weekday_mean, trend_per_day, history_days."""
    daily = balance_by_product_date(ledger).where(F.col("transaction_date").isNotNull())
    last_day = ledger.agg(F.max("transaction_date")).scalar()
    products = daily.groupBy("name").agg(F.min("transaction_date").alias("first_date")).withColumn("end_date", last_day)
    calendar = products.select(
        "name", "end_date", F.explode(F.sequence("first_date", "end_date")).alias("transaction_date")
    )
    history = calendar.join(daily, ["name", "transaction_date"], "left").select(
        "name",
        "end_date",
        F.dayofweek("transaction_date").alias("weekday"),
        F.coalesce(F.col("balance"), F.lit(0)).cast("double").alias("y"),
        (-F.datediff("end_date", "transaction_date")).cast("double").alias("t"),
    ).withColumn("w", F.pow(F.lit(2.0), F.col("t") / half_life))

    def total(*factors: str) -> F.Column:
        product = F.col("w")
        for factor in factors:
            product = product * F.col(factor)
        return F.sum(product)

    def covariance(a: str, b: str) -> F.Column:
        return total(a, b) / total() - total(a) * total(b) / (total() * total())

    explained = F.pow(covariance("t", "y"), F.lit(2))
    unexplained = F.greatest(covariance("t", "t") * covariance("y", "y") - explained, F.lit(0.0))
    overall = history.groupBy("name", "end_date").agg(
        (total("y") / total()).alias("mean"),
        (total("t") / total()).alias("t_mid"),
        (covariance("t", "y") / (covariance("t", "t") + PRIOR_SPREAD)).alias("slope"),
        F.when(explained > 0, F.greatest(1 - NOISE * unexplained / (explained * total()), F.lit(0.0)))
        .otherwise(0.0)
        .alias("certainty"),
        F.count(F.lit(1)).alias("history_days"),
        (2 * F.greatest(F.max("y"), F.lit(0.0))).alias("highest"),
        (2 * F.least(F.min("y"), F.lit(0.0))).alias("lowest"),
    )
    overall = overall.withColumn("trend_per_day", F.col("slope") * F.col("certainty"))
    profile = history.groupBy("name", "weekday").agg(total("y").alias("weekday_sum"), total().alias("weekday_weight"))

    future = overall.withColumn("days_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
    future = future.withColumn("forecast_date", F.date_add("end_date", F.col("days_ahead")))
    joined = future.withColumn("weekday", F.dayofweek("forecast_date")).join(profile, ["name", "weekday"], "left")
    seen, sum_seen = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("weekday_weight", "weekday_sum"))
    weekday_mean = (sum_seen + PRIOR_WEEKDAYS * F.col("mean")) / (seen + PRIOR_WEEKDAYS)
    value = weekday_mean + F.col("trend_per_day") * (F.col("days_ahead") - F.col("t_mid"))
    return joined.select(
        "name",
        "forecast_date",
        "days_ahead",
        F.round(F.greatest(F.least(value, "highest"), "lowest"), 2).cast(TOTAL).alias("forecast_balance"),
        F.round(weekday_mean, 2).cast(TOTAL).alias("weekday_mean"),
        "trend_per_day",
        "history_days",
    )
