"""Flag ledger rows whose amounts are abnormal for their product.

What is normal is learned from the ledger itself, per product (exact name):

* unit price, ``amount_excl_tax / quantity``, and line amount,
  ``amount_excl_tax``: a row is an outlier when its robust z-score exceeds 3.5
  in absolute value (the Iglewicz-Hoaglin rule). The spread is the median
  absolute deviation or, for a product whose price hardly ever changes and
  whose median deviation is 0, the mean one, of a cent at least;
* tax: the usual rate is the median ratio of the two amounts, to a tenth of a
  percent. A row is wrong when its tax is not that rate's to the cent. Products
  with few rows take the rate of the whole ledger.

Medians come from ``percentile_approx`` (a mergeable quantile summary), so a
product with a third of all rows is summarised with partial aggregation; the
per-product statistics (one row per product) are joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import LEDGER_COLUMNS

THRESHOLD = 3.5
# Scale of a normal distribution by its median and its mean absolute deviation.
MEDIAN_SCALE = 1.4826
MEAN_SCALE = 1.2533
SMALLEST_DEVIATION = 0.01
ACCURACY = 10_000
# A product's own tax rate counts from this many rows on.
RATE_ROWS = 20
MEASURES = ("unit_price", "line_amount")


def _median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, ACCURACY)


def _deviation(measure: str) -> Column:
    return F.col(measure) - F.col(f"{measure}_median")


def _score(measure: str) -> Column:
    mean = F.greatest(F.col(f"{measure}_mean_dev"), F.lit(SMALLEST_DEVIATION))
    median = F.col(f"{measure}_median_dev")
    return _deviation(measure) / F.when(median > 0, median * MEDIAN_SCALE).otherwise(mean * MEAN_SCALE)


def amount_anomaly_flags(ledger: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows with at least one abnormal measure, with the scores and reasons.
    Missing amounts, and unit prices of quantity 0, are not judged."""
    excl, incl = F.col("amount_excl_tax"), F.col("amount_inc_tax")
    rows = ledger.select(
        *LEDGER_COLUMNS,
        F.when(F.col("quantity") != 0, excl.cast("double") / F.col("quantity")).alias("unit_price"),
        excl.cast("double").alias("line_amount"),
        F.when(excl != 0, incl.cast("double") / excl.cast("double")).alias("tax_ratio"),
    )
    usual = rows.groupBy("name").agg(
        *[_median(F.col(m)).alias(f"{m}_median") for m in MEASURES],
        _median(F.col("tax_ratio")).alias("own_ratio"),
        F.count("tax_ratio").alias("ratios"),
    )
    overall = rows.agg(_median(F.col("tax_ratio"))).scalar()
    usual = usual.withColumn(
        "usual_ratio", F.round(F.when(F.col("ratios") >= RATE_ROWS, F.col("own_ratio")).otherwise(overall), 3)
    ).drop("own_ratio", "ratios")
    spread = rows.join(usual, "name").groupBy("name").agg(
        *[_median(F.abs(_deviation(m))).alias(f"{m}_median_dev") for m in MEASURES],
        *[F.avg(F.abs(_deviation(m))).alias(f"{m}_mean_dev") for m in MEASURES],
    )
    scored = rows.join(usual.join(spread, "name"), "name")
    scored = scored.select("*", *[_score(m).alias(f"{m}_score") for m in MEASURES])
    expected = F.round(excl * F.col("usual_ratio").cast("decimal(6,3)"), 2)
    reasons = F.array_compact(
        F.array(
            *[F.when(F.abs(F.col(f"{m}_score")) > threshold, F.lit(f"{m}_outlier")) for m in MEASURES],
            F.when(incl != expected, F.lit("wrong_tax")),
        )
    )
    return scored.withColumn("reasons", reasons).where(F.size("reasons") > 0).select(
        *LEDGER_COLUMNS,
        *[c for m in MEASURES for c in (m, f"{m}_median", f"{m}_score")],
        "usual_ratio",
        expected.alias("expected_inc_tax"),
        "reasons",
    )
