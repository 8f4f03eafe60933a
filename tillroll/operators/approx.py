"""Approximate reports backed by mergeable sketches.

HyperLogLog++ (``approx_count_distinct``), Greenwald-Khanna quantile summaries
(``percentile_approx``) and frequent-items sketches (``approx_top_k``) all
aggregate partially on the map side, so their memory per task is fixed by the
sketch parameters and a hot key costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.manifest import upload_lag_hours

# Relative standard deviation of the HyperLogLog++ estimates (1%); answers
# are then well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile summaries keep rank error below 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Frequent-items sketch size: count error stays below ~3.5/size of all rows.
TOP_ITEMS_TRACKED = 10_000


def approx_distinct_ids(ledger: DataFrame) -> DataFrame:
    return ledger.agg(F.approx_count_distinct("id", DISTINCT_RSD).alias("distinct_ids"))


def approx_distinct_ids_by_date(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("transaction_date").agg(
        F.approx_count_distinct("id", DISTINCT_RSD).alias("distinct_ids")
    )


def approx_amount_quantiles_by_product(ledger: DataFrame) -> DataFrame:
    amounts = ledger.where(F.col("amount_inc_tax").isNotNull())
    quantiles = F.percentile_approx(
        "amount_inc_tax", [0.5, 0.9], QUANTILE_ACCURACY
    )
    return (
        amounts.groupBy("name")
        .agg(F.count(F.lit(1)).alias("amount_count"), quantiles.alias("q"))
        .select(
            "name",
            "amount_count",
            F.col("q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("q")[1].cast("decimal(18,2)").alias("p90"),
        )
    )


def approx_top_products(
    ledger: DataFrame, share: float = 0.01, tolerance: float = 0.005
) -> DataFrame:
    """Names holding at least ``share`` of all rows, with approximate counts;
    no name below ``share - tolerance`` is reported.

    One pass builds a frequent-items sketch of ``name`` next to the exact row
    count. The cut-off sits half-way through the tolerance, which is far wider
    than the sketch's count error. At most 1/cut-off names can pass it, so
    the sketch is asked for that many items."""
    cutoff = share - tolerance / 2
    k = int(1 / cutoff) + 1
    sketch = ledger.agg(
        F.count(F.lit(1)).alias("rows"),
        F.expr(f"approx_top_k(name, {k}, {TOP_ITEMS_TRACKED})").alias("top"),
    )
    items = sketch.select("rows", F.explode("top").alias("item"))
    return items.where(F.col("item.count") >= F.col("rows") * F.lit(cutoff)).select(
        F.col("item.item").alias("name"), F.col("item.count").cast("long").alias("approx_rows")
    )


def approx_upload_lag_quantiles(uploads: DataFrame) -> DataFrame:
    lags = upload_lag_hours(uploads)
    return lags.agg(
        F.count(F.lit(1)).alias("uploads"),
        F.percentile_approx("lag_hours", [0.5, 0.99], QUANTILE_ACCURACY).alias("q"),
    ).select(
        "uploads",
        F.col("q")[0].alias("p50_lag_hours"),
        F.col("q")[1].alias("p99_lag_hours"),
    )
