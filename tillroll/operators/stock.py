"""What the goods sold had cost, with the units bought first sold first.

The cost of a month's sales is what the purchases up to the last unit sold by its
end cost, less the same for the month before. So sales are only needed as monthly
sums, and purchases as daily sums: single purchases are put in order just on those
days on which a month's last unit was bought. No task orders all rows of a product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schemas import BUY, RUNNING_TOTAL, SELL, TOTAL


def _running(value: str, keys: list[str], order: list[str]) -> Column:
    """The sum of ``value`` over the rows before this one."""
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(before), F.lit(0))


def _last_step(points: DataFrame, steps: DataFrame, keys: list[str]) -> DataFrame:
    """``points(*keys, unit, ...)`` with ``step``, the last of ``steps(*keys, start,
    step)`` that starts before that unit; NULL if none does."""
    both = points.withColumn("start", F.col("unit")).unionByName(steps, allowMissingColumns=True)
    # Where a step starts right after a point's unit, the point comes first.
    order = Window.partitionBy(*keys).orderBy("start", F.col("step").isNotNull())
    return both.withColumn("step", F.last("step", ignorenulls=True).over(order)).where("unit is not null").drop("start")


def cost_of_sales(ledger: DataFrame) -> DataFrame:
    """Per product and month with sales: units and amount sold, units for which no
    purchase is left, and the cost of the others.

    The n-th unit sold costs what the n-th unit bought was worth, a unit being worth
    its row's amount with tax by its quantity. Purchases are in order of date, id,
    quantity and amount. Rows without a positive quantity or with a NULL or negative
    amount don't count."""
    rows = ledger.where("quantity >= 1 and amount_inc_tax >= 0")
    rows = rows.select("name", "category", "transaction_date", "id", F.col("quantity").alias("units"), F.col("amount_inc_tax").alias("amount"))
    bought = rows.where(F.col("category") == BUY).drop("category")
    sums = [F.sum("units").alias("units"), F.sum("amount").alias("amount")]

    days = bought.groupBy("name", "transaction_date").agg(*sums)
    days = days.withColumn("start", _running("units", ["name"], ["transaction_date"]))
    days = days.withColumn("paid", _running("amount", ["name"], ["transaction_date"]).cast(RUNNING_TOTAL))
    days = days.select("name", "start", F.struct("transaction_date", "start", "units", "paid").alias("step"))

    month = F.trunc("transaction_date", "month").alias("month")
    months = rows.where(F.col("category") == SELL).groupBy("name", month).agg(*sums)
    months = months.withColumn("unit", _running("units", ["name"], ["month"]) + F.col("units"))
    # Where the last unit sold by the end of a month, or the last one bought, stands within its day.
    reached = F.least("unit", F.col("step.start") + F.col("step.units"))
    months = _last_step(months, days, ["name"]).select(
        "name", "month", F.col("units").alias("units_sold"), F.col("amount").cast(TOTAL).alias("sales_amount"),
        F.col("step.transaction_date").alias("day"), F.coalesce("step.paid", F.lit(0)).alias("paid"),
        # A product that was not bought until then has no step.
        F.when(F.col("step").isNotNull(), reached).otherwise(0).alias("costed"),
        F.when(F.col("step").isNotNull(), reached - F.col("step.start")).otherwise(0).alias("unit"),
    )

    wanted = months.select(F.col("name").alias("product"), "day").distinct()
    on_day = F.col("name").eqNullSafe(F.col("product")) & (F.col("transaction_date") == F.col("day"))
    single = bought.join(wanted, on_day, "left_semi").withColumnRenamed("transaction_date", "day")
    keys, order = ["name", "day"], ["id", "units", "amount"]
    single = single.withColumn("start", _running("units", keys, order))
    single = single.withColumn("paid", _running("amount", keys, order).cast(RUNNING_TOTAL))
    single = single.select(*keys, "start", F.struct("start", "units", "amount", "paid").alias("step"))
    found = _last_step(months, single, keys)

    part = F.col("step.amount").cast("double") * (F.col("unit") - F.col("step.start")) / F.col("step.units")
    found = found.withColumn("part", F.coalesce(part, F.lit(0.0)))
    found = found.withColumn("paid", (F.col("paid") + F.coalesce("step.paid", F.lit(0))).cast(RUNNING_TOTAL))
    earlier = Window.partitionBy("name").orderBy("month")

    def since(column: str) -> Column:
        return F.col(column) - F.coalesce(F.lag(column).over(earlier), F.lit(0))

    # Whole purchases are subtracted exactly; only the parts of one are fractions.
    return found.select(
        "name", "month", "units_sold", "sales_amount",
        (F.col("units_sold") - since("costed")).alias("uncosted_units"),
        (since("paid").cast("double") + since("part")).alias("cost"),
    )
