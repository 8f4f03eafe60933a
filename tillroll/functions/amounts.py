"""Money expressions used by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import BUY, SELL, TOTAL


def signed_amount(category: str = "category", amount: str = "amount_inc_tax") -> Column:
    """``amount`` for a sale, its negative for a purchase and 0 for any other
    category (NULL and other casings included). A SELL or BUY row with a NULL
    amount stays NULL, so a group made only of such rows sums to NULL."""
    cat = F.col(category)
    amt = F.col(amount)
    return F.when(cat == SELL, amt).when(cat == BUY, -amt).otherwise(F.lit(0))


def balance_sum(category: str = "category", amount: str = "amount_inc_tax") -> Column:
    """SUM of signed amounts as DECIMAL(28,2); NULL amounts are skipped."""
    return F.sum(signed_amount(category, amount)).cast(TOTAL)


def total_or_zero(value: Column) -> Column:
    """SUM of ``value`` as DECIMAL(28,2), 0 when nothing is left to add."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL)
