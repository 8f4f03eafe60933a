"""Idempotent, insert-only appends to the ledger.

A row is appended only when its id is absent from the whole ledger. The
ledger's ``id`` column is first reduced to the ids that come in again, and only
these are removed from the incoming rows. Spark chooses both joins by the sizes
it measures: a daily load is sent to the ledger's tasks, a backfill is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import LEDGER_COLUMNS


def new_rows(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """``candidates`` whose id is not in ``ledger``. Both joins read the
    candidates, so stage them first if they are costly to compute."""
    known = ledger.select("id").join(candidates.select("id"), "id", "left_semi").distinct()
    return candidates.join(known, "id", "left_anti")


def guard_keys(rows: DataFrame) -> DataFrame:
    """Fail the job, inside the executors, if a row lacks its id or date."""
    bad = F.col("id").isNull() | F.col("transaction_date").isNull()
    checked_id = F.when(bad, F.raise_error(F.lit("refusing to load a row without id or transaction_date"))).otherwise(
        F.col("id")
    )
    return rows.withColumn("id", checked_id.cast("string"))


def write_ledger(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write ledger rows partitioned by transaction date. The ``rebalance``
    hint lets adaptive execution split a very large date into several files
    and merge small ones, instead of one task per date. An ``upload_id`` is kept
    with each row, as the upload it was taken from."""
    origin = [c for c in rows.columns if c == "upload_id"]
    (
        guard_keys(rows.select(*LEDGER_COLUMNS, *origin))
        .hint("rebalance", "transaction_date")
        .write.mode(mode)
        .partitionBy("transaction_date")
        .parquet(path)
    )


# Of several rows of an id, the first by these columns is kept.
REPAIR_ORDER = ("transaction_date", "category", "name", "quantity", "amount_excl_tax", "amount_inc_tax")


def one_row_per_id(rows: DataFrame) -> DataFrame:
    """The first row of each id by ``REPAIR_ORDER``, with NULL behind all values.
    One aggregation carries the whole row, so no id's rows are brought together."""
    order = [part for c in REPAIR_ORDER for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    first = rows.groupBy("id").agg(F.min(F.struct(*order)).alias("row"))
    return first.select("id", "row.*").select(*LEDGER_COLUMNS)
