"""Duplicate handling for incoming rows.

Within one upload, an id that occurs on two or more clean rows is dropped in
every copy (nothing says which copy is right). Across uploads, the first
upload in arrival order that delivers an id wins.

Both steps aggregate before they join: copies are counted per (upload, id)
with a partial hash aggregate, and the winner per id is a partial ``min`` of
a struct keyed by arrival order. A key repeated a billion times is reduced to
one row per map task before it is shuffled, and nothing collects a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import LEDGER_COLUMNS


def duplicate_keys(clean: DataFrame) -> DataFrame:
    """(upload_id, id, copies) for every id on two or more clean rows of an upload."""
    counts = clean.groupBy("upload_id", "id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2)


def duplicated_rows(clean: DataFrame) -> DataFrame:
    """Every copy of a duplicated id, with how many copies its upload holds."""
    keys = duplicate_keys(clean)
    return clean.join(keys, ["upload_id", "id"]).select("upload_id", "line_no", "id", "copies")


def unique_rows(clean: DataFrame) -> DataFrame:
    """Clean rows whose id occurs once in their upload. The count and the row go
    through one aggregation, so the rows are computed once."""
    values = [c for c in clean.columns if c not in ("upload_id", "id")]
    rows = clean.groupBy("upload_id", "id").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*values)).alias("row"))
    own = {c: F.col(f"row.{c}") if c in values else F.col(c) for c in clean.columns}
    return rows.where("copies = 1").select(*[column.alias(c) for c, column in own.items()])


def to_ledger_rows(unique: DataFrame, checked: DataFrame) -> DataFrame:
    """Rename ``description`` to ``name`` and date each row with its upload's
    business date. ``checked`` holds one row per upload (upload_id,
    uploaded_at, file_name, business_date)."""
    dates = checked.select("upload_id", "uploaded_at", "file_name", "business_date")
    return unique.join(dates, "upload_id").select(
        "upload_id",
        "uploaded_at",
        "file_name",
        "id",
        "category",
        F.col("description").alias("name"),
        "quantity",
        "amount_excl_tax",
        "amount_inc_tax",
        F.col("business_date").alias("transaction_date"),
    )


def first_delivery(batch: DataFrame, order: tuple[str, ...] = ("uploaded_at", "upload_id")) -> DataFrame:
    """One row per id: the row of the earliest upload by ``order``.

    ``min`` over a struct whose leading fields are the order columns picks the
    whole winning row in one partial-then-final aggregation."""
    carried = [c for c in ("upload_id", *LEDGER_COLUMNS) if c != "id" and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carried])
    winners = batch.groupBy("id").agg(F.min(packed).alias("w"))
    return winners.select("id", *[F.col(f"w.{c}").alias(c) for c in (*order, *carried)])
