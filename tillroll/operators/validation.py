"""Validation of landing uploads: header check, CSV scan, rejects, casts.

The uploads' text arrives as one row per line. A header row per upload is
checked against the six required columns; data lines of good uploads are split
into fields and bound to the header's names by position, so column order may
differ per file. Every step is a column expression evaluated in the JVM; the
only shuffle is the join of data lines with their (much smaller) header table,
which adaptive execution turns into a broadcast when that table is small and
splits when one upload is very large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import numbers
from tillroll.functions.csvtext import split_fields, strip_byte_order_mark, strip_carriage_return
from tillroll.operators.manifest import landing_manifest
from tillroll.schemas import CSV_COLUMNS

MAX_FIELDS = len(CSV_COLUMNS)

# Reject reasons, in the order they are tested.
TOO_MANY_FIELDS = "too_many_fields"
MISSING_ID = "missing_id"
BAD_QUANTITY = "bad_quantity"
BAD_AMOUNT_EXCL_TAX = "bad_amount_excl_tax"
BAD_AMOUNT_INC_TAX = "bad_amount_inc_tax"
REJECT_REASONS = (
    TOO_MANY_FIELDS,
    MISSING_ID,
    BAD_QUANTITY,
    BAD_AMOUNT_EXCL_TAX,
    BAD_AMOUNT_INC_TAX,
)


def _position(name: str) -> str:
    return f"pos_{name}"


def header_check(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per loadable upload of ``manifest``: ``header_ok``,
    ``column_count`` and the 1-based position of each required column."""
    loadable = manifest.where(F.col("loadable"))
    header_text = strip_carriage_return(strip_byte_order_mark(F.col("line_text")))
    headers = lines.where(F.col("line_no") == 1).select(
        "upload_id", split_fields(header_text).alias("header")
    )
    expected = F.array_sort(F.array(*[F.lit(c) for c in CSV_COLUMNS]))
    checked = loadable.join(headers, "upload_id", "left")
    return checked.select(
        "upload_id",
        "file_name",
        "uploaded_at",
        "business_date",
        F.coalesce(F.array_sort("header") == expected, F.lit(False)).alias("header_ok"),
        F.coalesce(F.size("header"), F.lit(0)).cast("int").alias("column_count"),
        *[
            F.array_position("header", F.lit(c)).cast("int").alias(_position(c))
            for c in CSV_COLUMNS
        ],
    )


def schema_contract(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Per loadable upload: whether its header names exactly the six required
    columns (any order), and how many header fields it has."""
    return header_check(landing_manifest(uploads), lines).select(
        "upload_id", "header_ok", "column_count"
    )


def csv_scan_checked(checked: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines of uploads whose header passed, split into the six named
    text fields plus ``field_count``. Short rows give NULL fields; an empty
    line gives no row."""
    good = checked.where(F.col("header_ok")).select(
        "upload_id", *[_position(c) for c in CSV_COLUMNS]
    )
    text = strip_carriage_return(F.col("line_text"))
    data = lines.where(F.col("line_no") > 1).select("upload_id", "line_no", text.alias("text"))
    data = data.where(F.col("text") != "")
    joined = data.join(good, "upload_id").withColumn("fields", split_fields(F.col("text")))
    return joined.select(
        "upload_id",
        "line_no",
        *[F.try_element_at("fields", F.col(_position(c))).alias(c) for c in CSV_COLUMNS],
        F.size("fields").cast("int").alias("field_count"),
    )


def csv_scan(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    return csv_scan_checked(header_check(landing_manifest(uploads), lines), lines)


NUMERIC_COLUMNS = ("quantity", "amount_excl_tax", "amount_inc_tax")


def _text_or_null(name: str) -> F.Column:
    return F.when(F.col(name) != "", F.col(name))


def classify(scanned: DataFrame) -> DataFrame:
    """Scanned rows with ``reason`` (the first failing rule, or NULL) and the
    typed values of a clean row (only meaningful where ``reason`` is NULL).

    Each numeric field is trimmed, shape-checked and parsed once. The result
    passes through ``inline``, which later filters on ``reason`` can't cross;
    otherwise they would repeat the parsing down in the join's condition."""
    fields = F.array(*[F.col(c) for c in NUMERIC_COLUMNS])
    # One function for all three fields keeps the code that Spark generates small.
    plain = F.transform(
        F.transform(fields, numbers.trim_space),
        lambda text: F.when(numbers.has_number_shape(text), numbers.plain_number(text)),
    )
    texts = scanned.select(
        "upload_id",
        "line_no",
        "id",
        "field_count",
        _text_or_null("category").alias("category"),
        _text_or_null("description").alias("description"),
        *[numbers.is_missing(F.col(c)).alias(f"{c}_missing") for c in NUMERIC_COLUMNS],
        plain.alias("plain"),
    )
    parsed = texts.select(
        *[c for c in texts.columns if c != "plain"],
        numbers.quantity_of(F.col("plain")[0]).alias("quantity_value"),
        *[numbers.amount_of(F.col("plain")[i]).alias(f"{NUMERIC_COLUMNS[i]}_value") for i in (1, 2)],
    )

    def bad_amount(c: str) -> F.Column:
        return ~F.col(f"{c}_missing") & ~numbers.amount_in_range(F.col(f"{c}_value"))

    reason = (
        F.when(F.col("field_count") > MAX_FIELDS, F.lit(TOO_MANY_FIELDS))
        .when(F.col("id").isNull() | (F.col("id") == ""), F.lit(MISSING_ID))
        .when(F.col("quantity_missing") | F.col("quantity_value").isNull(), F.lit(BAD_QUANTITY))
        .when(bad_amount("amount_excl_tax"), F.lit(BAD_AMOUNT_EXCL_TAX))
        .when(bad_amount("amount_inc_tax"), F.lit(BAD_AMOUNT_INC_TAX))
    )
    row = F.struct(
        "upload_id",
        "line_no",
        "id",
        reason.alias("reason"),
        "category",
        "description",
        F.col("quantity_value").alias("quantity"),
        *[
            F.when(~F.col(f"{c}_missing"), F.col(f"{c}_value").try_cast("decimal(18,2)")).alias(c)
            for c in NUMERIC_COLUMNS[1:]
        ],
    )
    return parsed.select(F.inline(F.array(row)))


def rejects_of(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "upload_id", "line_no", "id", "reason"
    )


def clean_of(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "upload_id",
        "line_no",
        "id",
        "category",
        "description",
        F.col("quantity").cast("long").alias("quantity"),
        "amount_excl_tax",
        "amount_inc_tax",
    )


def reject_rows(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    return rejects_of(classify(csv_scan(uploads, lines)))


def coerce_types(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    return clean_of(classify(csv_scan(uploads, lines)))


def reject_reason_summary(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("upload_id").alias("uploads")
    )

