"""Schemas and column names shared by the whole package."""

from pyspark.sql import types as T

# The six columns every landing CSV must carry, in the canonical order.
CSV_COLUMNS = (
    "id",
    "category",
    "description",
    "quantity",
    "amount_excl_tax",
    "amount_inc_tax",
)

# The ledger's seven columns, in the canonical order.
LEDGER_COLUMNS = (
    "id",
    "category",
    "name",
    "quantity",
    "amount_excl_tax",
    "amount_inc_tax",
    "transaction_date",
)

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)
RUNNING_TOTAL = T.DecimalType(38, 2)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("amount_excl_tax", MONEY),
        T.StructField("amount_inc_tax", MONEY),
        T.StructField("transaction_date", T.DateType()),
    ]
)

# The upload that a ledger row was taken from; older rows have none.
ORIGIN = T.StructField("upload_id", T.LongType())

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
    ]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line_text", T.StringType()),
    ]
)

# Categories that move the balance; every other value counts as zero.
SELL = "SELL"
BUY = "BUY"
