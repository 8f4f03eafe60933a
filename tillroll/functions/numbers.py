"""Parsing of the numeric CSV fields (quantity and the two amounts).

A field is *missing* when it is absent (short row), empty, or one of the
usual spreadsheet spellings of "no value". Otherwise it must be a plain
decimal number, optionally signed and with an exponent, surrounded by any
white space. Everything is expressed with built-in functions and ``try_cast``
so that bad input yields NULL instead of failing the job under ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings that mean "no value" in a numeric field (compared verbatim).
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
)

# Optional sign, digits with an optional point and fraction (at least one
# digit overall), optional exponent with a signed integer.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Amounts must stay below this magnitude once rounded to cents.
AMOUNT_LIMIT = 10**16


def trim_space(field: Column) -> Column:
    return F.btrim(field, F.lit(" \t\n\x0b\f\r"))


def is_missing(field: Column) -> Column:
    return field.isNull() | (field == F.lit("")) | field.isin(*MISSING_TOKENS)


def has_number_shape(text: Column) -> Column:
    """``text`` (already trimmed) is a plain decimal number."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def without_exponent(text: Column) -> Column:
    """A well-shaped number with its decimal point moved to where the exponent
    puts it, and three decimals, the rest cut off. Only digits move, so the value
    stays exact however many there are."""
    sign = F.regexp_extract(text, r"^([+-]?)", 1)
    whole = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    fraction = F.regexp_extract(text, r"\.([0-9]*)", 1)
    digits = F.concat(F.lit(_ZEROS), whole, fraction, F.lit(_ZEROS))
    # Nine digits of an exponent are as good as more: the number is 0 or too large.
    exponent = F.regexp_extract(text, r"[eE]([+-]?0*[0-9]{0,9})", 1).try_cast("bigint")
    point = F.greatest(F.lit(0), F.least(F.length(whole) + exponent + len(_ZEROS), F.length(digits) - 3)).cast("int")
    return F.concat(sign, F.lit("0"), digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, F.lit(3)))


# More places than any accepted number has.
_ZEROS = "0" * 40


def plain_number(text: Column) -> Column:
    """A well-shaped number written without exponent."""
    return F.when(text.contains("e") | text.contains("E"), without_exponent(text)).otherwise(text)


def quantity_of(text: Column) -> Column:
    """Quantity of a plain number: truncated toward zero as a BIGINT, NULL when it
    does not fit in 64 bits. The integer digits are cast directly, so long
    fractions cannot round up."""
    whole = F.substring_index(text, ".", 1)
    return F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("bigint"))


def amount_of(text: Column) -> Column:
    """Amount of a plain number, rounded to cents with halves away from zero, as
    DECIMAL(38,2); NULL when too large to parse. The third decimal alone decides,
    so further ones are cut off, not rounded first."""
    exact = F.regexp_extract(text, r"^([+-]?[0-9]*\.?[0-9]{0,3})", 1).try_cast("decimal(38,3)")
    return F.round(exact, 2).cast("decimal(38,2)")


def quantity_value(field: Column) -> Column:
    """The number truncated toward zero as a BIGINT; NULL if it is not a number
    or does not fit in 64 bits."""
    text = trim_space(field)
    return F.when(has_number_shape(text), quantity_of(plain_number(text)))


def amount_value(field: Column) -> Column:
    """The number rounded to cents as DECIMAL(38,2); NULL if it is not a number."""
    text = trim_space(field)
    return F.when(has_number_shape(text), amount_of(plain_number(text)))


def amount_in_range(value: Column) -> Column:
    return value.isNotNull() & (F.abs(value) < F.lit(AMOUNT_LIMIT))


def bad_quantity(field: Column) -> Column:
    """Quantity is required: missing, unparsable or out of range is bad."""
    return is_missing(field) | quantity_value(field).isNull()


def bad_amount(field: Column) -> Column:
    """An amount may be missing, but if present it must parse and stay in range."""
    return ~is_missing(field) & ~amount_in_range(amount_value(field))


def clean_amount(field: Column) -> Column:
    """Typed amount for a row that is not rejected: NULL when missing."""
    return F.when(~is_missing(field), amount_value(field).try_cast("decimal(18,2)"))
