"""Column expressions that split one CSV line into its fields.

Landing files arrive as text lines, so the CSV grammar is applied as JVM-side
expressions (a regular expression plus a higher-order ``transform``) instead
of a Python parser: the work stays inside Spark's generated code.

Grammar: commas separate fields; a field may be wrapped in double quotes,
inside which a doubled quote stands for one quote and commas do not split.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its leading comma: either a quoted run (quotes doubled
# inside) or anything up to the next comma. The line is matched with a comma
# in front, so every match is non-empty and an empty first field is kept.
# Possessive quantifiers consume whole runs of characters per step, so a
# field thousands of characters long does not deepen the regex engine's stack.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*)'

BYTE_ORDER_MARK = "﻿"


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return (CRLF files)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - F.lit(1))).otherwise(
        line
    )


def strip_byte_order_mark(line: Column) -> Column:
    """Remove one leading byte-order mark (U+FEFF)."""
    return F.when(line.startswith(BYTE_ORDER_MARK), line.substr(F.lit(2), F.length(line))).otherwise(
        line
    )


def unquote(field: Column) -> Column:
    """Drop the wrapping quotes of a quoted field and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - F.lit(2))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """Array of the unquoted fields of ``line``; an empty line gives one empty field."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, unquote)
