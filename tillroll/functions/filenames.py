"""The business date carried in a landing file's name.

Names look like ``<prefix>_DD_MM_YYYY.csv``, possibly with a suffix before the
extension (``retail_6_11_2023_h.csv``). Day and month may have one or two
digits; the year is the first four characters of the third token after the
prefix. Anything after that is ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# prefix _ day _ month _ four-digit year ...
DATE_IN_NAME = r"^[^_]*_([0-9]{1,2})_([0-9]{1,2})_([0-9]{4})"

CSV_SUFFIX = ".csv"


def business_date(file_name: Column) -> Column:
    """DATE from the name, or NULL when the tokens are missing or the date is
    not a real calendar date (31 February)."""
    day = F.lpad(F.regexp_extract(file_name, DATE_IN_NAME, 1), 2, "0")
    month = F.lpad(F.regexp_extract(file_name, DATE_IN_NAME, 2), 2, "0")
    year = F.regexp_extract(file_name, DATE_IN_NAME, 3)
    text = F.concat_ws("-", year, month, day)
    return F.when(file_name.rlike(DATE_IN_NAME), F.try_to_date(text, "yyyy-MM-dd"))


def is_csv(file_name: Column) -> Column:
    """Case-sensitive test for the ``.csv`` suffix."""
    return file_name.endswith(CSV_SUFFIX)
