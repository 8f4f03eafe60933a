"""Canonical form of a product name, for grouping spelling variants.

Unicode normalisation has no built-in Spark function, so this one step is a
vectorised pandas UDF. Callers apply it to *distinct* names only, which keeps
the Python side proportional to the catalogue, not to the ledger.
"""

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def canonical_text(name):
    """NFC form, lower case, outer white space removed and inner runs of white
    space made one space."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


@F.pandas_udf(T.StringType())
def canonical_name(names: pd.Series) -> pd.Series:
    return names.map(canonical_text)
