"""Exact round trip: fields written as CSV lines come back unchanged."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.csvtext import split_fields

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"é😀\t;')), max_size=12)
LINES = st.lists(st.lists(FIELD, min_size=1, max_size=7), min_size=1, max_size=20)


def encode(fields, quote_all):
    def one(value):
        if quote_all or any(c in value for c in ',"') or value == "":
            return '"' + value.replace('"', '""') + '"'
        return value

    return ",".join(one(v) for v in fields)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LINES, st.booleans())
def test_fields_round_trip(spark, rows, quote_all):
    lines = [(encode(fields, quote_all),) for fields in rows]
    got = [r.f for r in spark.createDataFrame(lines, "line string").select(split_fields(F.col("line")).alias("f")).collect()]
    assert got == rows
