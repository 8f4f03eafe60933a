"""Number rules agree with the Python model on generated inputs."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model
from tillroll.functions import numbers

DIGITS = st.text(alphabet="0123456789", max_size=22)
NUMBERISH = st.builds(
    lambda pad1, sign, whole, point, frac, exp, pad2: f"{pad1}{sign}{whole}{point}{frac}{exp}{pad2}",
    st.sampled_from(["", " ", "\t"]),
    st.sampled_from(["", "+", "-"]),
    DIGITS,
    st.sampled_from(["", "."]),
    DIGITS,
    st.one_of(st.just(""), st.builds(lambda e, s, d: f"{e}{s}{d}", st.sampled_from("eE"), st.sampled_from(["", "+", "-"]), st.text(alphabet="0123456789", min_size=1, max_size=3))),
    st.sampled_from(["", " "]),
)
JUNK = st.text(alphabet=st.sampled_from(list("0123456789.eE+- ,_xNnaA/")), max_size=10)
VALUES = st.lists(st.one_of(NUMBERISH, JUNK, st.sampled_from(sorted(model.MISSING))), min_size=1, max_size=40)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(VALUES)
def test_numbers_agree_with_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        "v",
        numbers.bad_quantity(F.col("v")).alias("bad_q"),
        numbers.quantity_value(F.col("v")).alias("q"),
        numbers.bad_amount(F.col("v")).alias("bad_a"),
        numbers.clean_amount(F.col("v")).alias("a"),
    ).collect()
    for row in rows:
        want_q = model.quantity(row.v)
        ok, want_a = model.amount(row.v)
        assert row.bad_q == (want_q is None), row.v
        if want_q is not None:
            assert row.q == want_q, row.v
        assert row.bad_a == (not ok), row.v
        if ok:
            assert row.a == want_a, row.v


def test_exponents_keep_every_digit(spark):
    values = ["1.9999999999999999999e0", "2.6749999999999999999e0", "2.675e0", "-2.675E+0", "267.5e-2", "1e999999999999999999999"]
    values += ["1e-999999999999999999999", "0e99999", "." + "0" * 60 + "15e61", "1" + "0" * 70 + "e-70", "9223372036854775807e0"]
    values += ["9223372036854775808e0", "-9223372036854775808.9e0", "0.00499999999999999999999e0", "5.e-3", "1e+05", "12345678901234567e-2"]
    draw = random.Random(5)
    for _ in range(300):
        digits = "".join(draw.choices("0123456789", k=draw.randint(1, 40)))
        at = draw.randint(0, len(digits))
        values.append(f"{draw.choice(['', '-'])}{digits[:at]}.{digits[at:]}e{draw.randint(-45, 25)}")
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for row in df.select("v", numbers.quantity_value(F.col("v")).alias("q"), numbers.clean_amount(F.col("v")).alias("a"), numbers.bad_amount(F.col("v")).alias("bad")).collect():
        if abs(int(row.v.lower().split("e")[1])) > 10**6:
            assert row.q == (0 if "-" in row.v else None) and row.bad == ("-" not in row.v), row.v
            continue
        exact = Decimal(row.v)
        with localcontext(prec=200):
            whole, cents = int(exact), exact.quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert row.q == (whole if -(2**63) <= whole < 2**63 else None), row.v
        assert row.bad == (abs(cents) >= 10**16), row.v
        assert row.bad or row.a == cents, row.v
