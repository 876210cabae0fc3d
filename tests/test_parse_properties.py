"""Generated texts: the Spark parsers agree with plain Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snaplake.functions import parse as P

ALPHABET = "0123456789 +-.eE$,%tfTx\t/"
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=60)
DATE_TEXTS = st.lists(
    st.one_of(
        st.text(alphabet="0123456789- T:x", max_size=14),
        st.builds(lambda y, m, d, t: f"{y}-{m}-{d}{t}", st.integers(0, 9999), st.integers(0, 14), st.integers(0, 33),
                  st.sampled_from(["", " ", "T10:00", " x", "\t"])),
    ),
    min_size=1,
    max_size=60,
)


def py_int(s, bits):
    m = re.fullmatch(r" *([+-]?[0-9]+)(?:\.[0-9]*)? *", s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def py_decimal(s):
    if not re.fullmatch(r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *", s):
        return None
    v = float(s.strip(" "))
    return None if v in (float("inf"), float("-inf")) else v


def py_date(s):
    m = re.fullmatch(r" *([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[ T].*)?", s, flags=re.S)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1))
    except ValueError:
        return None


def _run(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=TEXTS)
def test_int_and_decimal(spark, values):
    assert _run(spark, values, P.parse_int) == [py_int(v, 32) for v in values]
    assert _run(spark, values, P.parse_bigint) == [py_int(v, 64) for v in values]
    got = _run(spark, values, P.parse_decimal)
    want = [py_decimal(v) for v in values]
    assert [g if g not in (float("inf"), float("-inf")) else None for g in got] == want
    assert _run(spark, values, P.parse_flag) == [True if v == "t" else False if v == "f" else None for v in values]


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=DATE_TEXTS)
def test_date(spark, values):
    got = _run(spark, values, P.parse_date)
    want = [py_date(v) for v in values]
    # Year 0 has no Python date; Spark keeps it. Compare all other texts.
    pairs = [(g, w) for g, w, v in zip(got, want, values) if not v.strip(" ").startswith("0000")]
    assert [g for g, _ in pairs] == [w for _, w in pairs]
