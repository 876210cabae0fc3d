"""Edge cases of the text parsers and key builders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snaplake.functions import parse as P


def _apply(spark, fn, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_int(spark):
    got = _apply(spark, P.parse_int, ["2.0", "-1.9", "007", "1e3", "3000000000", ".5", " 12 ", "2.", "\t3", None])
    assert got == [2, -1, 7, None, None, None, 12, 2, None, None]
    assert _apply(spark, P.parse_bigint, ["3000000000", "99999999999999999999"]) == [3000000000, None]


def test_money_percent_decimal(spark):
    assert _apply(spark, P.parse_money, ["$1,250.00", "€90", "N/A", "$", "1e3", None]) == [1250.0, None, None, None, 1000.0, None]
    assert _apply(spark, P.parse_percent, ["95%", "N/A", "100%"]) == [95.0, None, 100.0]
    assert _apply(spark, P.parse_decimal, ["4.85", "4,85", ".5", "NaN", "Infinity", " 3 "]) == [4.85, None, 0.5, None, None, 3.0]


def test_flag(spark):
    assert _apply(spark, P.parse_flag, ["t", "f", "T", "true", " t", ""]) == [True, False, None, None, None, None]


def test_date(spark):
    values = ["2024-1-5", "2024", "2024-02-30", "2024/01/05", "15/03/2024", "1899-12-31", "2024-01-05T10:00",
              "2024-1", " 2024-01-05 ", "20240-01-01", "2024-01-05\t", "not a date"]
    expected = [dt.date(2024, 1, 5), dt.date(2024, 1, 1), None, None, None, dt.date(1899, 12, 31),
                dt.date(2024, 1, 5), dt.date(2024, 1, 1), dt.date(2024, 1, 5), None, None, None]
    assert _apply(spark, P.parse_date, values) == expected


def test_texts_close_to_the_plain_form(spark):
    dates = ["2024-01-5\t", "2024-01-5 ", "2024-02-30", "+202-01-01", "2024-01- 5", "2024-1-05x", "\t024-01-05", "2024-01-05"]
    assert _apply(spark, P.parse_date, dates) == [None, dt.date(2024, 1, 5), None, None, None, None, None, dt.date(2024, 1, 5)]
    assert _apply(spark, P.parse_int, ["12\t", "+12", "-0", "-12", "012", "2147483648", "12L"]) == [None, 12, 0, -12, 12, None, None]
    assert _apply(spark, P.parse_money, ["$,1$2,", "1 2", "$12f"]) == [12.0, None, None]


def test_text(spark):
    assert _apply(spark, P.title_case, ["hell's kitchen", "Bedford-Stuyvesant", "SoHo", "  padded  x "]) == [
        "Hell's Kitchen", "Bedford-stuyvesant", "Soho", "Padded  X"]
    assert _apply(spark, P.blank_to_null, ["  ", " Sam ", ""]) == [None, " Sam ", None]
    assert _apply(spark, P.trim_spaces, [" a\t ", "\tb"]) == ["a\t", "\tb"]


def test_guard_date_and_keys(spark):
    dates = [dt.date(1899, 12, 31), dt.date(1900, 1, 1), dt.date(2099, 12, 31), dt.date(2100, 1, 1)]
    assert _apply(spark, P.guard_date, dates, "date") == [None, "1900-01-01", "2099-12-31", None]
    df = spark.createDataFrame([(42, "2024-01-15", dt.date(2023, 1, 1))], "a bigint, b string, d date")
    r = df.select(
        P.surrogate_key("a").alias("k1"), P.surrogate_key(F.lit(1), "b").alias("k2"), P.date_key("d").alias("dk"),
        F.weekofyear("d").alias("w"), F.dayofweek("d").alias("dw"),
    ).first()
    assert r["k1"] == "a1d0c6e83f027327d8461063f4ac58a6"
    assert r["k2"] == "7b0837e2257ed7aedb42afcd89ea665e"
    assert (r["dk"], r["w"], r["dw"]) == (20230101, 52, 1)


def test_price_tier(spark):
    assert _apply(spark, P.price_tier, [99.99, 100.0, 200.0, 400.0, None], "double") == [
        "budget", "mid-range", "premium", "luxury", "unknown"]


@pytest.mark.parametrize(
    "num,den,digits,expected",
    [(1, 3, 1, 0.3), (2, 3, 1, 0.7), (1, 8, 2, 0.13), (-1, 8, 2, -0.12), (5, 0, 1, None), (4015, 1000, 2, 4.02)],
)
def test_half_up(spark, num, den, digits, expected):
    df = spark.createDataFrame([(num, den)], "n bigint, d bigint")
    assert df.select(P.half_up_ratio("n", "d", digits)).first()[0] == expected
