"""Rules that the lake keeps off the happy path: odd texts, many scopes, split files, repeated runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snaplake.functions import parse as P
from snaplake.operators import models
from snaplake.operators.cleaning import clean_listings, run_timestamp
from snaplake.operators.discovery import discover_snapshots
from snaplake.operators.star import dim_date
from snaplake.runtime import run_folder
from snaplake.sources.lake import read_scopes, scope_filter, write_scopes
from snaplake.sources.tables import read_raw


@pytest.mark.parametrize(
    "parser, text, value",
    [
        (P.parse_int, "12\n", None),
        (P.parse_int, " 12 ", 12),
        (P.parse_money, "$1,2\n", None),
        (P.parse_percent, "95%\n", None),
        (P.parse_date, "2024 and more", dt.date(2024, 1, 1)),
        (P.parse_date, "2024-05 and more", dt.date(2024, 5, 1)),
        (P.parse_date, "2024-05T1", dt.date(2024, 5, 1)),
        (P.parse_date, "2024-01-05\n", None),
        (P.parse_date, "2024-02-30", None),
    ],
)
def test_parsers_on_odd_texts(spark, parser, text, value):
    assert spark.createDataFrame([(text,)], "x string").select(parser("x")).first()[0] == value


def test_absurd_scores_do_not_stop_a_mean(spark):
    rows = spark.createDataFrame([(4.5,), (1e30,)], "x double")
    assert rows.agg(F.sum(P.micro_units("x"))).first()[0] == 4_500_000


def test_run_time_does_not_depend_on_the_local_zone(spark):
    at = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone(dt.timedelta(hours=-5)))
    assert spark.range(1).select(run_timestamp(at).cast("string")).first()[0] == "2025-01-01 17:00:00"


def test_thousands_of_scopes_can_be_selected(spark):
    scopes = [(f"city{i % 50}", f"20{i // 365 % 90 + 10}-01-{i % 28 + 1:02d}") for i in range(5000)]
    rows = spark.createDataFrame([("city1", scopes[1][1]), ("city1", "1999-01-01"), ("else", scopes[1][1])], "city_slug string, snapshot_date string")
    assert [r.city_slug for r in rows.where(scope_filter(scopes)).collect()] == ["city1"]
    assert rows.where(scope_filter([])).count() == 0


def test_only_scopes_with_old_files_are_cleared(spark):
    path = run_folder(spark, "test-clear")
    rows = spark.createDataFrame([(1, "a", "2024-01-01"), (2, "b", "2024-01-01")], "x int, city_slug string, snapshot_date string")
    write_scopes(rows, path)
    write_scopes(rows.where("x = 2"), path, [("a", "2024-01-01"), ("b", "2024-01-01"), *((f"c{i}", "2024-01-01") for i in range(500))])
    assert [r.x for r in read_scopes(spark, path, rows.schema).collect()] == [2]


def test_offers_joined_by_commas_and_long_texts_are_found(spark):
    page = "x,https://h/c/s/town/2024-01-02/data,https://h/c/s/town/2024-03-04/2024-05-06/data" + "a" * 1_000_000
    pages = spark.createDataFrame([(1, page)], "page_id long, html string")
    catalog = spark.createDataFrame([("town", "c/s/town")], "city_slug string, url_path string")
    assert [r.snapshot_date for r in discover_snapshots(pages, catalog).collect()] == ["2024-01-02", "2024-03-04"]


def test_a_date_dimension_reads_few_columns(spark, small_dir):
    plan = dim_date(clean_listings(read_raw(spark, small_dir, "listings")))._jdf.queryExecution().optimizedPlan().toString()
    assert "description#" not in plan.split("Relation")[0]


def test_means_count_only_what_they_sum(spark):
    # Scores made up for the test, one of them broken.
    rows = spark.createDataFrame([(4.0,), (5.0,), (2e9,), (None,)], "score double")
    parts = rows.agg(*models._mean_parts("score", "score", True))
    assert parts.select(models._mean("score", 2, True)).first()[0] == 4.5
