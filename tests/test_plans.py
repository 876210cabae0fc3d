"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import DataFrameWriter

from snaplake.operators.cleaning import clean_calendar, clean_listings
from snaplake.operators.star import dim_host
from snaplake.plans import checks, history, lake_jobs, ledger, models
from snaplake.sources.lake import read_scopes, write_scopes
from snaplake.sources.tables import read_raw


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE = [
    models.neighbourhood_comparison,
    models.mart_host_performance,
    models.int_listing_enriched,
    models.calendar_median_price,
    history.scd2_property_history,
    history.facts_with_property_version,
    checks.dq_null_rates,
    checks.listing_changes_between_snapshots,
    checks.host_multi_city_portfolio,
    ledger.ledger_state,
    ledger.discover_snapshots,
]


@pytest.mark.parametrize("fn", CORE, ids=lambda f: f.__name__)
def test_no_python_rows_and_no_cartesian_products(spark, small_dir, fn):
    plan = plan_of(fn(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_dedup_limits_rows_before_the_shuffle(spark, small_dir):
    # Listing ids are nearly unique: no map-side sort for a pre-limit.
    assert "WindowGroupLimit" not in plan_of(clean_listings(read_raw(spark, small_dir, "listings")))
    # One task reads a whole dump file, so calendar days are sorted only after the shuffle.
    assert "WindowGroupLimit" not in plan_of(clean_calendar(read_raw(spark, small_dir, "calendar")))
    # A busy host is reduced per map task before its rows are shuffled.
    assert "Partial" in plan_of(dim_host(clean_listings(read_raw(spark, small_dir, "listings"))))


def test_scope_filters_reach_the_raw_scan(spark, small_dir):
    plan = plan_of(lake_jobs.read_snapshot_scope(spark, small_dir))
    assert "PushedFilters: [In(city_slug" in plan


def test_lake_reads_prune_partitions(spark, small_dir):
    path = tempfile.mkdtemp(prefix="plan-", dir="/tmp") + "/t"
    df = clean_listings(read_raw(spark, small_dir, "listings"))
    write_scopes(df, path)
    pruned = read_scopes(spark, path, df.schema, [("old_kessel", "2024-09-11")])
    plan = plan_of(pruned)
    assert "PartitionFilters: [" in plan and "old_kessel" in plan
    assert pruned.select("city_slug", "snapshot_date").distinct().count() <= 1


def test_writes_do_not_sort_whole_tasks_by_scope(spark, small_dir, tmp_path, monkeypatch):
    raw = read_raw(spark, small_dir, "calendar").repartition("city_slug", "snapshot_date")
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(setting)
    save = DataFrameWriter.save
    monkeypatch.setattr(DataFrameWriter, "save", lambda self, path: (seen.append(int(spark.conf.get(setting))), save(self, path))[1])
    write_scopes(raw, f"{tmp_path}/t", rebalance=False)
    assert seen[0] > 0 and spark.conf.get(setting) == before
    assert read_scopes(spark, f"{tmp_path}/t", raw.schema).count() == raw.count()


def test_calendar_days_of_a_month_are_cleaned_together(spark, small_dir):
    plan = plan_of(clean_calendar(read_raw(spark, small_dir, "calendar")))
    assert plan.count("Exchange hashpartitioning(_listing_id") == 1 and "_month" in plan.split("Exchange hashpartitioning(")[1].split(")")[0]


def test_prices_leave_other_calendar_columns_unread(spark, small_dir):
    assert "adjusted_price" not in plan_of(models.repriced_listings(spark, small_dir))


def test_calendar_medians_are_aggregated_before_the_join(spark, small_dir):
    plan = plan_of(models.repriced_listings(spark, small_dir))
    assert "partial_percentile_disc" in plan


def test_repricing_sorts_the_calendar_once(spark, small_dir):
    repriced = models.repriced_listings(spark, small_dir)
    repriced.collect()
    ran = plan_of(repriced).split("== Initial Plan ==")[0]
    # One window keeps a row per listing, one a row per calendar day.
    assert ran.count("- Window [") + ran.count(") Window [") == 2 and "ReusedExchange" in ran
