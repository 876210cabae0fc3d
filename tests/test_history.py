"""Property history: full build against SQL, and every incremental path equals it."""

from __future__ import annotations

import datetime as dt

import pytest
from snaplake.plans import history as Q
from snaplake.plans import history_sql as R
from tests.compare import assert_same, duck, rows_of_spark


@pytest.mark.parametrize(
    "name,sql",
    [
        ("scd2_property_history", R.SCD2_PROPERTY_HISTORY_SQL),
        ("scd2_as_of_point", R.SCD2_AS_OF_POINT_SQL),
        ("facts_with_property_version", R.FACTS_WITH_PROPERTY_VERSION_SQL),
        ("scd2_merge_snapshot", R.SCD2_PROPERTY_HISTORY_SQL),
    ],
)
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_history_matches_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    assert_same(getattr(Q, name)(spark, tables), duck(tables), sql)


def test_fold_and_late_landing_equal_full_build(spark, small_dir):
    full = rows_of_spark(Q.scd2_property_history(spark, small_dir))
    assert rows_of_spark(Q.scd2_incremental_fold(spark, small_dir)) == full
    assert rows_of_spark(Q.rebuild_history_after_late_snapshot(spark, small_dir)) == full


def test_landing_batches_isolate_the_late_scope(spark, mid_dir):
    batches = Q.landing_batches(spark, mid_dir)
    assert batches[-1] == [("port_liora", "2024-03-19")]
    assert sum(len(b) for b in batches) == 25


def _rows(spark, data):
    schema = (
        "city_slug string, property_key string, listing_id bigint, listing_name string, property_type string, "
        "room_type string, accommodates int, bedrooms int, bathrooms double, beds int, minimum_nights int, "
        "maximum_nights int, instant_bookable boolean, snapshot_date string, price_tier string"
    )
    out = []
    for lid, date, room, beds, bedrooms in data:
        out.append(("c", f"k{lid}{date}", lid, "n", "House", room, 2, bedrooms, 1.0, beds, 1, 30, True, date, "budget"))
    return spark.createDataFrame(out, schema)
