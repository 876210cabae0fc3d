"""The star, staging and mart jobs return what their reference SQL states."""

from __future__ import annotations

import pytest

from snaplake.plans import models as Q
from snaplake.plans import reference_sql as R
from tests.compare import assert_same, duck

CASES = [
    ("calendar_median_price", R.CALENDAR_MEDIAN_PRICE_SQL),
    ("repriced_listings", R.REPRICED_LISTINGS_SQL),
    ("dim_date", R.DIM_DATE_SQL),
    ("dim_host", R.DIM_HOST_SQL),
    ("dim_location", R.DIM_LOCATION_SQL),
    ("dim_property", R.DIM_PROPERTY_SQL),
    ("fact_listings", R.FACT_LISTINGS_SQL),
    ("stg_fact_listings", R.STG_FACT_LISTINGS_SQL),
    ("stg_dim_property", R.STG_DIM_PROPERTY_SQL),
    ("stg_dim_host", R.STG_DIM_HOST_SQL),
    ("stg_dim_location", R.STG_DIM_LOCATION_SQL),
    ("stg_dim_date", R.STG_DIM_DATE_SQL),
    ("int_listing_enriched", R.INT_LISTING_ENRICHED_SQL),
    ("mart_neighbourhood_summary", R.MART_NEIGHBOURHOOD_SUMMARY_SQL),
    ("neighbourhood_comparison", R.NEIGHBOURHOOD_COMPARISON_SQL),
    ("mart_host_performance", R.MART_HOST_PERFORMANCE_SQL),
    ("price_tier_distribution", R.PRICE_TIER_DISTRIBUTION_SQL),
    ("city_metadata_lookup", R.CITY_METADATA_LOOKUP_SQL),
    ("calendar_occupancy", R.CALENDAR_OCCUPANCY_SQL),
]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    assert_same(getattr(Q, name)(spark, tables), duck(tables), sql)
