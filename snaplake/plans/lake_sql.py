"""Reference SQL (DuckDB dialect) stating what the lake jobs return."""

from __future__ import annotations

from snaplake.plans.reference_sql import with_ctes

_SCOPE = "city_slug, snapshot_date"

# Rows landed per raw table and scope.
LAND_BRONZE_DUMPS_SQL = f"""
SELECT 'listings' AS table_name, {_SCOPE}, count(*) AS row_count FROM raw_listings GROUP BY {_SCOPE}
UNION ALL SELECT 'calendar', {_SCOPE}, count(*) FROM raw_calendar GROUP BY {_SCOPE}
UNION ALL SELECT 'reviews', {_SCOPE}, count(*) FROM raw_reviews GROUP BY {_SCOPE}"""

# Silver listings of two scopes with their calendar day counts (NULL without a calendar).
READ_SNAPSHOT_SCOPE_SQL = with_ctes(
    f"""SELECT l.city_slug, l.snapshot_date, l.id,
    CASE WHEN EXISTS (SELECT 1 FROM silver_calendar s WHERE s.city_slug = l.city_slug AND s.snapshot_date = l.snapshot_date)
         THEN (SELECT count(*) FROM silver_calendar c WHERE c.city_slug = l.city_slug
               AND c.snapshot_date = l.snapshot_date AND c.listing_id = l.id) END AS calendar_days
FROM silver_listings l
WHERE (l.city_slug = 'old_kessel' AND l.snapshot_date = '2024-09-11')
   OR (l.city_slug = 'cael_mara' AND l.snapshot_date = '2024-09-08')"""
)

# Row count of every published model.
PUBLISH_MODELS_SQL = with_ctes(
    """SELECT 'stg_fact_listings' AS name, 'view' AS kind, count(*) AS rows FROM stg_fact_listings
UNION ALL SELECT 'stg_dim_property', 'view', count(*) FROM stg_dim_property
UNION ALL SELECT 'stg_dim_host', 'view', count(*) FROM stg_dim_host
UNION ALL SELECT 'stg_dim_location', 'view', count(*) FROM stg_dim_location
UNION ALL SELECT 'stg_dim_date', 'view', count(*) FROM stg_dim_date
UNION ALL SELECT 'int_listing_enriched', 'view', count(*) FROM int_listing_enriched
UNION ALL SELECT 'mart_neighbourhood_summary', 'table', count(*) FROM (SELECT DISTINCT neighbourhood, city, country, snapshot_date FROM int_listing_enriched)
UNION ALL SELECT 'mart_host_performance', 'table', count(*) FROM (SELECT DISTINCT host_id, host_name, is_superhost, host_since, host_response_rate_pct, host_acceptance_rate_pct, city, snapshot_date FROM int_listing_enriched WHERE host_id IS NOT NULL)
UNION ALL SELECT 'dq_metrics_summary', 'table', count(*) FROM (SELECT DISTINCT snapshot_date, city FROM stg_fact_listings)"""
)

_NN = [
    ("stg_fact_listings", "fact_key"), ("stg_fact_listings", "listing_id"), ("stg_fact_listings", "neighbourhood"),
    ("stg_dim_property", "property_key"), ("stg_dim_property", "listing_id"), ("stg_dim_host", "host_key"),
    ("stg_dim_host", "host_id"), ("stg_dim_location", "location_key"), ("stg_dim_location", "neighbourhood"),
]
_UQ = [
    ("stg_fact_listings", "fact_key"), ("stg_dim_property", "property_key"),
    ("stg_dim_host", "host_key"), ("stg_dim_location", "location_key"),
]
_TESTS = (
    [
        f"SELECT 'not_null_{m}_{c}' AS test_name, '{m}' AS model, '{c}' AS column_name, 'not_null' AS kind, "
        f"count(*) - count({c}) AS failures FROM {m}"
        for m, c in _NN
    ]
    + [
        f"SELECT 'unique_{m}_{c}', '{m}', '{c}', 'unique', (SELECT count(*) FROM (SELECT {_SCOPE}, {c} FROM {m} "
        f"WHERE {c} IS NOT NULL GROUP BY {_SCOPE}, {c} HAVING count(*) > 1))"
        for m, c in _UQ
    ]
    + [
        "SELECT 'accepted_values_stg_dim_property_price_tier', 'stg_dim_property', 'price_tier', 'accepted_values', "
        "count(*) FILTER (WHERE price_tier IS NOT NULL AND price_tier NOT IN "
        "('budget', 'mid-range', 'premium', 'luxury', 'unknown')) FROM stg_dim_property"
    ]
)
# The fourteen data tests with their failure counts.
WAREHOUSE_MODELS_BUILD_SQL = with_ctes(
    "SELECT test_name, model, column_name, kind, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (\n"
    + "\nUNION ALL\n".join(_TESTS)
    + "\n)"
)
