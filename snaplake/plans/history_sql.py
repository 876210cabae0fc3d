"""Reference SQL (DuckDB dialect) stating what the property history jobs return."""

from __future__ import annotations

from snaplake.plans.reference_sql import with_ctes

_TRACKED = ["price_tier", "property_type", "room_type", "accommodates", "bedrooms"]
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _TRACKED)

# Type 2 versions: one row per listing and change of a tracked column, half-open validity.
HISTORY_CTES = f"""
history_rows AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY listing_id, snapshot_date ORDER BY city_slug NULLS LAST) AS _hr
        FROM stg_dim_property WHERE listing_id IS NOT NULL
    ) WHERE _hr = 1
),
history_flags AS (
    SELECT *, (lag(1) OVER w IS NULL) OR {_CHANGED} AS _changed
    FROM history_rows WINDOW w AS (PARTITION BY listing_id ORDER BY snapshot_date)
),
property_history AS (
    SELECT md5(CAST(listing_id AS VARCHAR) || '|' || strftime(valid_from, '%Y-%m-%d')) AS scd_id,
        property_key, listing_id, listing_name, property_type, room_type, accommodates, bedrooms, bathrooms,
        beds, minimum_nights, maximum_nights, instant_bookable, snapshot_date, price_tier, valid_from,
        lead(valid_from) OVER (PARTITION BY listing_id ORDER BY valid_from) AS valid_to
    FROM (SELECT *, CAST(snapshot_date AS DATE) AS valid_from FROM history_flags WHERE _changed)
)"""

SCD2_PROPERTY_HISTORY_SQL = with_ctes("SELECT * FROM property_history", extra=HISTORY_CTES)
# Versions valid on 2024-10-01.
SCD2_AS_OF_POINT_SQL = with_ctes(
    """SELECT scd_id, listing_id, property_type, room_type, accommodates, bedrooms, price_tier, valid_from, valid_to
FROM property_history
WHERE valid_from <= DATE '2024-10-01' AND (valid_to IS NULL OR DATE '2024-10-01' < valid_to)""",
    extra=HISTORY_CTES,
)
# Each staged fact row with the version valid on its snapshot date.
FACTS_WITH_PROPERTY_VERSION_SQL = with_ctes(
    """SELECT f.city_slug, f.snapshot_date, f.listing_id, f.fact_key, h.scd_id, h.valid_from, h.room_type, h.price_tier
FROM stg_fact_listings f LEFT JOIN property_history h
  ON h.listing_id = f.listing_id AND h.valid_from <= CAST(f.snapshot_date AS DATE)
 AND (h.valid_to IS NULL OR CAST(f.snapshot_date AS DATE) < h.valid_to)""",
    extra=HISTORY_CTES,
)
