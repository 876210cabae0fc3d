"""Reference SQL (DuckDB dialect) for the jobs on bookings, amenities, reviews and listings over time."""

from __future__ import annotations

from snaplake.plans.reference_sql import sql_bigint, sql_date, sql_decimal, sql_flag, with_ctes

CALENDAR_BOOKING_PICKUP_SQL = f"""
WITH days AS (
    SELECT city_slug, snapshot_date, lid AS listing_id, day, bool_or(available) AS open
    FROM (SELECT city_slug, snapshot_date, {sql_bigint('listing_id')} AS lid, {sql_date('date')} AS day, {sql_flag('available')} AS available FROM raw_calendar)
    WHERE lid IS NOT NULL AND day IS NOT NULL GROUP BY ALL
),
scopes AS (
    SELECT city_slug, snapshot_date, lag(snapshot_date) OVER (PARTITION BY city_slug ORDER BY snapshot_date) AS previous_snapshot_date
    FROM (SELECT DISTINCT city_slug, snapshot_date FROM days)
)
SELECT n.city_slug, n.snapshot_date, n.listing_id, s.previous_snapshot_date, count(*) AS days_compared,
    count(*) FILTER (p.open AND NOT n.open) AS newly_taken, count(*) FILTER (n.open AND NOT p.open) AS reopened
FROM days n JOIN scopes s USING (city_slug, snapshot_date)
JOIN days p ON p.city_slug = n.city_slug AND p.snapshot_date = s.previous_snapshot_date AND p.listing_id = n.listing_id AND p.day = n.day
WHERE n.open IS NOT NULL AND p.open IS NOT NULL
GROUP BY ALL"""

FACT_REVIEWS_SQL = with_ctes("""
SELECT city_slug, id AS review_id, listing_id, reviewer_id, date AS review_date, first_snapshot, last_snapshot, last_snapshot < latest AS withdrawn
FROM (
    SELECT *, min(snapshot_date) OVER w AS first_snapshot, max(snapshot_date) OVER w AS last_snapshot, max(snapshot_date) OVER (PARTITION BY city_slug) AS latest
    FROM silver_reviews WINDOW w AS (PARTITION BY city_slug, id)
) WHERE snapshot_date = last_snapshot""")

LIKE_FOR_LIKE_PRICE_INDEX_SQL = with_ctes(
    """
SELECT s.city_slug, s.snapshot_date, s.previous_snapshot_date, coalesce(m.matched, 0) AS matched_listings, m.price_change,
    100 * exp(sum(coalesce(ln(m.price_change), 0)) OVER (PARTITION BY s.city_slug ORDER BY s.snapshot_date)) AS price_index
FROM ordered_scopes s LEFT JOIN moves m USING (city_slug, snapshot_date)""",
    extra="""
ordered_scopes AS (SELECT *, lag(snapshot_date) OVER (PARTITION BY city_slug ORDER BY snapshot_date) AS previous_snapshot_date FROM calendar_scopes),
moves AS (
    SELECT n.city_slug, n.snapshot_date, count(*) AS matched, exp(avg(ln(n.price / p.price))) AS price_change
    FROM ordered_scopes s JOIN calendar_medians n USING (city_slug, snapshot_date)
    JOIN calendar_medians p ON p.city_slug = n.city_slug AND p.snapshot_date = s.previous_snapshot_date AND p.listing_id = n.listing_id
    WHERE n.price > 0 AND p.price > 0 GROUP BY ALL
)""",
)

_SEEN = """
seen AS (SELECT DISTINCT city_slug, year(snapshot_date::DATE) || '-Q' || quarter(snapshot_date::DATE) AS quarter, id FROM silver_listings),
sizes AS (SELECT city_slug, quarter, count(*) AS listings FROM seen GROUP BY ALL)"""

LISTING_RETENTION_SQL = with_ctes(
    """
SELECT a.city_slug, a.quarter AS from_quarter, b.quarter AS to_quarter, a.listings AS from_listings, b.listings AS to_listings,
    count(y.id) AS retained, count(y.id) / a.listings AS retention_rate
FROM sizes a JOIN sizes b ON a.city_slug = b.city_slug AND a.quarter < b.quarter
JOIN seen x ON x.city_slug = a.city_slug AND x.quarter = a.quarter
LEFT JOIN seen y ON y.city_slug = b.city_slug AND y.quarter = b.quarter AND y.id = x.id
GROUP BY a.city_slug, a.quarter, b.quarter, a.listings, b.listings""",
    extra=_SEEN,
)

_CHILDREN = f"""
child AS (
    SELECT 'calendar' AS child_table, city_slug, snapshot_date, {sql_bigint('listing_id')} AS listing_id FROM raw_calendar
    UNION ALL SELECT 'reviews', city_slug, snapshot_date, {sql_bigint('listing_id')} FROM raw_reviews
),
dump AS (SELECT DISTINCT city_slug, snapshot_date, {sql_bigint('id')} AS listing_id FROM raw_listings)"""

DQ_LISTING_REFERENCES_SQL = with_ctes(
    """
SELECT child_table, c.city_slug, c.snapshot_date, count(*) AS child_rows, count(*) FILTER (s.id IS NULL) AS orphan_rows,
    count(DISTINCT c.listing_id) FILTER (s.id IS NULL) AS orphan_listings,
    count(DISTINCT c.listing_id) FILTER (s.id IS NULL AND d.listing_id IS NOT NULL) AS dropped_listings
FROM child c
LEFT JOIN silver_listings s ON s.city_slug = c.city_slug AND s.snapshot_date = c.snapshot_date AND s.id = c.listing_id
LEFT JOIN dump d ON d.city_slug = c.city_slug AND d.snapshot_date = c.snapshot_date AND d.listing_id = c.listing_id
WHERE c.listing_id IS NOT NULL GROUP BY ALL""",
    extra=_CHILDREN,
)

COMPARABLE_LISTINGS_SQL = with_ctes(
    """
SELECT l.city_slug, l.snapshot_date, l.listing_id, l.price, count(km) AS comparables, max(km) AS farthest_km, quantile_disc(other_price, 0.5) AS comparable_price
FROM positions l LEFT JOIN nearest n USING (city_slug, snapshot_date, listing_id) GROUP BY ALL""",
    extra=f"""
positions AS (
    SELECT city_slug, snapshot_date, id AS listing_id, price, room_type, accommodates,
        CASE WHEN abs(lat) <= 90 THEN radians(lat) END AS lat, CASE WHEN abs(lon) <= 180 THEN radians(lon) END AS lon
    FROM (SELECT *, {sql_decimal('latitude')} AS lat, {sql_decimal('longitude')} AS lon FROM repriced)
),
nearest AS (
    SELECT a.city_slug, a.snapshot_date, a.listing_id, b.price AS other_price,
        2 * 6371.0088 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) AS km
    FROM positions a JOIN positions b USING (city_slug, snapshot_date, room_type, accommodates)
    WHERE a.listing_id <> b.listing_id AND b.price IS NOT NULL AND a.lat + a.lon + b.lat + b.lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.city_slug, a.snapshot_date, a.listing_id ORDER BY km, b.listing_id) <= 10
)""",
)

LISTINGS_SHARING_GUESTS_SQL = f"""
WITH guests AS (
    SELECT DISTINCT city_slug, lid AS listing_id, guest
    FROM (SELECT city_slug, {sql_bigint('listing_id')} AS lid, {sql_bigint('reviewer_id')} AS guest FROM raw_reviews)
    WHERE lid IS NOT NULL AND guest IS NOT NULL
),
sizes AS (SELECT city_slug, listing_id, count(*) AS guests FROM guests GROUP BY ALL),
pairs AS (
    SELECT a.city_slug, a.listing_id, b.listing_id AS related_listing_id, count(*) AS shared_guests
    FROM guests a JOIN guests b ON a.city_slug = b.city_slug AND a.guest = b.guest AND a.listing_id <> b.listing_id GROUP BY ALL
)
SELECT p.city_slug, p.listing_id, CAST(row_number() OVER w AS INTEGER) AS rank, related_listing_id, shared_guests,
    shared_guests / (a.guests + b.guests - shared_guests) AS similarity
FROM pairs p JOIN sizes a ON a.city_slug = p.city_slug AND a.listing_id = p.listing_id
JOIN sizes b ON b.city_slug = p.city_slug AND b.listing_id = p.related_listing_id
WINDOW w AS (PARTITION BY p.city_slug, p.listing_id ORDER BY shared_guests / (a.guests + b.guests - shared_guests) DESC, shared_guests DESC, related_listing_id)
QUALIFY rank <= 10"""
