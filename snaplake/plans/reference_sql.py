"""Reference SQL (DuckDB dialect) stating what the silver, star and model jobs return.

These statements are an independent second implementation used by the test
suite: each runs over the input tables registered as views under their own
names (raw_listings, raw_calendar, city_catalog, ...) and must return the same
rows as the Spark job of the same name. They share one chain of CTEs, built
here from small expression helpers that mirror the parsers' documented rules.
"""

from __future__ import annotations

# DuckDB's '$' matches only at the very end of a text.
INT_PATTERN = r"^ *([+-]?\d+)(?:[.]\d*)? *$"
DECIMAL_PATTERN = r"^ *[+-]?(?:\d+(?:[.]\d*)?|[.]\d+)(?:[eE][+-]?\d+)? *$"
DATE_PATTERN = r"(?s)^(\d{4})(?:-(\d\d?)(?:-(\d\d?))?)?(?:[ T].*)?$"


def sql_int(c: str, t: str = "INTEGER") -> str:
    return f"TRY_CAST(regexp_extract({c}, '{INT_PATTERN}', 1) AS {t})"


def sql_bigint(c: str) -> str:
    return sql_int(c, "BIGINT")


def sql_decimal(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '{DECIMAL_PATTERN}') THEN TRY_CAST(trim({c}) AS DOUBLE) END)"


def sql_money(c: str) -> str:
    return sql_decimal(f"translate({c}, '$,', '')")


def sql_percent(c: str) -> str:
    return sql_decimal(f"translate({c}, '%', '')")


def sql_flag(c: str) -> str:
    return f"(CASE WHEN {c} = 't' THEN true WHEN {c} = 'f' THEN false END)"


def sql_date(c: str) -> str:
    t = f"trim({c})"
    y = f"regexp_extract({t}, '{DATE_PATTERN}', 1)"
    m = f"regexp_extract({t}, '{DATE_PATTERN}', 2)"
    d = f"regexp_extract({t}, '{DATE_PATTERN}', 3)"
    iso = f"({y} || '-' || lpad(coalesce(nullif({m}, ''), '1'), 2, '0') || '-' || lpad(coalesce(nullif({d}, ''), '1'), 2, '0'))"
    return f"(CASE WHEN {y} <> '' THEN TRY_CAST({iso} AS DATE) END)"


def sql_title(c: str) -> str:
    return (
        f"list_aggregate(list_transform(string_split(lower(trim({c})), ' '), "
        f"lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), 'string_agg', ' ')"
    )


def sql_blank(c: str) -> str:
    return f"(CASE WHEN trim({c}) <> '' THEN {c} END)"


def sql_guard_date(c: str) -> str:
    return f"(CASE WHEN {c} BETWEEN DATE '1900-01-01' AND DATE '2099-12-31' THEN strftime({c}, '%Y-%m-%d') END)"


def sql_price_tier(c: str) -> str:
    return (
        f"(CASE WHEN {c} IS NULL THEN 'unknown' WHEN {c} < 100 THEN 'budget' WHEN {c} < 200 THEN 'mid-range' "
        f"WHEN {c} < 400 THEN 'premium' ELSE 'luxury' END)"
    )


def sql_micros(c: str) -> str:
    return f"CAST(round({c} * 1000000) AS BIGINT)"


def sql_half_up(num: str, den: str, digits: int, unit: int = 1) -> str:
    """num / unit / den rounded half up to `digits` places with exact integer steps."""
    scale = 10 ** digits
    d = f"(CAST({den} AS BIGINT) * {unit})"
    x = f"(2 * CAST({num} AS BIGINT) * {scale} + {d})"
    y = f"(2 * {d})"
    q = f"(({x} - ((({x}) % {y}) + {y}) % {y}) // {y})"
    return f"(CASE WHEN CAST({den} AS BIGINT) > 0 THEN CAST({q} AS DOUBLE) / {scale} END)"


LISTING_TEXT_ORDER = [
    "id", "name", "description", "host_id", "host_name", "host_since", "host_location",
    "host_response_time", "host_response_rate", "host_acceptance_rate", "host_is_superhost",
    "host_total_listings_count", "host_has_profile_pic", "host_identity_verified",
    "neighbourhood_cleansed", "latitude", "longitude", "property_type", "room_type", "accommodates",
    "bathrooms", "bedrooms", "beds", "amenities", "price", "minimum_nights", "maximum_nights",
    "has_availability", "availability_30", "availability_90", "availability_365", "number_of_reviews",
    "first_review", "last_review", "review_scores_rating", "review_scores_cleanliness",
    "review_scores_location", "instant_bookable", "calculated_host_listings_count", "license",
    "last_scraped",
]


def _asc(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


# Silver listings without the audit column.
SILVER_LISTINGS_CTE = f"""
listing_candidates AS (
    SELECT *, {sql_bigint('id')} AS _id, {sql_money('price')} AS _price, {sql_date('last_scraped')} AS _scraped
    FROM raw_listings
),
listing_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY city_slug, snapshot_date, _id
        ORDER BY _scraped DESC NULLS LAST, {_asc(['price', 'host_id', 'neighbourhood_cleansed', 'room_type'])}) AS _rn
    FROM listing_candidates
    WHERE _id IS NOT NULL AND (_price IS NULL OR _price BETWEEN 0 AND 10000)
),
silver_listings AS (
    SELECT city_slug, snapshot_date, _id AS id, name, description, {sql_bigint('host_id')} AS host_id,
        {sql_blank('host_name')} AS host_name, {sql_date('host_since')} AS host_since, host_location,
        host_response_time, host_response_rate, host_acceptance_rate, host_is_superhost,
        host_total_listings_count, host_has_profile_pic, host_identity_verified,
        {sql_title('neighbourhood_cleansed')} AS neighbourhood_cleansed, latitude, longitude,
        trim(property_type) AS property_type, trim(room_type) AS room_type,
        {sql_int('accommodates')} AS accommodates, {sql_decimal('bathrooms')} AS bathrooms,
        {sql_int('bedrooms')} AS bedrooms, {sql_int('beds')} AS beds, amenities, _price AS price,
        {sql_int('minimum_nights')} AS minimum_nights, {sql_int('maximum_nights')} AS maximum_nights,
        {sql_flag('has_availability')} AS has_availability, availability_30, availability_90,
        availability_365, {sql_int('number_of_reviews')} AS number_of_reviews,
        {sql_date('first_review')} AS first_review, {sql_date('last_review')} AS last_review,
        {sql_decimal('review_scores_rating')} AS review_scores_rating,
        {sql_decimal('review_scores_cleanliness')} AS review_scores_cleanliness,
        {sql_decimal('review_scores_location')} AS review_scores_location,
        {sql_flag('instant_bookable')} AS instant_bookable, calculated_host_listings_count, license,
        _scraped AS last_scraped
    FROM listing_ranked WHERE _rn = 1
)"""

SILVER_CALENDAR_CTE = f"""
calendar_candidates AS (
    SELECT *, {sql_bigint('listing_id')} AS _lid, {sql_date('date')} AS _date FROM raw_calendar
),
calendar_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY city_slug, snapshot_date, _lid, _date
        ORDER BY {_asc(['available', 'price', 'adjusted_price', 'minimum_nights', 'maximum_nights'])}) AS _rn
    FROM calendar_candidates WHERE _lid IS NOT NULL AND _date IS NOT NULL
),
silver_calendar AS (
    SELECT city_slug, snapshot_date, _lid AS listing_id, _date AS date, {sql_flag('available')} AS available,
        {sql_money('price')} AS price, {sql_money('adjusted_price')} AS adjusted_price,
        {sql_int('minimum_nights')} AS minimum_nights, {sql_int('maximum_nights')} AS maximum_nights
    FROM calendar_ranked WHERE _rn = 1
)"""

SILVER_REVIEWS_CTE = f"""
review_candidates AS (
    SELECT *, {sql_bigint('id')} AS _id, {sql_bigint('listing_id')} AS _lid FROM raw_reviews
),
review_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY city_slug, snapshot_date, _id
        ORDER BY {_asc(['listing_id', 'date', 'reviewer_id'])}) AS _rn
    FROM review_candidates WHERE _id IS NOT NULL AND _lid IS NOT NULL
),
silver_reviews AS (
    SELECT city_slug, snapshot_date, _lid AS listing_id, _id AS id, {sql_date('date')} AS date,
        {sql_bigint('reviewer_id')} AS reviewer_id, trim(reviewer_name) AS reviewer_name,
        {sql_blank('comments')} AS comments
    FROM review_ranked WHERE _rn = 1
)"""


def _star_ctes(with_calendar: bool) -> str:
    if with_calendar:
        reprice = """
calendar_medians AS (
    SELECT city_slug, snapshot_date, listing_id, CAST(quantile_disc(price, 0.5) AS DOUBLE) AS price
    FROM silver_calendar WHERE available AND price IS NOT NULL
    GROUP BY city_slug, snapshot_date, listing_id
),
calendar_scopes AS (SELECT DISTINCT city_slug, snapshot_date FROM silver_calendar),
repriced AS (
    SELECT l.* EXCLUDE (price), l.price AS listing_price,
        CASE WHEN s.city_slug IS NOT NULL THEN m.price ELSE l.price END AS price
    FROM silver_listings l
    LEFT JOIN calendar_medians m
        ON m.city_slug = l.city_slug AND m.snapshot_date = l.snapshot_date AND m.listing_id = l.id
    LEFT JOIN calendar_scopes s ON s.city_slug = l.city_slug AND s.snapshot_date = l.snapshot_date
),"""
    else:
        reprice = """
repriced AS (SELECT *, price AS listing_price FROM silver_listings),"""
    return reprice + f"""
cities AS (
    SELECT l.city_slug, coalesce(c.city_name, l.city_slug) AS city, coalesce(c.country, 'unknown') AS country
    FROM (SELECT DISTINCT city_slug FROM raw_listings) l LEFT JOIN city_catalog c ON c.city_slug = l.city_slug
),
dim_date AS (
    SELECT city_slug, snapshot_date, strftime(d, '%Y-%m-%d') AS date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
        CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter,
        CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, CAST(day(d) AS INTEGER) AS day_of_month,
        CAST(week(d) AS INTEGER) AS week_of_year, dayofweek(d) IN (0, 6) AS is_weekend,
        strftime(d, '%B') AS month_name, 'Q' || quarter(d) AS quarter_name
    FROM (SELECT DISTINCT city_slug, snapshot_date, last_scraped AS d FROM silver_listings WHERE last_scraped IS NOT NULL)
),
host_rows AS (
    SELECT *, row_number() OVER (PARTITION BY city_slug, snapshot_date, host_id ORDER BY id) AS _rn
    FROM silver_listings WHERE host_id IS NOT NULL
),
dim_host AS (
    SELECT city_slug, snapshot_date, host_id, host_name, {sql_guard_date('host_since')} AS host_since,
        host_location, host_response_time, host_response_rate, host_acceptance_rate, host_is_superhost,
        host_total_listings_count, host_has_profile_pic, host_identity_verified,
        md5(CAST(host_id AS VARCHAR)) AS host_key, {sql_flag('host_is_superhost')} AS is_superhost,
        {sql_percent('host_response_rate')} AS host_response_rate_pct,
        {sql_percent('host_acceptance_rate')} AS host_acceptance_rate_pct
    FROM host_rows WHERE _rn = 1
),
location_rows AS (
    SELECT *, row_number() OVER (PARTITION BY city_slug, snapshot_date, neighbourhood_cleansed ORDER BY id) AS _rn
    FROM silver_listings WHERE neighbourhood_cleansed IS NOT NULL
),
dim_location AS (
    SELECT r.city_slug, r.snapshot_date, r.neighbourhood_cleansed AS neighbourhood,
        {sql_decimal('r.latitude')} AS latitude, {sql_decimal('r.longitude')} AS longitude,
        c.city, c.country, md5(concat_ws('|', c.country, c.city, r.neighbourhood_cleansed)) AS location_key
    FROM location_rows r JOIN cities c ON c.city_slug = r.city_slug WHERE r._rn = 1
),
dim_property AS (
    SELECT city_slug, id AS listing_id, name AS listing_name, property_type, room_type, accommodates, bedrooms,
        bathrooms, beds, amenities, price, minimum_nights, maximum_nights, instant_bookable, snapshot_date,
        md5(concat_ws('|', CAST(id AS VARCHAR), snapshot_date)) AS property_key, {sql_price_tier('price')} AS price_tier
    FROM repriced
),
fact_listings AS (
    SELECT r.city_slug, md5(concat_ws('|', CAST(r.id AS VARCHAR), r.snapshot_date)) AS fact_key, r.id AS listing_id,
        CASE WHEN r.host_id IS NOT NULL THEN md5(CAST(r.host_id AS VARCHAR)) END AS host_key,
        CASE WHEN r.neighbourhood_cleansed IS NOT NULL
            THEN md5(concat_ws('|', c.country, c.city, r.neighbourhood_cleansed)) END AS location_key,
        r.neighbourhood_cleansed AS neighbourhood,
        md5(concat_ws('|', CAST(r.id AS VARCHAR), r.snapshot_date)) AS property_key,
        CAST(strftime(r.last_scraped, '%Y%m%d') AS INTEGER) AS date_key, r.snapshot_date, c.city, r.price,
        r.review_scores_rating, r.review_scores_cleanliness, r.review_scores_location, r.number_of_reviews,
        {sql_int('r.availability_365')} AS availability_365, {sql_int('r.availability_90')} AS availability_90,
        {sql_int('r.availability_30')} AS availability_30,
        {sql_int('r.calculated_host_listings_count')} AS calculated_host_listings_count
    FROM repriced r JOIN cities c ON c.city_slug = r.city_slug
),
stg_fact_listings AS (SELECT * EXCLUDE (price) FROM fact_listings WHERE listing_id IS NOT NULL),
stg_dim_property AS (
    SELECT city_slug, property_key, listing_id, listing_name, property_type, room_type, accommodates, bedrooms,
        bathrooms, beds, minimum_nights, maximum_nights, instant_bookable, snapshot_date, price_tier
    FROM dim_property WHERE listing_id IS NOT NULL
),
stg_dim_host AS (
    SELECT city_slug, snapshot_date, host_key, host_id, host_name, host_since, host_location, host_response_time,
        is_superhost, host_response_rate_pct, host_acceptance_rate_pct, host_total_listings_count
    FROM dim_host WHERE host_id IS NOT NULL
),
stg_dim_location AS (
    SELECT city_slug, snapshot_date, location_key, neighbourhood, latitude, longitude, city, country
    FROM dim_location WHERE neighbourhood IS NOT NULL
),
stg_dim_date AS (SELECT * EXCLUDE (day_of_month, week_of_year) FROM dim_date),
int_listing_enriched AS (
    SELECT f.city_slug, f.fact_key, f.listing_id, f.snapshot_date, f.city, f.neighbourhood, f.review_scores_rating,
        f.review_scores_cleanliness, f.review_scores_location, f.number_of_reviews, f.availability_365,
        f.availability_30, f.calculated_host_listings_count, p.property_type, p.room_type, p.accommodates,
        p.bedrooms, p.bathrooms, p.beds, p.price_tier, p.minimum_nights, p.instant_bookable, h.host_id,
        h.host_name, h.is_superhost, h.host_response_rate_pct, h.host_acceptance_rate_pct, h.host_since,
        l.country, l.latitude, l.longitude
    FROM stg_fact_listings f
    LEFT JOIN stg_dim_property p
        ON p.city_slug = f.city_slug AND p.snapshot_date = f.snapshot_date AND p.property_key = f.property_key
    LEFT JOIN stg_dim_host h
        ON h.city_slug = f.city_slug AND h.snapshot_date = f.snapshot_date AND h.host_key = f.host_key
    LEFT JOIN stg_dim_location l
        ON l.city_slug = f.city_slug AND l.snapshot_date = f.snapshot_date AND l.location_key = f.location_key
)"""


def with_ctes(select: str, with_calendar: bool = True, extra: str = "") -> str:
    """A full statement: the shared CTE chain (plus `extra` CTEs) followed by `select`."""
    parts = [SILVER_LISTINGS_CTE, SILVER_CALENDAR_CTE, SILVER_REVIEWS_CTE]
    chain = ",".join(parts) + "," + _star_ctes(with_calendar).rstrip(",")
    if extra:
        chain += "," + extra.strip().rstrip(",")
    return "WITH " + chain + "\n" + select


NEIGHBOURHOOD_SUMMARY_SELECT = f"""
SELECT neighbourhood, city, country, snapshot_date, count(DISTINCT listing_id) AS total_listings,
    {sql_half_up('sum(' + sql_micros('review_scores_rating') + ')', 'count(review_scores_rating)', 2, 1000000)} AS avg_rating,
    {sql_half_up('sum(' + sql_micros('review_scores_cleanliness') + ')', 'count(review_scores_cleanliness)', 2, 1000000)} AS avg_cleanliness_score,
    {sql_half_up('sum(availability_365)', 'count(availability_365)', 0)} AS avg_availability_days,
    CAST(sum(number_of_reviews) AS BIGINT) AS total_reviews,
    count(CASE WHEN is_superhost THEN 1 END) AS superhost_listings,
    {sql_half_up('100 * count(CASE WHEN is_superhost THEN 1 END)', 'count(DISTINCT listing_id)', 1)} AS superhost_pct,
    count(CASE WHEN room_type = 'Entire home/apt' THEN 1 END) AS entire_home_listings,
    count(CASE WHEN room_type = 'Private room' THEN 1 END) AS private_room_listings,
    count(CASE WHEN room_type = 'Shared room' THEN 1 END) AS shared_room_listings
FROM int_listing_enriched
GROUP BY neighbourhood, city, country, snapshot_date"""

HOST_PERFORMANCE_SELECT = f"""
SELECT host_id, host_name, is_superhost, host_since, host_response_rate_pct, host_acceptance_rate_pct, city,
    snapshot_date, count(DISTINCT listing_id) AS total_listings,
    {sql_half_up('sum(' + sql_micros('review_scores_rating') + ')', 'count(review_scores_rating)', 2, 1000000)} AS avg_rating,
    CAST(sum(number_of_reviews) AS BIGINT) AS total_reviews,
    {sql_half_up('sum(availability_365)', 'count(availability_365)', 0)} AS avg_availability_days,
    max(accommodates) AS max_accommodates
FROM int_listing_enriched WHERE host_id IS NOT NULL
GROUP BY host_id, host_name, is_superhost, host_since, host_response_rate_pct, host_acceptance_rate_pct, city, snapshot_date"""

# Lower median nightly price per listing and scope.
CALENDAR_MEDIAN_PRICE_SQL = with_ctes("SELECT * FROM calendar_medians")
# Listing price beside the calendar-derived price.
REPRICED_LISTINGS_SQL = with_ctes("SELECT city_slug, snapshot_date, id, listing_price, price FROM repriced")
DIM_DATE_SQL = with_ctes("SELECT * FROM dim_date")
DIM_HOST_SQL = with_ctes("SELECT * FROM dim_host")
DIM_LOCATION_SQL = with_ctes("SELECT * FROM dim_location")
DIM_PROPERTY_SQL = with_ctes("SELECT * FROM dim_property")
FACT_LISTINGS_SQL = with_ctes("SELECT * FROM fact_listings")
STG_FACT_LISTINGS_SQL = with_ctes("SELECT * FROM stg_fact_listings")
STG_DIM_PROPERTY_SQL = with_ctes("SELECT * FROM stg_dim_property")
STG_DIM_HOST_SQL = with_ctes("SELECT * FROM stg_dim_host")
STG_DIM_LOCATION_SQL = with_ctes("SELECT * FROM stg_dim_location")
STG_DIM_DATE_SQL = with_ctes("SELECT * FROM stg_dim_date")
INT_LISTING_ENRICHED_SQL = with_ctes("SELECT * FROM int_listing_enriched")
MART_NEIGHBOURHOOD_SUMMARY_SQL = with_ctes(NEIGHBOURHOOD_SUMMARY_SELECT)
NEIGHBOURHOOD_COMPARISON_SQL = with_ctes(NEIGHBOURHOOD_SUMMARY_SELECT, with_calendar=False)
MART_HOST_PERFORMANCE_SQL = with_ctes(HOST_PERFORMANCE_SELECT)
# Listings per price tier and scope, with the tier's share of the scope.
PRICE_TIER_DISTRIBUTION_SQL = with_ctes("""
SELECT city_slug, snapshot_date, price_tier, count(*) AS listings,
    count(*) / sum(count(*)) OVER (PARTITION BY city_slug, snapshot_date) AS share
FROM stg_dim_property GROUP BY city_slug, snapshot_date, price_tier""")
# City display name and country per slug found in the listings dumps.
CITY_METADATA_LOOKUP_SQL = with_ctes("SELECT * FROM cities")
# Taken share of each listing's calendar days with known availability, per scope.
CALENDAR_OCCUPANCY_SQL = with_ctes("""
SELECT city_slug, snapshot_date, listing_id, count(*) AS calendar_days,
    count(CASE WHEN available THEN 1 END) AS available_days,
    count(CASE WHEN NOT available THEN 1 END) AS unavailable_days,
    CASE WHEN count(available) > 0 THEN count(CASE WHEN NOT available THEN 1 END) / count(available) END AS occupancy_rate
FROM silver_calendar GROUP BY city_slug, snapshot_date, listing_id""")
