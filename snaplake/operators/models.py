"""Warehouse models over the gold star: staging views, enrichment and marts.

Staging views are plain projections with a required-key filter. The enriched
model joins the staged fact to its dimensions within the same scope. Marts
aggregate once per group with map-side partial aggregation; rounded means are
computed from exact integer sums so halves always round up, whatever the
summation order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions import parse as P
from snaplake.operators.dedup import SCOPE

STG_FACT_COLUMNS = [
    "city_slug", "fact_key", "listing_id", "host_key", "location_key", "neighbourhood",
    "property_key", "date_key", "snapshot_date", "city", "review_scores_rating",
    "review_scores_cleanliness", "review_scores_location", "number_of_reviews",
    "availability_365", "availability_90", "availability_30", "calculated_host_listings_count",
]
STG_PROPERTY_COLUMNS = [
    "city_slug", "property_key", "listing_id", "listing_name", "property_type", "room_type",
    "accommodates", "bedrooms", "bathrooms", "beds", "minimum_nights", "maximum_nights",
    "instant_bookable", "snapshot_date", "price_tier",
]
STG_HOST_COLUMNS = [
    "city_slug", "snapshot_date", "host_key", "host_id", "host_name", "host_since", "host_location",
    "host_response_time", "is_superhost", "host_response_rate_pct", "host_acceptance_rate_pct",
    "host_total_listings_count",
]
STG_LOCATION_COLUMNS = [
    "city_slug", "snapshot_date", "location_key", "neighbourhood", "latitude", "longitude", "city", "country",
]
STG_DATE_COLUMNS = [
    "city_slug", "snapshot_date", "date", "date_key", "year", "month", "quarter", "day_of_week",
    "is_weekend", "month_name", "quarter_name",
]

# Room types counted separately by the neighbourhood mart; others count in the total only.
ENTIRE_HOME = "Entire home/apt"
PRIVATE_ROOM = "Private room"
SHARED_ROOM = "Shared room"


def stg_fact_listings(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("listing_id").isNotNull()).select(*STG_FACT_COLUMNS)


def stg_dim_property(dim_property: DataFrame) -> DataFrame:
    return dim_property.where(F.col("listing_id").isNotNull()).select(*STG_PROPERTY_COLUMNS)


def stg_dim_host(dim_host: DataFrame) -> DataFrame:
    return dim_host.where(F.col("host_id").isNotNull()).select(*STG_HOST_COLUMNS)


def stg_dim_location(dim_location: DataFrame) -> DataFrame:
    return dim_location.where(F.col("neighbourhood").isNotNull()).select(*STG_LOCATION_COLUMNS)


def stg_dim_date(dim_date: DataFrame) -> DataFrame:
    return dim_date.select(*STG_DATE_COLUMNS)


def staging_models(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five staging views of a gold star."""
    return {
        "stg_fact_listings": stg_fact_listings(star["fact_listings"]),
        "stg_dim_property": stg_dim_property(star["dim_property"]),
        "stg_dim_host": stg_dim_host(star["dim_host"]),
        "stg_dim_location": stg_dim_location(star["dim_location"]),
        "stg_dim_date": stg_dim_date(star["dim_date"]),
    }


def int_listing_enriched(
    fact: DataFrame, prop: DataFrame, host: DataFrame, location: DataFrame
) -> DataFrame:
    """Each staged fact row widened with property, host and location attributes.

    Left joins on scope plus surrogate key, so there is exactly one output row
    per fact row. The scope is part of every join key, so even a host with a
    large share of all listings is split into one partition per scope; within
    a scope, adaptive execution splits a partition that is still too large (or
    broadcasts the host side when it turns out small at run time).
    """
    f = fact
    p = prop.select(
        *SCOPE, "property_key", "property_type", "room_type", "accommodates", "bedrooms", "bathrooms",
        "beds", "price_tier", "minimum_nights", "instant_bookable",
    )
    h = host.select(
        *SCOPE, "host_key", "host_id", "host_name", "is_superhost", "host_response_rate_pct",
        "host_acceptance_rate_pct", "host_since",
    )
    loc = location.select(*SCOPE, "location_key", "country", "latitude", "longitude")
    # Fact rows without a host or neighbourhood can match nothing, yet an outer
    # join would still send all of them to the one partition of the NULL key.
    # They get a per-row key no dimension key can equal (MD5 keys are hex, these
    # contain ':'), which spreads them evenly and leaves the match unchanged.
    f = f.withColumns(
        {
            "_host_join": F.coalesce("host_key", F.concat(F.lit("no-host:"), F.col("fact_key"))),
            "_location_join": F.coalesce("location_key", F.concat(F.lit("no-location:"), F.col("fact_key"))),
        }
    )
    h = h.withColumnRenamed("host_key", "_host_join")
    loc = loc.withColumnRenamed("location_key", "_location_join")
    out = f.join(p, SCOPE + ["property_key"], "left").join(h, SCOPE + ["_host_join"], "left")
    out = out.join(loc, SCOPE + ["_location_join"], "left")
    return out.select(
        "city_slug", "fact_key", "listing_id", "snapshot_date", "city", "neighbourhood",
        "review_scores_rating", "review_scores_cleanliness", "review_scores_location",
        "number_of_reviews", "availability_365", "availability_30", "calculated_host_listings_count",
        "property_type", "room_type", "accommodates", "bedrooms", "bathrooms", "beds", "price_tier",
        "minimum_nights", "instant_bookable", "host_id", "host_name", "is_superhost",
        "host_response_rate_pct", "host_acceptance_rate_pct", "host_since", "country", "latitude",
        "longitude",
    )


def _cols(cols: list[str], prefix: str = "") -> str:
    return ", ".join(f"{prefix}`{c}`" for c in cols)


# Published views as SQL text over named gold sources (gold_<table>), so that every
# query re-reads the gold folders: the views follow gold without being published again.
STAGING_VIEW_SQL = {
    "stg_fact_listings": f"SELECT {_cols(STG_FACT_COLUMNS)} FROM gold_fact_listings WHERE listing_id IS NOT NULL",
    "stg_dim_property": f"SELECT {_cols(STG_PROPERTY_COLUMNS)} FROM gold_dim_property WHERE listing_id IS NOT NULL",
    "stg_dim_host": f"SELECT {_cols(STG_HOST_COLUMNS)} FROM gold_dim_host WHERE host_id IS NOT NULL",
    "stg_dim_location": f"SELECT {_cols(STG_LOCATION_COLUMNS)} FROM gold_dim_location WHERE neighbourhood IS NOT NULL",
    "stg_dim_date": f"SELECT {_cols(STG_DATE_COLUMNS)} FROM gold_dim_date",
}
ENRICHED_VIEW_SQL = """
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
  ON h.city_slug = f.city_slug AND h.snapshot_date = f.snapshot_date
 AND h.host_key = coalesce(f.host_key, concat('no-host:', f.fact_key))
LEFT JOIN stg_dim_location l
  ON l.city_slug = f.city_slug AND l.snapshot_date = f.snapshot_date
 AND l.location_key = coalesce(f.location_key, concat('no-location:', f.fact_key))
"""


def _mean_parts(c: str, name: str, micros: bool) -> list[Column]:
    value = P.micro_units(c) if micros else F.col(c).cast("long")
    return [F.sum(value).alias(f"_{name}_sum"), F.count(value).alias(f"_{name}_n")]


def _mean(name: str, digits: int, micros: bool) -> Column:
    if micros:
        return P.half_up_mean_of_micros(f"_{name}_sum", f"_{name}_n", digits)
    return P.half_up_ratio(f"_{name}_sum", f"_{name}_n", digits)


def mart_neighbourhood_summary(enriched: DataFrame) -> DataFrame:
    """Supply, ratings, availability, reviews, superhost share and room types per neighbourhood."""
    keys = ["neighbourhood", "city", "country", "snapshot_date"]
    agg = enriched.groupBy(*keys).agg(
        F.count_distinct("listing_id").alias("total_listings"),
        *_mean_parts("review_scores_rating", "rating", True),
        *_mean_parts("review_scores_cleanliness", "clean", True),
        *_mean_parts("availability_365", "avail", False),
        F.sum("number_of_reviews").alias("total_reviews"),
        F.count_if(F.col("is_superhost")).alias("superhost_listings"),
        F.count_if(F.col("room_type") == ENTIRE_HOME).alias("entire_home_listings"),
        F.count_if(F.col("room_type") == PRIVATE_ROOM).alias("private_room_listings"),
        F.count_if(F.col("room_type") == SHARED_ROOM).alias("shared_room_listings"),
    )
    return agg.select(
        *keys,
        "total_listings",
        _mean("rating", 2, True).alias("avg_rating"),
        _mean("clean", 2, True).alias("avg_cleanliness_score"),
        _mean("avail", 0, False).alias("avg_availability_days"),
        "total_reviews",
        "superhost_listings",
        P.half_up_ratio("100 * superhost_listings", "total_listings", 1).alias("superhost_pct"),
        "entire_home_listings",
        "private_room_listings",
        "shared_room_listings",
    )


def mart_host_performance(enriched: DataFrame) -> DataFrame:
    """Listing count, rating, reviews, availability and capacity per host, city and snapshot."""
    keys = [
        "host_id", "host_name", "is_superhost", "host_since", "host_response_rate_pct",
        "host_acceptance_rate_pct", "city", "snapshot_date",
    ]
    agg = enriched.where(F.col("host_id").isNotNull()).groupBy(*keys).agg(
        F.count_distinct("listing_id").alias("total_listings"),
        *_mean_parts("review_scores_rating", "rating", True),
        F.sum("number_of_reviews").alias("total_reviews"),
        *_mean_parts("availability_365", "avail", False),
        F.max("accommodates").alias("max_accommodates"),
    )
    return agg.select(
        *keys,
        "total_listings",
        _mean("rating", 2, True).alias("avg_rating"),
        "total_reviews",
        _mean("avail", 0, False).alias("avg_availability_days"),
        "max_accommodates",
    )


def dq_metrics_summary(stg_fact: DataFrame, measured_at: Column) -> DataFrame:
    """Row counts, completeness and means of the staged fact per snapshot and city."""
    agg = stg_fact.groupBy("snapshot_date", "city").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("review_scores_rating").alias("rows_with_rating"),
        F.count("neighbourhood").alias("rows_with_neighbourhood"),
        *_mean_parts("availability_365", "avail", False),
        *_mean_parts("number_of_reviews", "reviews", False),
    )
    return agg.select(
        "snapshot_date",
        "city",
        "total_rows",
        "rows_with_rating",
        "rows_with_neighbourhood",
        P.half_up_ratio("100 * rows_with_rating", "total_rows", 2).alias("rating_completeness_pct"),
        _mean("avail", 1, False).alias("avg_availability"),
        _mean("reviews", 1, False).alias("avg_reviews"),
        measured_at.alias("measured_at"),
    )


def price_tier_distribution(stg_property: DataFrame) -> DataFrame:
    """Listings per price tier in each scope, with the tier's share of the scope.

    Counts are aggregated per (scope, tier) first; the scope total is then a
    window over those few rows per scope, not over listings.
    """
    from pyspark.sql import Window

    counts = stg_property.groupBy(*SCOPE, "price_tier").agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy(*SCOPE))
    return counts.withColumn("share", F.col("listings") / total)


def neighbourhood_median_price(dim_property: DataFrame, fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median price and exact listing counts per neighbourhood and scope."""
    nb = fact.select(*SCOPE, "listing_id", "neighbourhood")
    rows = dim_property.select(*SCOPE, "listing_id", "price").join(nb, SCOPE + ["listing_id"], "left")
    return rows.groupBy(*SCOPE, "neighbourhood").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("price").alias("priced_listings"),
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
    )
