"""Silver to gold: calendar repricing, four dimensions and the listing fact.

All builders take silver tables covering any number of scopes and keep the
scope (city_slug, snapshot_date) in every key, join and grouping. Surrogate
keys are MD5 hashes of natural keys, so the fact computes them directly from
its own columns instead of looking them up in the dimensions: that gives the
same keys as a lookup (every non-NULL host, neighbourhood and listing of a
scope has a dimension row) without three shuffled joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions import parse as P
from snaplake.operators.dedup import SCOPE, keep_one

UNKNOWN_COUNTRY = "unknown"


# ---------------------------------------------------------------- calendar price


def bookable_days(calendar: DataFrame) -> DataFrame:
    """Calendar days that can be booked: available true and a known price."""
    return calendar.where(F.col("available") & F.col("price").isNotNull())


def _lower_median(column: str) -> Column:
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})").cast("double")


def calendar_median_price(calendar: DataFrame) -> DataFrame:
    """Exact lower median of each listing's bookable prices, per scope.

    The lower median is the value at position ceil(n/2) of the sorted prices,
    always an observed price. percentile_disc aggregates partially on the map
    side; each group is one listing's days of one scope (a bounded size).
    """
    return (
        bookable_days(calendar)
        .groupBy(*SCOPE, "listing_id")
        .agg(_lower_median("price").alias("price"))
    )


def listing_medians(calendar: DataFrame) -> DataFrame:
    """Like `calendar_median_price`, with a NULL price for listings without a bookable day.

    These few rows also tell which scopes have a calendar, so a job that needs both
    cleans and sorts the days only once.
    """
    bookable = calendar.withColumn("_price", F.when(F.col("available"), F.col("price")))
    return bookable.groupBy(*SCOPE, "listing_id").agg(_lower_median("_price").alias("price"))


def approx_calendar_median_price(calendar: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate lower median of each listing's bookable prices, per scope.

    Uses a mergeable quantile sketch, so memory per group stays fixed however
    many days a listing has; the result is always an observed price within a
    rank error of n / accuracy.
    """
    return (
        bookable_days(calendar)
        .groupBy(*SCOPE, "listing_id")
        .agg(F.percentile_approx("price", 0.5, accuracy).alias("price"))
    )


def calendar_occupancy(calendar: DataFrame) -> DataFrame:
    """Per listing and scope: calendar days, days open for booking, days taken, and
    the taken share of days whose availability is known (NULL when none is known).

    One map-side partial aggregate per listing; a listing's days are bounded
    (about a year per snapshot), so no group grows with the data.
    """
    avail = F.col("available")
    agg = calendar.groupBy(*SCOPE, "listing_id").agg(
        F.count(F.lit(1)).alias("calendar_days"),
        F.count_if(avail).alias("available_days"),
        F.count_if(~avail).alias("unavailable_days"),
        F.count(avail).alias("_known"),
    )
    return agg.withColumn(
        "occupancy_rate", F.when(F.col("_known") > 0, F.col("unavailable_days") / F.col("_known"))
    ).drop("_known")


def calendar_scopes(calendar: DataFrame) -> DataFrame:
    """The scopes that have at least one calendar row (one small row each)."""
    return calendar.groupBy(*SCOPE).agg(F.lit(True).alias("_has_calendar"))


def reprice(listings: DataFrame, calendar: DataFrame | None) -> DataFrame:
    """Silver listings with price replaced by the calendar median.

    Where the scope has calendar rows, price is the listing's median over
    bookable days, or NULL without any (the listing price is no fallback);
    where it has none, the listing keeps its own price. listing_price keeps the
    silver price. Medians are aggregated before the join, so the join sees one
    row per listing.
    """
    out = listings.withColumn("listing_price", F.col("price"))
    if calendar is None:
        return out
    medians = listing_medians(calendar).select(*SCOPE, F.col("listing_id").alias("id"), F.col("price").alias("_median"))
    # The count reads the median, for only a branch that needs the same columns can share the shuffle.
    scopes = medians.groupBy(*SCOPE).agg((F.count("_median") >= 0).alias("_has_calendar"))
    out = out.join(medians, SCOPE + ["id"], "left").join(scopes, SCOPE, "left")
    return out.withColumn(
        "price", F.when(F.col("_has_calendar"), F.col("_median")).otherwise(F.col("listing_price"))
    ).drop("_median", "_has_calendar")


# ---------------------------------------------------------------- city metadata


def city_lookup(city_slugs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Display name and country for each city slug; unknown slugs fall back.

    The catalogue is a reference list with one row per city, so it is
    broadcast: it is bounded by the number of cities served, not by data volume.
    """
    cat = F.broadcast(catalog.select("city_slug", F.col("city_name").alias("_city"), F.col("country").alias("_country")))
    return (
        city_slugs.join(cat, "city_slug", "left")
        .withColumn("city", F.coalesce(F.col("_city"), F.col("city_slug")))
        .withColumn("country", F.coalesce(F.col("_country"), F.lit(UNKNOWN_COUNTRY)))
        .drop("_city", "_country")
    )


# ---------------------------------------------------------------- dimensions


def dim_date(listings: DataFrame) -> DataFrame:
    """One row per distinct observed scrape date in each scope (not a dense calendar)."""
    d = F.col("_d")
    return (
        listings.select(*SCOPE, F.col("last_scraped").alias("_d"))
        .where(d.isNotNull())
        .distinct()
        .select(
            *SCOPE,
            F.date_format(d, "yyyy-MM-dd").alias("date"),
            P.date_key(d).alias("date_key"),
            F.year(d).alias("year"),
            F.month(d).alias("month"),
            F.quarter(d).alias("quarter"),
            F.dayofweek(d).alias("day_of_week"),
            F.dayofmonth(d).alias("day_of_month"),
            F.weekofyear(d).alias("week_of_year"),
            F.dayofweek(d).isin(1, 7).alias("is_weekend"),
            F.date_format(d, "MMMM").alias("month_name"),
            F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        )
    )


HOST_TEXT_COLUMNS = [
    "host_name", "host_location", "host_response_time", "host_response_rate",
    "host_acceptance_rate", "host_is_superhost", "host_total_listings_count",
    "host_has_profile_pic", "host_identity_verified",
]


def dim_host(listings: DataFrame) -> DataFrame:
    """One row per host and scope, from the host's listing with the lowest id.

    A host with many listings is reduced map-side first (see keep_one), so a
    very busy host does not send all its rows to one task.
    """
    rows = keep_one(listings.where(F.col("host_id").isNotNull()), SCOPE + ["host_id"], [F.col("id").asc()])
    return rows.select(
        *SCOPE,
        "host_id",
        "host_name",
        P.guard_date("host_since").alias("host_since"),
        *HOST_TEXT_COLUMNS[1:],
        P.surrogate_key("host_id").alias("host_key"),
        P.parse_flag("host_is_superhost").alias("is_superhost"),
        P.parse_percent("host_response_rate").alias("host_response_rate_pct"),
        P.parse_percent("host_acceptance_rate").alias("host_acceptance_rate_pct"),
    )


def dim_location(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per neighbourhood and scope; coordinates are one listing's, not a centroid."""
    rows = keep_one(
        listings.where(F.col("neighbourhood_cleansed").isNotNull()),
        SCOPE + ["neighbourhood_cleansed"],
        [F.col("id").asc()],
    )
    rows = city_lookup(rows, catalog)
    return rows.select(
        *SCOPE,
        F.col("neighbourhood_cleansed").alias("neighbourhood"),
        P.parse_decimal("latitude").alias("latitude"),
        P.parse_decimal("longitude").alias("longitude"),
        "city",
        "country",
        P.surrogate_key("country", "city", "neighbourhood_cleansed").alias("location_key"),
    )


def dim_property(repriced: DataFrame) -> DataFrame:
    """One row per listing and scope, with the repriced price and its tier."""
    return repriced.select(
        "city_slug",
        F.col("id").alias("listing_id"),
        F.col("name").alias("listing_name"),
        "property_type",
        "room_type",
        "accommodates",
        "bedrooms",
        "bathrooms",
        "beds",
        "amenities",
        "price",
        "minimum_nights",
        "maximum_nights",
        "instant_bookable",
        "snapshot_date",
        P.surrogate_key("id", "snapshot_date").alias("property_key"),
        P.price_tier("price").alias("price_tier"),
    )


def fact_listings(repriced: DataFrame, catalog: DataFrame) -> DataFrame:
    """One fact row per listing and scope, keyed like the dimensions."""
    rows = city_lookup(repriced, catalog)
    nb = F.col("neighbourhood_cleansed")
    return rows.select(
        "city_slug",
        P.surrogate_key("id", "snapshot_date").alias("fact_key"),
        F.col("id").alias("listing_id"),
        F.when(F.col("host_id").isNotNull(), P.surrogate_key("host_id")).alias("host_key"),
        F.when(nb.isNotNull(), P.surrogate_key("country", "city", nb)).alias("location_key"),
        nb.alias("neighbourhood"),
        P.surrogate_key("id", "snapshot_date").alias("property_key"),
        P.date_key("last_scraped").alias("date_key"),
        "snapshot_date",
        "city",
        "price",
        "review_scores_rating",
        "review_scores_cleanliness",
        "review_scores_location",
        "number_of_reviews",
        P.parse_int("availability_365").alias("availability_365"),
        P.parse_int("availability_90").alias("availability_90"),
        P.parse_int("availability_30").alias("availability_30"),
        P.parse_int("calculated_host_listings_count").alias("calculated_host_listings_count"),
    )


def build_star(listings: DataFrame, calendar: DataFrame | None, catalog: DataFrame) -> dict[str, DataFrame]:
    """The five gold tables for every scope of the silver inputs."""
    repriced = reprice(listings, calendar)
    return {
        "dim_date": dim_date(listings),
        "dim_host": dim_host(listings),
        "dim_location": dim_location(listings, catalog),
        "dim_property": dim_property(repriced),
        "fact_listings": fact_listings(repriced, catalog),
    }
