"""Comparisons across scopes and tables: listing turnover, review counts, multi-city hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplake.operators.dedup import SCOPE


def listing_changes(listings: DataFrame) -> DataFrame:
    """New, removed and kept listings of each scope against the city's previous scope.

    The scope list (one row per city and date) gets its predecessor from a
    window; ids of both scopes then meet in one full outer join keyed by city,
    scope pair and id, so no group ever holds more than one listing.
    """
    ids = listings.select(*SCOPE, "id").distinct()
    scopes = ids.select(*SCOPE).distinct()
    w = Window.partitionBy("city_slug").orderBy("snapshot_date")
    scopes = scopes.withColumn("previous_snapshot_date", F.lag("snapshot_date").over(w))
    pair = ["city_slug", "snapshot_date", "previous_snapshot_date"]
    cur = ids.join(scopes, SCOPE).withColumn("_cur", F.lit(1))
    prev = (
        ids.withColumnRenamed("snapshot_date", "previous_snapshot_date")
        .join(scopes.where(F.col("previous_snapshot_date").isNotNull()), ["city_slug", "previous_snapshot_date"])
        .withColumn("_prev", F.lit(1))
    )
    both = cur.join(prev, [*pair, "id"], "full_outer")
    return both.groupBy(*pair).agg(
        F.count_if(F.col("_prev").isNull()).alias("new_listings"),
        F.count_if(F.col("_cur").isNull()).alias("removed_listings"),
        F.count_if(F.col("_cur").isNotNull() & F.col("_prev").isNotNull()).alias("kept_listings"),
    )


def review_count_mismatches(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listings whose stated review count differs from the reviews in the same scope's dump.

    Only scopes with at least one review row count. Silver reviews hold one
    row per review id and scope, so a plain count per listing is the number
    of distinct reviews; it is aggregated (map-side first) before the join, so
    a listing with very many reviews never ships them all.
    """
    per_listing = reviews.groupBy(*SCOPE, F.col("listing_id").alias("id")).agg(
        F.count(F.lit(1)).alias("reviews_in_dump")
    )
    review_scopes = reviews.select(*SCOPE).distinct()
    l = listings.select(*SCOPE, "id", "number_of_reviews").join(review_scopes, SCOPE, "left_semi")
    out = l.join(per_listing, SCOPE + ["id"], "left").withColumn(
        "reviews_in_dump", F.coalesce("reviews_in_dump", F.lit(0)).cast("long")
    )
    differs = F.col("number_of_reviews").isNull() | (F.col("number_of_reviews") != F.col("reviews_in_dump"))
    return out.where(differs).select(*SCOPE, F.col("id").alias("listing_id"), "number_of_reviews", "reviews_in_dump")


def host_multi_city_portfolio(listings: DataFrame) -> DataFrame:
    """Hosts with listings in two or more cities in the same calendar quarter.

    Listings are counted per (host, quarter, city) first, which collapses even
    the busiest host to one row per city; the city count is then a window
    over those few rows.
    """
    d = F.to_date("snapshot_date")
    quarter = F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))
    per_city = (
        listings.where(F.col("host_id").isNotNull())
        .groupBy("host_id", quarter.alias("quarter"), "city_slug")
        .agg(F.count_distinct("id").alias("listings"))
    )
    w = Window.partitionBy("host_id", "quarter")
    out = per_city.withColumn("city_count", F.count(F.lit(1)).over(w))
    return out.where("city_count >= 2").select("host_id", "quarter", "city_slug", "listings", "city_count")
