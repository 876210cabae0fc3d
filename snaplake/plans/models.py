"""Star, staging and mart jobs computed straight from a folder of raw tables.

Each function takes a SparkSession and the folder holding the input tables
and returns a lazy DataFrame; nothing is collected. Silver and gold are
derived in the same plan, so Catalyst prunes every column a model does not
use down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.operators import models as M
from snaplake.operators import star as S
from snaplake.operators.cleaning import CLEANERS, clean_calendar_prices, run_timestamp
from snaplake.sources.tables import read_raw, read_table


def silver_table(spark: SparkSession, tables_dir: str, table: str, ingested_at: Column | None = None) -> DataFrame:
    """A cleaned silver table ('listings', 'calendar' or 'reviews') over all scopes."""
    return CLEANERS[table](read_raw(spark, tables_dir, table), ingested_at)


def calendar_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Availability and price of every silver calendar day over all scopes."""
    return clean_calendar_prices(read_raw(spark, tables_dir, "calendar"))


def gold_star(spark: SparkSession, tables_dir: str, with_calendar: bool = True) -> dict[str, DataFrame]:
    """The five gold tables; without the calendar every listing keeps its own price."""
    run_ts = run_timestamp()
    listings = silver_table(spark, tables_dir, "listings", run_ts)
    calendar = calendar_prices(spark, tables_dir) if with_calendar else None
    return S.build_star(listings, calendar, read_table(spark, tables_dir, "city_catalog"))


def staged(spark: SparkSession, tables_dir: str, with_calendar: bool = True) -> dict[str, DataFrame]:
    return M.staging_models(gold_star(spark, tables_dir, with_calendar))


def enriched(spark: SparkSession, tables_dir: str, with_calendar: bool = True) -> DataFrame:
    stg = staged(spark, tables_dir, with_calendar)
    return M.int_listing_enriched(
        stg["stg_fact_listings"], stg["stg_dim_property"], stg["stg_dim_host"], stg["stg_dim_location"]
    )


# ---------------------------------------------------------------- named jobs


def calendar_median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lower median nightly price per listing and scope over bookable days."""
    return S.calendar_median_price(calendar_prices(spark, tables_dir))


def approx_listing_median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based median nightly price per listing and scope over bookable days."""
    return S.approx_calendar_median_price(calendar_prices(spark, tables_dir))


def calendar_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each listing's calendar days that are taken, per scope (a demand signal)."""
    return S.calendar_occupancy(calendar_prices(spark, tables_dir))


def repriced_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each silver listing's own price beside the price the star schema uses."""
    run_ts = run_timestamp()
    listings = silver_table(spark, tables_dir, "listings", run_ts)
    calendar = calendar_prices(spark, tables_dir)
    return S.reprice(listings, calendar).select("city_slug", "snapshot_date", "id", "listing_price", "price")


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.dim_date(silver_table(spark, tables_dir, "listings"))


def dim_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.dim_host(silver_table(spark, tables_dir, "listings"))


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.dim_location(silver_table(spark, tables_dir, "listings"), read_table(spark, tables_dir, "city_catalog"))


def dim_property(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_star(spark, tables_dir)["dim_property"]


def fact_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_star(spark, tables_dir)["fact_listings"]


def stg_fact_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged(spark, tables_dir)["stg_fact_listings"]


def stg_dim_property(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged(spark, tables_dir)["stg_dim_property"]


def stg_dim_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged(spark, tables_dir)["stg_dim_host"]


def stg_dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged(spark, tables_dir)["stg_dim_location"]


def stg_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged(spark, tables_dir)["stg_dim_date"]


def int_listing_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched(spark, tables_dir)


def mart_neighbourhood_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.mart_neighbourhood_summary(enriched(spark, tables_dir))


def neighbourhood_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How neighbourhoods compare on supply, rating and superhost share.

    Straight from raw listings: no calendar is read, so listings keep their
    own prices, which no column of this summary depends on.
    """
    return M.mart_neighbourhood_summary(enriched(spark, tables_dir, with_calendar=False))


def mart_host_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.mart_host_performance(enriched(spark, tables_dir))


def dq_metrics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.dq_metrics_summary(staged(spark, tables_dir)["stg_fact_listings"], F.current_timestamp())


def price_tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.price_tier_distribution(staged(spark, tables_dir)["stg_dim_property"])


def neighbourhood_median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = gold_star(spark, tables_dir)
    return M.neighbourhood_median_price(star["dim_property"], star["fact_listings"])


def city_metadata_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display name and country of every city slug found in the listings dumps."""
    slugs = read_raw(spark, tables_dir, "listings").select("city_slug").distinct()
    return S.city_lookup(slugs, read_table(spark, tables_dir, "city_catalog")).select("city_slug", "city", "country")
