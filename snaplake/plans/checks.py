"""Quality, audit and comparison jobs over a folder of raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions import parse as P
from snaplake.operators import changes as C
from snaplake.operators import quality as Qy
from snaplake.operators import text_values as V
from snaplake.operators.cleaning import REQUIRED_COLUMNS, classify_listing_rows, run_timestamp
from snaplake.plans.models import silver_table, staged
from snaplake.runtime import run_folder
from snaplake.sources.tables import read_raw, read_table

TABLES = ["listings", "calendar", "reviews"]

# Caller-given limits: metric -> (limit, direction). A breach is strictly beyond the limit.
DEFAULT_LIMITS: Mapping[str, tuple[float, str]] = {
    "drop_rate": (0.02, "above"),
    "null_rate": (0.05, "above"),
    "rating_completeness_pct": (60.0, "below"),
}


def silver_row_count_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = [
        Qy.row_count_metrics(t, read_raw(spark, tables_dir, t), silver_table(spark, tables_dir, t)) for t in TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dq_null_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = [Qy.null_rates(t, silver_table(spark, tables_dir, t)) for t in TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dq_not_null_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Qy.not_null_checks(staged(spark, tables_dir))


def dq_unique_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Qy.unique_checks(staged(spark, tables_dir))


def dq_accepted_values_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Qy.accepted_values_check(staged(spark, tables_dir)["stg_dim_property"], "price_tier", P.PRICE_TIERS)


def dq_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Qy.schema_drift(read_table(spark, tables_dir, "dump_headers"))


def missing_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Qy.missing_required_columns(spark, read_table(spark, tables_dir, "dump_headers"), REQUIRED_COLUMNS)


def quality_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop rates, null rates and rating completeness as uniform metric rows."""
    drops = silver_row_count_metrics(spark, tables_dir).select(
        F.lit("drop_rate").alias("metric"), F.col("table").alias("subject"), F.col("city").alias("scope_city"),
        "snapshot_date", F.col("drop_rate").alias("value"),
    )
    nulls = dq_null_rates(spark, tables_dir).select(
        F.lit("null_rate").alias("metric"), F.concat_ws(".", "table_name", "column_name").alias("subject"),
        F.col("city_slug").alias("scope_city"), "snapshot_date", F.col("null_rate").alias("value"),
    )
    from snaplake.operators.models import dq_metrics_summary

    summary = dq_metrics_summary(staged(spark, tables_dir)["stg_fact_listings"], F.current_timestamp())
    completeness = summary.select(
        F.lit("rating_completeness_pct").alias("metric"), F.col("city").alias("subject"),
        F.col("city").alias("scope_city"), "snapshot_date", F.col("rating_completeness_pct").alias("value"),
    )
    return drops.unionByName(nulls).unionByName(completeness)


def dq_threshold_breaches(
    spark: SparkSession, tables_dir: str, limits: Mapping[str, tuple[float, str]] = DEFAULT_LIMITS
) -> DataFrame:
    table = spark.createDataFrame(
        [(m, float(v), d) for m, (v, d) in limits.items()], "metric string, limit_value double, direction string"
    )
    return Qy.threshold_breaches(quality_metrics(spark, tables_dir), table)


def rejected_listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listing rows the cleaning drops, quarantined by scope, counted per reason.

    Rejected rows are written unchanged with their reason to a quarantine
    table partitioned by scope; the counts are read back from that table.
    """
    rows = classify_listing_rows(read_raw(spark, tables_dir, "listings")).where(F.col("reason").isNotNull())
    folder = run_folder(spark, "quarantine") + "/listings"
    rows.withColumn("_quarantined_at", run_timestamp()).write.partitionBy("city_slug", "snapshot_date").parquet(folder)
    stored = spark.read.option("basePath", folder).schema(rows.schema.add("_quarantined_at", "timestamp")).parquet(folder)
    return stored.groupBy("city_slug", "snapshot_date", "reason").agg(F.count(F.lit(1)).alias("rows"))


def listing_changes_between_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.listing_changes(silver_table(spark, tables_dir, "listings"))


def review_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = run_timestamp()
    return C.review_count_mismatches(
        silver_table(spark, tables_dir, "listings", ts), silver_table(spark, tables_dir, "reviews", ts)
    )


def host_multi_city_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.host_multi_city_portfolio(silver_table(spark, tables_dir, "listings"))


# ---------------------------------------------------------------- value maps

INT_LISTING_COLUMNS = [
    "id", "host_id", "accommodates", "bedrooms", "beds", "minimum_nights", "maximum_nights",
    "number_of_reviews", "availability_30", "availability_90", "availability_365",
    "calculated_host_listings_count",
]
DECIMAL_LISTING_COLUMNS = [
    "bathrooms", "review_scores_rating", "review_scores_cleanliness", "review_scores_location", "latitude", "longitude",
]
DATE_LISTING_COLUMNS = ["last_scraped", "host_since", "first_review", "last_review"]
FLAG_LISTING_COLUMNS = [
    "has_availability", "instant_bookable", "host_is_superhost", "host_has_profile_pic", "host_identity_verified",
]


def parse_money_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = V.distinct_texts(
        [(read_raw(spark, tables_dir, "listings"), ["price"]), (read_raw(spark, tables_dir, "calendar"), ["price", "adjusted_price"])]
    )
    return V.value_map(texts, {"amount": P.parse_money})


def parse_decimal_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = V.distinct_texts_by_column(read_raw(spark, tables_dir, "listings"), DECIMAL_LISTING_COLUMNS)
    return texts.select("column_name", "raw_value", P.parse_decimal("raw_value").alias("value"))


def parse_int_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = V.distinct_texts(
        [
            (read_raw(spark, tables_dir, "listings"), INT_LISTING_COLUMNS),
            (read_raw(spark, tables_dir, "calendar"), ["listing_id", "minimum_nights", "maximum_nights"]),
            (read_raw(spark, tables_dir, "reviews"), ["id", "listing_id", "reviewer_id"]),
        ]
    )
    return V.value_map(texts, {"as_int": P.parse_int, "as_bigint": P.parse_bigint})


def parse_date_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = V.distinct_texts(
        [
            (read_raw(spark, tables_dir, "listings"), DATE_LISTING_COLUMNS),
            (read_raw(spark, tables_dir, "calendar"), ["date"]),
            (read_raw(spark, tables_dir, "reviews"), ["date"]),
        ]
    )
    return V.value_map(texts, {"value": P.parse_date})


def parse_flag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = V.distinct_texts(
        [(read_raw(spark, tables_dir, "listings"), FLAG_LISTING_COLUMNS), (read_raw(spark, tables_dir, "calendar"), ["available"])]
    )
    return V.value_map(texts, {"value": P.parse_flag})


def parse_percent_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = V.distinct_texts([(read_raw(spark, tables_dir, "listings"), ["host_response_rate", "host_acceptance_rate"])])
    return V.value_map(texts, {"pct": P.parse_percent})


def normalise_text_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.normalised_texts(read_raw(spark, tables_dir, "listings"))


def dq_listing_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar and review rows without a silver listing in their scope, and how many the cleaning made orphans."""
    return Qy.listing_references(read_raw(spark, tables_dir, "listings"), {t: read_raw(spark, tables_dir, t) for t in ("calendar", "reviews")})
