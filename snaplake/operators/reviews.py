"""The review fact, folded from dumps that each repeat all reviews to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_COLUMNS = ["city_slug", "review_id", "listing_id", "reviewer_id", "review_date", "first_snapshot", "last_snapshot"]


def fold_reviews(silver: DataFrame, fact: DataFrame | None = None) -> DataFrame:
    """One row per city and review: when a dump first and last held it, and its values in the last one.

    `fact` is an earlier result, to which `silver` adds newly landed dumps in any
    order. Days and numbers are all that is kept, so copies of a review add up
    before the shuffle. Values of a snapshot that the fact already holds are not
    taken back: a corrected dump needs a fold of the city's dumps from the start.
    """
    day = F.to_date("snapshot_date")
    rows = silver.select("city_slug", F.col("id").alias("review_id"), "listing_id", "reviewer_id", F.col("date").alias("review_date"), day.alias("first_snapshot"), day.alias("last_snapshot"))
    if fact is not None:
        rows = rows.unionByName(fact.select(*FACT_COLUMNS))
    latest = [F.max_by(c, "last_snapshot").alias(c) for c in ("listing_id", "reviewer_id", "review_date")]
    return rows.groupBy("city_slug", "review_id").agg(*latest, F.min("first_snapshot").alias("first_snapshot"), F.max("last_snapshot").alias("last_snapshot"))


def review_fact(fact: DataFrame) -> DataFrame:
    """The fact with `withdrawn`: whether the city's latest dump that has reviews lacks this one."""
    latest = fact.groupBy("city_slug").agg(F.max("last_snapshot").alias("_latest"))  # a row for each city
    text = {c: F.date_format(c, "yyyy-MM-dd") for c in ("first_snapshot", "last_snapshot")}
    return fact.join(latest, "city_slug").withColumn("withdrawn", F.col("last_snapshot") < F.col("_latest")).withColumns(text).select(*FACT_COLUMNS, "withdrawn")
