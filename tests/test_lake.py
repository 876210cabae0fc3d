"""Lake jobs: landing round trips, scope overwrite, silver and stream equal the batch cleaning."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from snaplake.operators.cleaning import clean_calendar, clean_listings, clean_reviews
from snaplake.plans import lake_jobs as J
from snaplake.plans import lake_sql as R
from snaplake.plans import reference_sql as RS
from snaplake.sources.lake import read_scopes, write_scopes
from snaplake.sources.tables import read_raw
from tests.compare import assert_same, duck, rows_of_spark


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="lake-", dir="/tmp")


@pytest.mark.parametrize(
    "fn,sql",
    [
        (J.land_bronze_dumps, R.LAND_BRONZE_DUMPS_SQL),
        (J.read_snapshot_scope, R.READ_SNAPSHOT_SCOPE_SQL),
        (J.publish_models, R.PUBLISH_MODELS_SQL),
        (J.warehouse_models_build, R.WAREHOUSE_MODELS_BUILD_SQL),
        (J.silver_to_gold_star, RS.FACT_LISTINGS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_lake_jobs_match_sql(spark, mid_dir, fn, sql):
    assert_same(fn(spark, mid_dir), duck(mid_dir), sql)


def test_silver_jobs_match_in_memory_cleaning(spark, small_dir):
    for table, cleaner in [("listings", clean_listings), ("calendar", clean_calendar), ("reviews", clean_reviews)]:
        written = getattr(J, f"bronze_to_silver_{table}")(spark, small_dir).drop("_ingested_at")
        direct = cleaner(read_raw(spark, small_dir, table)).drop("_ingested_at")
        assert rows_of_spark(written, direct.columns) == rows_of_spark(direct)


def test_scope_overwrite_replaces_and_clears_only_given_scopes(spark):
    path = _fresh() + "/silver"
    df = spark.createDataFrame([("a", "d1", 1), ("a", "d1", 2), ("a", "d2", 3), ("b", "d1", 4)], "city_slug string, snapshot_date string, v int")
    write_scopes(df, path)
    again = df.where("city_slug = 'a' AND snapshot_date = 'd2'").withColumn("v", F.lit(30))
    write_scopes(again, path, scopes=[("a", "d1"), ("a", "d2")])
    got = sorted((r["city_slug"], r["snapshot_date"], r["v"]) for r in read_scopes(spark, path, df.schema).collect())
    assert got == [("a", "d2", 30), ("b", "d1", 4)]
    assert not os.path.exists(os.path.join(path, "city_slug=a", "snapshot_date=d1"))


def test_incremental_run_is_idempotent_and_resumes(spark, small_dir):
    root = _fresh()
    stopped = J.run_incremental(spark, small_dir, root, stop_after="processed")
    assert stopped.where("status = 'processed'").count() > 0
    after = J.run_incremental(spark, small_dir, root)
    again = J.run_incremental(spark, small_dir, root)
    cols = ["city_slug", "snapshot_date", "status"]
    assert rows_of_spark(after, cols) == rows_of_spark(again, cols)
    assert after.where("status IN ('uploaded', 'processed')").count() == 0
    # Gold holds each pending scope once, not twice, after the restart.
    fact = spark.read.parquet(f"{root}/gold/fact_listings")
    assert fact.groupBy("city_slug", "snapshot_date", "listing_id").count().where("count > 1").count() == 0


def test_published_models_keep_text_scopes_and_follow_gold(spark, small_dir):
    root = _fresh()
    J.build_gold(spark, small_dir, root)
    kinds = J.publish(spark, root)
    assert kinds["stg_fact_listings"] == "view" and kinds["mart_host_performance"] == "table"
    for name in ["stg_fact_listings", "int_listing_enriched", "mart_neighbourhood_summary", "dq_metrics_summary"]:
        assert dict(spark.table(name).dtypes)["snapshot_date"] == "string"
    before = spark.table("stg_fact_listings").count()
    # Clearing one scope of gold shows up in the views without publishing again.
    scope = spark.table("stg_fact_listings").select("city_slug", "snapshot_date").first()
    gone = spark.table("stg_fact_listings").where(
        (F.col("city_slug") == scope[0]) & (F.col("snapshot_date") == scope[1])
    ).count()
    fact = spark.read.parquet(f"{root}/gold/fact_listings")
    write_scopes(fact.limit(0).withColumn("snapshot_date", F.col("snapshot_date").cast("string")),
                 f"{root}/gold/fact_listings", scopes=[(scope[0], scope[1])])
    assert spark.table("stg_fact_listings").count() == before - gone


def test_published_enriched_view_equals_dataframe_model(spark, small_dir):
    from snaplake.operators import models as M

    root = _fresh()
    gold = J.build_gold(spark, small_dir, root)
    J.publish(spark, root)
    stg = M.staging_models(gold)
    direct = M.int_listing_enriched(stg["stg_fact_listings"], stg["stg_dim_property"], stg["stg_dim_host"], stg["stg_dim_location"])
    assert rows_of_spark(spark.table("int_listing_enriched"), direct.columns) == rows_of_spark(direct)
