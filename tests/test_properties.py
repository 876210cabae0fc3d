"""Results do not depend on how input is partitioned or how many scopes run together."""

from __future__ import annotations

from pyspark.sql import functions as F

from snaplake.operators import models as M
from snaplake.operators import star as S
from snaplake.operators.cleaning import clean_calendar, clean_listings
from snaplake.sources.tables import read_raw, read_table
from tests.compare import rows_of_spark


def test_cleaning_ignores_input_partitioning(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "listings")
    one = clean_listings(raw.coalesce(1)).drop("_ingested_at")
    many = clean_listings(raw.repartition(7)).drop("_ingested_at")
    assert rows_of_spark(one) == rows_of_spark(many)


def test_many_scopes_at_once_equal_one_at_a_time(spark, small_dir):
    listings = read_raw(spark, small_dir, "listings")
    calendar = read_raw(spark, small_dir, "calendar")
    catalog = read_table(spark, small_dir, "city_catalog")
    scopes = [tuple(r) for r in listings.select("city_slug", "snapshot_date").distinct().orderBy("city_slug", "snapshot_date").limit(3).collect()]

    def summary(lst, cal):
        star = S.build_star(clean_listings(lst), clean_calendar(cal), catalog)
        stg = M.staging_models(star)
        enriched = M.int_listing_enriched(stg["stg_fact_listings"], stg["stg_dim_property"], stg["stg_dim_host"], stg["stg_dim_location"])
        return M.mart_neighbourhood_summary(enriched)

    together = summary(listings, calendar)
    chosen = F.lit(False)
    for c, d in scopes:
        chosen = chosen | ((F.col("city_slug") == c) & (F.col("snapshot_date") == d))
    separate = None
    for c, d in scopes:
        one = (F.col("city_slug") == c) & (F.col("snapshot_date") == d)
        part = summary(listings.where(one), calendar.where(one))
        separate = part if separate is None else separate.unionByName(part)
    dates = {d for _, d in scopes}
    cities = [r[0] for r in S.city_lookup(spark.createDataFrame([(c,) for c, _ in scopes], "city_slug string"), catalog).select("city").collect()]
    expected = together.where(F.col("snapshot_date").isin(*dates) & F.col("city").isin(*cities))
    assert rows_of_spark(separate) == rows_of_spark(expected)


def test_every_table_takes_the_same_copy_of_a_listing(spark, tmp_path):
    # Copies made up for the test: scraped on one day, and alike in all that ranks them.
    columns = ["city_slug", "snapshot_date", "id", "last_scraped", "price", "property_type", "number_of_reviews"]
    rows = [("c", "2024-01-01", "1", "2024-01-01", "$5.00", f"Type {i}", str(i)) for i in range(200)]
    spark.createDataFrame(rows, columns).repartition(5).write.parquet(str(tmp_path / "raw_listings.parquet"))
    raw = read_raw(spark, str(tmp_path), "listings")
    seen = set()
    for frame in (raw, raw.repartition(9), raw.coalesce(1)):
        silver = clean_listings(frame)
        prop = S.dim_property(S.reprice(silver, None)).first()
        seen.add((prop.property_type, silver.select("number_of_reviews").first()[0]))
    assert len(seen) == 1
    (kind, reviews), = seen
    assert kind == f"Type {reviews}"
