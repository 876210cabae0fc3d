"""Approximate medians stay within their stated rank error of the exact order."""

from __future__ import annotations

import math

from snaplake.operators.cleaning import clean_calendar
from snaplake.operators.star import bookable_days
from snaplake.plans import models
from snaplake.sources.tables import read_raw


def _rank_ok(values: list[float], chosen: float, slack: int) -> bool:
    s = sorted(values)
    n = len(s)
    target = math.ceil(n / 2)
    positions = [i + 1 for i, v in enumerate(s) if v == chosen]
    return bool(positions) and min(abs(p - target) for p in positions) <= slack


def test_listing_median_within_rank_bound(spark, mid_dir):
    got = models.approx_listing_median_price(spark, mid_dir).toPandas()
    days = bookable_days(clean_calendar(read_raw(spark, mid_dir, "calendar"))).select(
        "city_slug", "snapshot_date", "listing_id", "price"
    ).toPandas()
    groups = {k: g["price"].tolist() for k, g in days.groupby(["city_slug", "snapshot_date", "listing_id"])}
    assert len(got) == len(groups)
    for r in got.itertuples(index=False):
        vals = groups[(r.city_slug, r.snapshot_date, r.listing_id)]
        assert _rank_ok(vals, r.price, math.ceil(0.001 * len(vals)))


def test_neighbourhood_median_within_rank_bound(spark, mid_dir):
    from pyspark.sql import functions as F

    got = models.neighbourhood_median_price(spark, mid_dir)
    star = models.gold_star(spark, mid_dir)
    rows = star["dim_property"].select("city_slug", "snapshot_date", "listing_id", "price").join(
        star["fact_listings"].select("city_slug", "snapshot_date", "listing_id", "neighbourhood"),
        ["city_slug", "snapshot_date", "listing_id"],
        "left",
    )
    groups = rows.groupBy("city_slug", "snapshot_date", "neighbourhood").agg(
        F.count(F.lit(1)).alias("n"), F.collect_list("price").alias("prices")
    )
    cond = [
        got.city_slug == groups.city_slug,
        got.snapshot_date == groups.snapshot_date,
        got.neighbourhood.eqNullSafe(groups.neighbourhood),
    ]
    both = got.join(groups, cond, "full_outer").collect()
    for r in both:
        assert r["listings"] == r["n"]
        prices = list(r["prices"])
        assert r["priced_listings"] == len(prices)
        if prices:
            assert _rank_ok(prices, r["median_price"], math.ceil(0.01 * len(prices)))
        else:
            assert r["median_price"] is None
