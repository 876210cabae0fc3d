"""Bookings, amenities, reviews, references and retention: values written by hand, and reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from snaplake.operators import market as K
from snaplake.operators.quality import listing_references
from snaplake.operators.reviews import fold_reviews, review_fact
from tests.compare import  rows_of_spark
from tests.test_rules import calendar, listings


def test_pickup_follows_the_units_of_a_listing(spark):
    days = {  # by scope: the availability of each unit on each day
        "2024-01-01": {"2024-03-01": "t", "2024-03-02": "ft", "2024-03-03": "f", "2024-03-04": "f", "2024-03-05": "?"},
        "2024-04-01": {"2024-03-01": "f", "2024-03-02": "ff", "2024-03-03": "tf", "2024-03-04": "f", "2024-03-05": "t", "2024-12-31": "t"},
    }
    rows = [{"city_slug": "c", "snapshot_date": s, "listing_id": " 007", "date": d, "available": a} for s, all_days in days.items() for d, units in all_days.items() for a in units]
    rows += [{"city_slug": "c", "snapshot_date": "2024-04-01", "listing_id": "8", "date": "2024-03-01", "available": "t"}]
    rows += [{"city_slug": "c", "snapshot_date": "2024-02-01", "listing_id": None, "date": "2024-03-01", "available": "t"}]
    for copies in (rows, rows * 3):
        found = K.booking_pickup(calendar(spark, copies)).collect()
        assert [(r.listing_id, r.snapshot_date, r.previous_snapshot_date, r.days_compared, r.newly_taken, r.reopened) for r in found] == [(7, "2024-04-01", "2024-01-01", 4, 2, 1)]


def test_price_index_compares_the_same_listings(spark):
    prices = {"2024-01-01": {1: 100.0, 2: 50.0, 3: 0.0}, "2024-04-01": {1: 200.0, 2: 25.0, 9: 900.0}, "2024-07-01": {8: 10.0}, "2024-10-01": {8: 12.0, 1: 999.0}}
    for factor in (1, 7):
        medians = spark.createDataFrame([("c", s, i, p * factor) for s, own in prices.items() for i, p in own.items()], "city_slug string, snapshot_date string, listing_id long, price double")
        found = K.price_index(medians, medians.select("city_slug", "snapshot_date").distinct()).orderBy("snapshot_date").collect()
        assert [r.matched_listings for r in found] == [0, 2, 0, 1] and found[0].previous_snapshot_date is None
        assert [r.price_change and round(r.price_change, 9) for r in found] == [None, 1.0, None, 1.2]
        assert [round(r.price_index, 9) for r in found] == [100.0, 100.0, 100.0, 120.0]


def test_expected_price_comes_from_other_listings(spark):
    rng = random.Random(5)
    kinds = [(rng.choice(["home", "room", None]), rng.choice([1, 2, None]), rng.choice("xyz")) for _ in range(30)]
    rows = [("c", s, i, rng.choice([None, 0.0, 20.0, 45.0, 300.0]), *kind) for i, kind in enumerate(kinds) for s in ("2024-01-01", "2024-04-01")]
    rows += [("alone", "2024-01-01", 1, 80.0, "home", 2, "x"), ("alone", "2024-04-01", 1, 90.0, "home", 2, "x")]

    def brute(row):
        estimate = None
        for depth in range(4):
            like = [math.log(r[3]) for r in rows if r[3] and r[0] == row[0] and r[2] != row[2] and r[4 : 4 + depth] == row[4 : 4 + depth]]
            if like:
                estimate = (sum(like) + (15 * estimate if depth else 0)) / (len(like) + (15 if depth else 0))
        return estimate and math.exp(estimate)

    schema = "city_slug string, snapshot_date string, listing_id long, price double, room_type string, accommodates int, neighbourhood string"
    expected = lambda rows: {tuple(r)[:3]: r.expected_price for r in K.expected_prices(spark.createDataFrame(rows, schema)).collect()}
    found = expected(rows)
    assert len(found) == len(rows) and all(found[r[:3]] == pytest.approx(brute(r)) for r in rows)
    dearer = [(*r[:3], 5000.0, *r[4:]) if r[2] == 3 else r for r in rows]
    assert expected(dearer)["c", "2024-01-01", 3] == pytest.approx(found["c", "2024-01-01", 3])


def test_amenities_are_read_as_json(spark):
    rows = [("c", "s", 10.0, '["Wifi", "Caf\\u00e9 \\"Zoo\\"", "Wifi"]'), ("c", "s", 30.0, '["Wifi", "wifi"]'), ("c", "s", None, '["Wifi"]'), ("c", "s", 90.0, "[]"), ("c", "s", 20.0, "none"), ("c", "s", 50.0, None)]
    found = {r.amenity: (r.listings, r.share, r.median_price, r.scope_median_price) for r in K.amenity_prices(spark.createDataFrame(rows, "city_slug string, snapshot_date string, price double, amenities string")).collect()}
    assert found == {"Wifi": (3, 0.5, 10.0, 30.0), 'Café "Zoo"': (1, 1 / 6, 10.0, 30.0), "wifi": (1, 1 / 6, 30.0, 30.0)}


def test_reviews_fold_in_any_order(spark):
    # Made up for the test: review 1 moves to another listing, 2 is withdrawn, 3 has a gap.
    seen = {"2024-01-01": [(1, 10), (2, 10), (3, 10)], "2024-04-01": [(1, 11), (2, 10)], "2024-07-01": [(1, 12), (3, 10)]}
    day = dt.date(2023, 5, 1)
    dumps = {s: spark.createDataFrame([("c", s, i, listing, 5, day) for i, listing in rows], "city_slug string, snapshot_date string, id long, listing_id long, reviewer_id long, date date") for s, rows in seen.items()}
    expected = [
        ("c", 1, 12, 5, "2023-05-01", "2024-01-01", "2024-07-01", False),
        ("c", 2, 10, 5, "2023-05-01", "2024-01-01", "2024-04-01", True),
        ("c", 3, 10, 5, "2023-05-01", "2024-01-01", "2024-07-01", False),
    ]
    for order in ("2024-01-01 2024-04-01 2024-07-01", "2024-07-01 2024-01-01 2024-04-01"):
        fact = None
        for snapshot in order.split():
            fact = fold_reviews(dumps[snapshot], fact)
        assert rows_of_spark(review_fact(fact)) == expected


def test_orphans_and_their_cause(spark):
    raw = listings(spark, [{"city_slug": "c", "snapshot_date": "s", "id": "7", "price": "$5.00"}, {"city_slug": "c", "snapshot_date": "s", "id": "8", "price": "$50,000"}])
    child = calendar(spark, [{"city_slug": c, "snapshot_date": "s", "listing_id": i} for c, i in [("c", "007"), ("c", "8"), ("c", "8.0"), ("c", "9"), ("c", None), ("d", "7")]])
    found = {(r.child_table, r.city_slug): tuple(r)[3:] for r in listing_references(raw, {"calendar": child, "reviews": child.where("listing_id = '9'")}).collect()}
    assert found == {("calendar", "c"): (4, 3, 2, 1), ("calendar", "d"): (1, 1, 1, 0), ("reviews", "c"): (1, 1, 1, 0)}


def test_retention_of_many_listings_stays_within_its_error(spark):
    quarters = [("2024-01-05", 0, 60_000), ("2024-02-05", 50_000, 80_000), ("2024-05-05", 40_000, 120_000)]
    rows = [spark.range(a, b).select(F.lit("c").alias("city_slug"), F.lit(d).alias("snapshot_date"), "id") for d, a, b in quarters]
    found = K.listing_retention(K.listing_sketches(rows[0].union(rows[1]).union(rows[2]))).first()
    assert (found.from_quarter, found.to_quarter) == ("2024-Q1", "2024-Q2")
    assert abs(found.from_listings - 80_000) < 4_000 and abs(found.to_listings - 80_000) < 4_000 and abs(found.retained - 40_000) < 6_000
