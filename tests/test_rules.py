"""Business rules on small rows built by the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from snaplake.operators import ledger as L
from snaplake.operators import models as M
from snaplake.operators import quality as Qy
from snaplake.operators import star as S
from snaplake.operators.cleaning import LISTING_SPEC, clean_calendar, clean_calendar_prices, clean_listings

LISTING_COLS = ["city_slug", "snapshot_date"] + [c for c, _ in LISTING_SPEC]


def listings(spark, rows):
    full = []
    for r in rows:
        d = {c: None for c in LISTING_COLS}
        d.update(r)
        full.append(tuple(d[c] for c in LISTING_COLS))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in LISTING_COLS))


def calendar(spark, rows):
    cols = ["city_slug", "snapshot_date", "listing_id", "date", "available", "price", "adjusted_price", "minimum_nights", "maximum_nights"]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], ", ".join(f"{c} string" for c in cols))


def test_price_filter_runs_before_dedup(spark):
    raw = listings(spark, [
        {"city_slug": "c", "snapshot_date": "2024-01-01", "id": "1", "price": "$50.00", "last_scraped": "2024-01-01"},
        {"city_slug": "c", "snapshot_date": "2024-01-01", "id": "1", "price": "$20,000.00", "last_scraped": "2024-01-02"},
        {"city_slug": "c", "snapshot_date": "2024-01-01", "id": "2", "price": "N/A"},
        {"city_slug": "c", "snapshot_date": "2024-01-01", "id": None, "price": "$5.00"},
        {"city_slug": "c", "snapshot_date": "2024-01-01", "id": "007", "price": "$5.00", "last_scraped": "2024-01-01"},
        {"city_slug": "c", "snapshot_date": "2024-01-01", "id": "7", "price": "$6.00", "last_scraped": "2024-01-03"},
    ])
    got = {r["id"]: r["price"] for r in clean_listings(raw).collect()}
    assert got == {1: 50.0, 2: None, 7: 6.0}


def test_lower_median_and_reprice_rules(spark):
    cal = clean_calendar(calendar(spark, [
        {"city_slug": "c", "snapshot_date": "s", "listing_id": "1", "date": f"2024-01-0{i + 1}", "available": "t", "price": p}
        for i, p in enumerate(["$10.00", "$20.00", "$30.00", "$40.00"])
    ] + [
        {"city_slug": "c", "snapshot_date": "s", "listing_id": "1", "date": "2024-01-09", "available": "f", "price": "$999.00"},
        {"city_slug": "c", "snapshot_date": "s", "listing_id": "2", "date": "2024-01-01", "available": "f", "price": "$5.00"},
    ]))
    med = {r["listing_id"]: r["price"] for r in S.calendar_median_price(cal).collect()}
    assert med == {1: 20.0}
    lst = clean_listings(listings(spark, [
        {"city_slug": "c", "snapshot_date": "s", "id": "1", "price": "$150.00"},
        {"city_slug": "c", "snapshot_date": "s", "id": "2", "price": "$150.00"},
        {"city_slug": "d", "snapshot_date": "s", "id": "3", "price": "$150.00"},
    ]))
    got = {r["id"]: (r["listing_price"], r["price"]) for r in S.reprice(lst, cal).collect()}
    assert got == {1: (150.0, 20.0), 2: (150.0, None), 3: (150.0, 150.0)}


def test_half_up_means_and_superhost_share(spark):
    rows = [
        ("n", "C", "X", "s", 1, 4.01, 4.0, 10, 1, True, "Entire home/apt"),
        ("n", "C", "X", "s", 2, 4.02, 4.0, 11, 2, False, "Private room"),
        ("n", "C", "X", "s", 3, None, None, None, None, None, "Hotel room"),
    ]
    df = spark.createDataFrame(
        rows,
        "neighbourhood string, city string, country string, snapshot_date string, listing_id bigint, "
        "review_scores_rating double, review_scores_cleanliness double, availability_365 int, number_of_reviews int, "
        "is_superhost boolean, room_type string",
    )
    r = M.mart_neighbourhood_summary(df).first()
    assert (r["total_listings"], r["avg_rating"], r["avg_availability_days"], r["total_reviews"]) == (3, 4.02, 11.0, 3)
    assert (r["superhost_listings"], r["superhost_pct"]) == (1, 33.3)
    assert (r["entire_home_listings"], r["private_room_listings"], r["shared_room_listings"]) == (1, 1, 0)


def test_drop_rate(spark):
    raw = spark.createDataFrame([("a", "s", 1), ("a", "s", 2), ("a", "s", 3)], "city_slug string, snapshot_date string, v int")
    clean = raw.where("v < 3")
    r = Qy.row_count_metrics("t", raw, clean).first()
    assert (r["raw_row_count"], r["clean_row_count"], r["dropped_rows"], r["drop_rate"]) == (3, 2, 1, 0.3333)


def test_ledger_transitions(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 9)]
    events = spark.createDataFrame(
        [
            (1, "a", "s", "processed", t[0]),   # no entry yet: ignored
            (2, "a", "s", "uploaded", t[1]),    # creates the entry
            (3, "a", "s", "complete", t[2]),
            (4, "b", "s", "downloaded", t[0]),
            (5, "b", "s", "uploaded", t[1]),
            (6, "b", "s", "complete", t[3]),
            (7, "b", "s", "downloaded", t[4]),  # a reset clears the other times
            (8, "c", "s", "complete", t[5]),    # never downloaded or uploaded: no entry
        ],
        "seq bigint, city_slug string, snapshot_date string, status string, at timestamp",
    )
    got = {r["city_slug"]: r for r in L.ledger_state(events).collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"]["status"], got["a"]["processed_at"], got["a"]["completed_at"]) == ("complete", None, t[2])
    b = got["b"]
    assert (b["status"], b["downloaded_at"], b["uploaded_at"], b["completed_at"]) == ("downloaded", t[4], None, None)
    summary = {r["status"]: r["snapshots"] for r in L.ledger_summary(L.ledger_state(events)).collect()}
    assert summary == {"complete": 1, "downloaded": 1}


def test_threshold_limits_are_strict(spark):
    metrics = spark.createDataFrame(
        [("drop_rate", "t", "c", "s", 0.02), ("drop_rate", "t", "c", "s2", 0.03), ("rating_completeness_pct", "C", "C", "s", None)],
        "metric string, subject string, scope_city string, snapshot_date string, value double",
    )
    limits = spark.createDataFrame([("drop_rate", 0.02, "above"), ("rating_completeness_pct", 60.0, "below")],
                                   "metric string, limit_value double, direction string")
    got = [(r["snapshot_date"], r["value"]) for r in Qy.threshold_breaches(metrics, limits).collect()]
    assert got == [("s2", 0.03)]


def test_discovery_on_small_pages(spark):
    from snaplake.operators.discovery import discover_snapshots

    # Made-up index pages: repeated links, a malformed date, a city not in the catalogue.
    html = (
        '<a href="https://x.example/aa/bb/cc/2024-03-04/data/listings.csv.gz">l</a>'
        '<a href="https://x.example/aa/bb/cc/2024-03-04/data/calendar.csv.gz">c</a>'
        '<a href="https://x.example/aa/bb/cc/2023-12-04/data/listings.csv.gz">l</a>'
        '<a href="https://x.example/aa/bb/cc/2024-6-5/data/listings.csv.gz">bad</a>'
        '<a href="https://x.example/zz/yy/xx/2024-01-01/data/listings.csv.gz">other</a>'
    )
    pages = spark.createDataFrame([(1, "u", html), (2, "v", 'see "aa/bb/cc/2025-01-02/" too')], "page_id bigint, url string, html string")
    catalog = spark.createDataFrame([("c1", "aa/bb/cc"), ("c2", "dd/ee/ff")], "city_slug string, url_path string")
    got = [(r[0], r[1]) for r in discover_snapshots(pages, catalog).collect()]
    assert got == [("c1", "2023-12-04"), ("c1", "2024-03-04"), ("c1", "2025-01-02")]


def test_ledger_stream_restarts_to_the_batch_state(spark):
    import tempfile

    from snaplake.streaming.ledger_stream import current_state, run_ledger_stream

    t = [dt.datetime(2024, 1, d) for d in range(1, 9)]
    # Made-up events arriving as three files, with a stop and restart after the first.
    files = [
        [(1, "a", "s", "downloaded", t[0]), (2, "a", "s", "uploaded", t[1]), (3, "b", "s", "processed", t[1])],
        [(4, "a", "s", "complete", t[2]), (5, "b", "s", "uploaded", t[3]), (6, "c", "s", "downloaded", t[3])],
        [(7, "a", "s", "downloaded", t[4]), (8, "b", "s", "complete", t[5])],
    ]
    schema = "seq bigint, city_slug string, snapshot_date string, status string, at timestamp"
    root = tempfile.mkdtemp(prefix="ledger-", dir="/tmp")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/events/part={i}")
        if i != 1:
            run_ledger_stream(spark, f"{root}/events", f"{root}/updates", f"{root}/checkpoint")
    streamed = current_state(spark, f"{root}/updates")
    batch = L.ledger_state(spark.createDataFrame([r for f in files for r in f], schema))
    cols = ["city_slug", "snapshot_date", "status", "downloaded_at", "uploaded_at", "processed_at", "completed_at"]
    assert sorted(tuple(r) for r in streamed.select(*cols).collect()) == sorted(tuple(r) for r in batch.select(*cols).collect())


def test_quality_summary_means_leave_nulls_out_and_round_half_up(spark):
    rows = [("s", "a", 4.5, "x", 10, 1), ("s", "a", None, "x", 11, None), ("s", "a", 5.0, None, None, 2), ("s", "b", None, None, None, None)]
    rows += [("t", "a", 1.0, "x", n, 0) for n in [1] + [0] * 19]  # a mean of 0.05
    schema = "snapshot_date string, city string, review_scores_rating double, neighbourhood string, availability_365 int, number_of_reviews int"
    summary = M.dq_metrics_summary(spark.createDataFrame(rows, schema), F.current_timestamp())
    assert {tuple(r)[:2]: tuple(r)[2:-1] for r in summary.collect()} == {
        ("s", "a"): (3, 2, 2, 66.67, 10.5, 1.5), ("s", "b"): (1, 0, 0, 0.0, None, None), ("t", "a"): (20, 20, 20, 100.0, 0.1, 0.0),
    }


def test_calendar_prices_are_those_of_the_whole_rows(spark):
    day = {"city_slug": "c", "snapshot_date": "2025-01-01", "listing_id": "1"}
    raw = calendar(spark, [
        {**day, "date": "2025-02-01", "available": "t", "price": "$9.00", "adjusted_price": "$1.00"},
        {**day, "date": "2025-02-01", "available": "t", "price": "$10.00", "adjusted_price": "$2.00"},
        {**day, "date": "2025-02-01", "available": "t", "price": "$10.00", "adjusted_price": "$1.00"},
        {**day, "date": "2025-02-02", "available": None, "price": "$5.00"},
        {**day, "date": "2025-02-02", "available": "t", "price": None, "minimum_nights": "1"},
    ])
    prices = clean_calendar_prices(raw)
    assert sorted((str(r.date), r.available, r.price) for r in prices.collect()) == [("2025-02-01", True, 10.0), ("2025-02-02", True, None)]
    assert prices.exceptAll(clean_calendar(raw).select(*prices.columns)).count() == 0
