"""Bronze to silver: typed, filtered, deduplicated dump tables.

Each raw table is all text. A cleaning spec names the output columns in order
and how each is parsed; columns not named pass through as text. Rows are
filtered on required keys, then reduced to one whole input row per key within
each scope (city_slug, snapshot_date). Every function takes many scopes at
once: the scope is part of every key.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions import parse as P
from snaplake.operators.dedup import SCOPE, keep_one, text_order

Parser = Callable[[Column], Column]

# Listing columns in source order, each with its parser (None keeps the text).
LISTING_SPEC: list[tuple[str, Parser | None]] = [
    ("id", P.parse_bigint),
    ("name", None),
    ("description", None),
    ("host_id", P.parse_bigint),
    ("host_name", P.blank_to_null),
    ("host_since", P.parse_date),
    ("host_location", None),
    ("host_response_time", None),
    ("host_response_rate", None),
    ("host_acceptance_rate", None),
    ("host_is_superhost", None),
    ("host_total_listings_count", None),
    ("host_has_profile_pic", None),
    ("host_identity_verified", None),
    ("neighbourhood_cleansed", P.title_case),
    ("latitude", None),
    ("longitude", None),
    ("property_type", P.trim_spaces),
    ("room_type", P.trim_spaces),
    ("accommodates", P.parse_int),
    ("bathrooms", P.parse_decimal),
    ("bedrooms", P.parse_int),
    ("beds", P.parse_int),
    ("amenities", None),
    ("price", P.parse_money),
    ("minimum_nights", P.parse_int),
    ("maximum_nights", P.parse_int),
    ("has_availability", P.parse_flag),
    ("availability_30", None),
    ("availability_90", None),
    ("availability_365", None),
    ("number_of_reviews", P.parse_int),
    ("first_review", P.parse_date),
    ("last_review", P.parse_date),
    ("review_scores_rating", P.parse_decimal),
    ("review_scores_cleanliness", P.parse_decimal),
    ("review_scores_location", P.parse_decimal),
    ("instant_bookable", P.parse_flag),
    ("calculated_host_listings_count", None),
    ("license", None),
    ("last_scraped", P.parse_date),
]

CALENDAR_SPEC: list[tuple[str, Parser | None]] = [
    ("listing_id", P.parse_bigint),
    ("date", P.parse_date),
    ("available", P.parse_flag),
    ("price", P.parse_money),
    ("adjusted_price", P.parse_money),
    ("minimum_nights", P.parse_int),
    ("maximum_nights", P.parse_int),
]

# The first columns of the calendar, up to the last one that prices depend on.
CALENDAR_PRICE_COLUMNS = ["listing_id", "date", "available", "price"]

REVIEW_SPEC: list[tuple[str, Parser | None]] = [
    ("listing_id", P.parse_bigint),
    ("id", P.parse_bigint),
    ("date", P.parse_date),
    ("reviewer_id", P.parse_bigint),
    ("reviewer_name", P.trim_spaces),
    ("comments", P.blank_to_null),
]

# Listing prices outside this inclusive range are rejected (calendar prices are not).
PRICE_MIN = 0.0
PRICE_MAX = 10_000.0

# What orders copies of a listing that were scraped on the same day.
LISTING_TIE_BREAK = ["price", "host_id", "neighbourhood_cleansed", "room_type"]

# Columns each cleaning needs in a dump's header.
REQUIRED_COLUMNS = {
    "listings": [
        "id", "price", "accommodates", "bedrooms", "bathrooms", "beds", "minimum_nights",
        "maximum_nights", "number_of_reviews", "review_scores_rating",
        "review_scores_cleanliness", "review_scores_location", "instant_bookable",
        "has_availability", "last_scraped", "host_since", "first_review", "last_review",
        "neighbourhood_cleansed", "room_type", "property_type", "host_name",
    ],
    "calendar": ["listing_id", "date", "available", "price", "adjusted_price", "minimum_nights", "maximum_nights"],
    "reviews": ["id", "listing_id", "date", "reviewer_id", "reviewer_name", "comments"],
}


def run_timestamp(at: _dt.datetime | None = None) -> Column:
    """A fixed audit time for one run, so every table of a run carries the same value."""
    at = at or _dt.datetime.now(_dt.timezone.utc)
    return F.lit(at).cast("timestamp")


def _with_missing(df: DataFrame, spec: Sequence[tuple[str, Parser | None]]) -> DataFrame:
    missing = [c for c, _ in spec if c not in df.columns]
    if missing:
        df = df.withColumns({c: F.lit(None).cast("string") for c in missing})
    return df


def _typed(
    df: DataFrame,
    spec: Sequence[tuple[str, Parser | None]],
    ingested_at: Column,
    parsed: dict[str, str] | None = None,
) -> DataFrame:
    """Final typed projection; `parsed` maps columns already parsed (for filtering
    or ranking before the shuffle) to the helper column holding the value."""
    parsed = parsed or {}
    known = {c for c, _ in spec}
    extra = [c for c in df.columns if c not in known and c not in SCOPE and not c.startswith("_")]
    cols = [F.col(c) for c in SCOPE]
    cols += [
        (F.col(parsed[c]) if c in parsed else fn(F.col(c)) if fn else F.col(c)).alias(c) for c, fn in spec
    ]
    cols += [F.col(c) for c in extra]
    cols.append(ingested_at.alias("_ingested_at"))
    return df.select(*cols)


#: Settle what the ranking columns leave open, so that every branch of a plan keeps the same copy.
SOURCE_ROW = ["_file", "_row"]


def _knows_source_rows(df: DataFrame) -> bool:
    """Whether Spark can say in which file, and where in it, each row stands."""
    hidden = df._jdf.queryExecution().analyzed().metadataOutput()
    return any("row_index" in hidden.apply(i).dataType().simpleString() for i in range(hidden.size()))


def _with_source_row(raw: DataFrame) -> DataFrame:
    """Adds where each row comes from: its Parquet file and position, two narrow columns whatever else is read.

    Rows of other origin, such as CSV, are told apart by a hash of their values.
    """
    if _knows_source_rows(raw):
        return raw.select("*", F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return raw.select("*", F.lit(0).alias("_file"), F.xxhash64(*raw.columns).alias("_row"))


def _listing_candidates(raw: DataFrame) -> DataFrame:
    """Raw listing rows with the parsed values that filtering and ranking need."""
    raw = _with_missing(_with_source_row(raw), LISTING_SPEC)
    return raw.withColumns(
        {
            "_id": P.parse_bigint("id"),
            "_price": P.parse_money("price"),
            "_scraped": P.parse_date("last_scraped"),
        }
    )


def _listing_order() -> list[Column]:
    # Latest scrape wins. A few narrow columns settle ties, so a query that needs
    # two columns doesn't read and sort the descriptions.
    return [F.col("_scraped").desc_nulls_last()] + text_order(LISTING_TIE_BREAK + SOURCE_ROW)


def listing_reject_reason() -> Column:
    """Why the cleaning drops a raw listing row before deduplication (NULL if kept)."""
    price_ok = F.col("_price").isNull() | F.col("_price").between(PRICE_MIN, PRICE_MAX)
    return F.when(F.col("_id").isNull(), F.lit("null_id")).when(~price_ok, F.lit("price_out_of_range"))


def with_reject_reason(raw: DataFrame) -> DataFrame:
    """Raw listing rows with their parsed id as `_id`, and why the cleaning drops them before deduplication."""
    return _listing_candidates(raw).withColumn("reason", listing_reject_reason())


def clean_listings(raw: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Silver listings: typed columns, a required id, prices in range, one row per id.

    The price filter runs before deduplication, so an out-of-range copy never
    wins over a good one; an unparseable price stays as NULL.
    """
    df = _listing_candidates(raw).where(listing_reject_reason().isNull())
    # Ids repeat only as a few stale copies, so no key is hot: rank after the
    # shuffle without a map-side pre-limit (and its sort of every column).
    df = keep_one(df, SCOPE + ["_id"], _listing_order(), map_side_limit=False)
    parsed = {"id": "_id", "price": "_price", "last_scraped": "_scraped"}
    return _typed(df, LISTING_SPEC, ingested_at if ingested_at is not None else run_timestamp(), parsed)


def classify_listing_rows(raw: DataFrame) -> DataFrame:
    """Every raw listing row with the reason it is dropped, or NULL if it survives.

    Reasons in order: 'null_id', 'price_out_of_range', then 'duplicate' for
    rows that pass both filters but lose to another row of the same id. Rows
    failing a filter are labelled without any shuffle; only passing rows are
    ranked, so broken records with no id never pile up in one window.
    """
    df = with_reject_reason(raw)
    rejected = df.where(F.col("reason").isNotNull())
    w = Window.partitionBy(*SCOPE, "_id").orderBy(*_listing_order())
    passing = (
        df.where(F.col("reason").isNull())
        .withColumn("_rank", F.row_number().over(w))
        .withColumn("reason", F.when(F.col("_rank") > 1, F.lit("duplicate")))
        .drop("_rank")
    )
    return rejected.unionByName(passing).drop("_id", "_price", "_scraped", *SOURCE_ROW)


def clean_calendar(raw: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Silver calendar: one row per listing and day within each scope.

    Listing and date are required. A multi-unit listing repeats its days with
    different prices; one whole row per day is kept, the first by raw text.
    """
    # A column that the input lacks is NULL in every row, so it ranks none before another.
    ranking = [c for c, _ in CALENDAR_SPEC if c not in ("listing_id", "date")]
    order = text_order([c for c in ranking if c in raw.columns] or ranking)
    raw = _with_missing(raw, CALENDAR_SPEC)
    df = raw.withColumns({"_listing_id": P.parse_bigint("listing_id"), "_date": P.parse_date("date")})
    df = df.where(F.col("_listing_id").isNotNull() & F.col("_date").isNotNull())
    # A listing's days of one month go to the same task, so that what is later grouped by
    # listing is mostly together, while a listing with very many units still spreads by month.
    df = df.withColumn("_month", F.trunc("_date", "month")).repartition("_listing_id", "_month", *SCOPE)
    # A dump file is read by one task, so rows are sorted only after the shuffle has
    # spread them. The numbers come first: they tell rows apart sooner than the scope.
    df = keep_one(df, ["_listing_id", "_date", *SCOPE, "_month"], order, map_side_limit=False)
    parsed = {"listing_id": "_listing_id", "date": "_date"}
    return _typed(df, CALENDAR_SPEC, ingested_at if ingested_at is not None else run_timestamp(), parsed)


def clean_calendar_prices(raw: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """The silver calendar without adjusted prices and limits of nights, for jobs that need only prices.

    Copies of a day are ranked by availability and price first, so the row that is
    kept has the same ones whether or not the columns after them are read.
    """
    needed = [c for c in raw.columns if c in (*SCOPE, *CALENDAR_PRICE_COLUMNS)]
    return clean_calendar(raw.select(*needed), ingested_at).select(*SCOPE, *CALENDAR_PRICE_COLUMNS)


def clean_reviews(raw: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Silver reviews: one row per review id within each scope; listing id required."""
    raw = _with_missing(_with_source_row(raw), REVIEW_SPEC)
    df = raw.withColumns({"_id": P.parse_bigint("id"), "_listing_id": P.parse_bigint("listing_id")})
    df = df.where(F.col("_id").isNotNull() & F.col("_listing_id").isNotNull())
    order = text_order(["listing_id", "date", "reviewer_id", *SOURCE_ROW])
    df = keep_one(df, SCOPE + ["_id"], order, map_side_limit=False)
    parsed = {"id": "_id", "listing_id": "_listing_id"}
    return _typed(df, REVIEW_SPEC, ingested_at if ingested_at is not None else run_timestamp(), parsed)


CLEANERS = {"listings": clean_listings, "calendar": clean_calendar, "reviews": clean_reviews}
