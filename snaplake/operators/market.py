"""How supply and demand move: bookings between calendars, amenities beside prices, listings that stay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions import parse as P
from snaplake.operators.dedup import SCOPE

#: Calendar days that one bitmap holds.
WORD_DAYS = 64
#: 2 to this power is how many ids a retention sketch keeps; the error is about one over the root of it.
SKETCH_SIZE = 14


# ---------------------------------------------------------------- bookings


def calendar_bitmaps(calendar: DataFrame) -> DataFrame:
    """Raw calendar rows as bitmaps: per scope, listing and 64 days, which are open and which taken.

    A day is open if any of its rows is available, and taken if none is and at
    least one is not. Rows add up by a bitwise OR before they are shuffled, so
    repeated rows change nothing, and the many units of one listing cost no more
    than a few rows a task.
    """
    day = F.datediff(P.parse_date("date"), F.lit("1970-01-01").cast("date"))
    rows = calendar.select(*SCOPE, P.parse_bigint("listing_id").alias("listing_id"), day.alias("day"), P.parse_flag("available").alias("available"))
    rows = rows.where(F.col("listing_id").isNotNull() & F.col("day").isNotNull())
    bit = F.expr(f"shiftleft(1L, pmod(day, {WORD_DAYS}))")
    words = rows.groupBy(*SCOPE, "listing_id", F.floor(F.col("day") / WORD_DAYS).alias("word")).agg(
        F.bit_or(F.when(F.col("available"), bit).otherwise(0)).alias("open"),
        F.bit_or(F.when(~F.col("available"), bit).otherwise(0)).alias("closed"),
    )
    return words.select(*SCOPE, "listing_id", "word", "open", F.col("closed").bitwiseAND(F.bitwise_not("open")).alias("taken"))


def booking_pickup(calendar: DataFrame) -> DataFrame:
    """Per scope and listing: days known now and in the city's previous calendar, days newly taken, and days reopened.

    Only a listing that the previous calendar holds too is compared; a city's
    first calendar gives no rows.
    """
    words = calendar_bitmaps(calendar)
    by_city = Window.partitionBy("city_slug").orderBy("snapshot_date")
    # One row for each calendar that landed.
    previous = words.select(*SCOPE).distinct().withColumn("previous_snapshot_date", F.lag("snapshot_date").over(by_city))
    by_word = Window.partitionBy("city_slug", "listing_id", "word").orderBy("snapshot_date")
    before = F.lag(F.struct("snapshot_date", "open", "taken")).over(by_word)
    both = words.withColumn("before", before).join(previous, SCOPE).where(F.col("before.snapshot_date") == F.col("previous_snapshot_date"))

    def days(then: str, now: str) -> Column:
        return F.sum(F.bit_count(F.col(f"before.{then}").bitwiseAND(F.col(now)))).cast("long")

    known = F.bit_count(F.col("before.open").bitwiseOR(F.col("before.taken")).bitwiseAND(F.col("open").bitwiseOR(F.col("taken"))))
    found = both.groupBy(*SCOPE, "listing_id", "previous_snapshot_date").agg(
        F.sum(known).cast("long").alias("days_compared"), days("open", "taken").alias("newly_taken"), days("taken", "open").alias("reopened")
    )
    return found.where("days_compared > 0")


# ---------------------------------------------------------------- price index


def price_index(medians: DataFrame, scopes: DataFrame) -> DataFrame:
    """Per scope, how prices moved since the city's previous scope, over listings priced in both, and the chained index.

    `medians` has a price for each scope and listing, `scopes` a row for each scope
    with a calendar. The change is a geometric mean, in which each listing weighs
    the same. A city starts at 100; where no listing matches, the index stays.
    """
    by_city = Window.partitionBy("city_slug").orderBy("snapshot_date")
    scopes = scopes.withColumn("previous_snapshot_date", F.lag("snapshot_date").over(by_city))
    before = F.lag(F.struct("snapshot_date", "price")).over(Window.partitionBy("city_slug", "listing_id").orderBy("snapshot_date"))
    both = medians.where("price > 0").withColumn("before", before).select(*SCOPE, F.col("before.snapshot_date").alias("previous_snapshot_date"), F.ln(F.col("price") / F.col("before.price")).alias("moved"))
    moves = both.groupBy(*SCOPE, "previous_snapshot_date").agg(F.count("*").alias("matched"), F.exp(F.avg("moved")).alias("price_change"))
    found = scopes.join(moves, [*SCOPE, "previous_snapshot_date"], "left")
    chained = F.product(F.coalesce("price_change", F.lit(1.0))).over(by_city)
    return found.select(*SCOPE, "previous_snapshot_date", F.coalesce("matched", F.lit(0)).cast("long").alias("matched_listings"), "price_change", (100 * chained).alias("price_index"))


# ---------------------------------------------------------------- expected price

#: What narrows down which listings are alike, from the widest group to the narrowest.
LIKENESS = ["city_slug", "room_type", "accommodates", "neighbourhood"]


def expected_prices(listings: DataFrame, prior: float = 15.0) -> DataFrame:
    """The rows with `expected_price`: what other listings with the same attributes cost.

    Groups of like listings, each within the one before, give geometric means. The
    mean of a group counts as much as it has prices, that of the wider group as
    `prior` more. A listing's own prices of all snapshots are taken out of every
    group, so it is never judged by itself. NULL attributes form groups too.
    `listings` is read once for each group, so it should be a stored table.
    """
    known = F.when(F.col("price") > 0, F.ln("price"))
    rows = listings.withColumn("_log", known)
    # A listing has one row for each snapshot at most.
    own = F.collect_list(F.struct(*LIKENESS[1:], "_log")).over(Window.partitionBy("city_slug", "listing_id"))
    found, estimate = rows.withColumn("_own", own), F.lit(None).cast("double")
    for depth in range(1, len(LIKENESS) + 1):
        keys = LIKENESS[:depth]
        groups = rows.where("_log IS NOT NULL").groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.sum("_log").alias("_sum"), F.count("*").alias("_count"))
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        found = found.join(groups, same, "left").drop(*[f"_{k}" for k in keys])
        alike = lambda x: reduce(lambda a, b: a & b, [x[k].eqNullSafe(F.col(k)) for k in keys[1:]], x["_log"].isNotNull())
        mine = F.transform(F.filter("_own", alike), lambda x: x["_log"])
        others = F.coalesce("_count", F.lit(0)) - F.size(mine)
        total = F.col("_sum") - F.aggregate(mine, F.lit(0.0), lambda a, x: a + x)
        wider = F.lit(prior) if depth > 1 else F.lit(0.0)
        level = F.when(others > 0, (total + wider * F.coalesce(estimate, F.lit(0.0))) / (others + wider)).otherwise(estimate)
        found = found.withColumn("_estimate", level).drop("_sum", "_count")
        estimate = F.col("_estimate")
    return found.withColumn("expected_price", F.exp("_estimate")).drop("_own", "_log", "_estimate")


# ---------------------------------------------------------------- amenities


def amenity_prices(properties: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per scope and amenity: listings that offer it, their share, and their median price beside the scope's.

    Amenities are the text of a JSON array; other text means none, and a name
    repeated within a listing counts once. Medians come from mergeable quantile
    sketches, so an amenity that nearly every listing has fills no task. They
    are observed prices within a rank error of one in `accuracy`.
    """
    names = F.array_distinct(F.filter(F.from_json("amenities", "array<string>"), lambda x: x.isNotNull()))
    median = F.percentile_approx("price", 0.5, accuracy)
    offered = properties.select(*SCOPE, "price", F.explode(names).alias("amenity"))
    by_name = offered.groupBy(*SCOPE, "amenity").agg(F.count("*").alias("listings"), median.alias("median_price"))
    by_scope = properties.groupBy(*SCOPE).agg(F.count("*").alias("_all"), median.alias("scope_median_price"))
    found = by_name.join(by_scope, SCOPE)
    return found.select(*SCOPE, "amenity", "listings", (F.col("listings") / F.col("_all")).alias("share"), "median_price", "scope_median_price")


# ---------------------------------------------------------------- retention


def listing_sketches(listings: DataFrame) -> DataFrame:
    """One theta sketch of the listing ids of each scope, of bounded size however many listings there are."""
    return listings.groupBy(*SCOPE).agg(F.theta_sketch_agg("id", SKETCH_SIZE).alias("sketch"))


def listing_retention(sketches: DataFrame) -> DataFrame:
    """For any two quarters of a city, how many listings of the earlier one the later one still has.

    Quarters are compared by their sketches alone. Counts are exact up to some
    16,000 listings in two quarters together, and within 3 % of that number beyond.
    """
    day = F.to_date("snapshot_date")
    quarter = F.concat_ws("-Q", F.year(day), F.quarter(day))
    quarters = sketches.groupBy("city_slug", quarter.alias("quarter")).agg(F.theta_union_agg("sketch", SKETCH_SIZE).alias("sketch"))
    quarters = quarters.withColumn("listings", F.theta_sketch_estimate("sketch"))
    pairs = quarters.alias("a").join(quarters.alias("b"), (F.col("a.city_slug") == F.col("b.city_slug")) & (F.col("a.quarter") < F.col("b.quarter")))
    shared = F.theta_sketch_estimate(F.theta_intersection("a.sketch", "b.sketch"))
    found = pairs.select(
        "a.city_slug", F.col("a.quarter").alias("from_quarter"), F.col("b.quarter").alias("to_quarter"), F.col("a.listings").alias("from_listings"),
        F.col("b.listings").alias("to_listings"), F.least(shared, "a.listings", "b.listings").alias("retained"),
    )
    return found.withColumn("retention_rate", F.col("retained") / F.col("from_listings"))
