"""Data quality: row-count metrics, null rates, data tests, schema drift and breaches.

Every check is a grouped aggregate: one pass per table, partial aggregation
on the map side, results as rows (never as driver-side counters), so checks
run over any number of scopes at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions import parse as P
from snaplake.operators import cleaning as C
from snaplake.operators.dedup import SCOPE


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- row counts


def row_count_metrics(table: str, raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Raw, clean and dropped rows and drop rate (4 places) per scope of the raw table."""
    r = raw.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("raw_row_count"))
    c = clean.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("clean_row_count"))
    out = r.join(c, SCOPE, "left").withColumn("clean_row_count", F.coalesce("clean_row_count", F.lit(0)).cast("long"))
    out = out.withColumn("dropped_rows", F.col("raw_row_count") - F.col("clean_row_count"))
    return out.select(
        F.col("city_slug").alias("city"),
        "snapshot_date",
        F.lit(table).alias("table"),
        "raw_row_count",
        "clean_row_count",
        "dropped_rows",
        F.coalesce(P.half_up_ratio("dropped_rows", "raw_row_count", 4), F.lit(0.0)).alias("drop_rate"),
    )


# ---------------------------------------------------------------- null rates


def null_rates(table: str, silver: DataFrame, skip: Sequence[str] = ("_ingested_at",)) -> DataFrame:
    """Null rate of every column per scope, from one aggregate and an unpivot."""
    cols = [c for c in silver.columns if c not in SCOPE and c not in skip]
    agg = silver.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in cols]
    )
    long = agg.unpivot(
        [*SCOPE, "_rows"], [f"_n_{c}" for c in cols], "column_name", "null_rows"
    )
    return long.select(
        F.lit(table).alias("table_name"),
        *SCOPE,
        F.regexp_replace("column_name", "^_n_", "").alias("column_name"),
        F.col("_rows").alias("rows"),
        F.col("null_rows").cast("long").alias("null_rows"),
        (F.col("null_rows") / F.col("_rows")).alias("null_rate"),
    )


# ---------------------------------------------------------------- data tests

# The fourteen data tests on the staging models: (kind, model, column).
NOT_NULL_TESTS = [
    ("stg_fact_listings", "fact_key"),
    ("stg_fact_listings", "listing_id"),
    ("stg_fact_listings", "neighbourhood"),
    ("stg_dim_property", "property_key"),
    ("stg_dim_property", "listing_id"),
    ("stg_dim_host", "host_key"),
    ("stg_dim_host", "host_id"),
    ("stg_dim_location", "location_key"),
    ("stg_dim_location", "neighbourhood"),
]
UNIQUE_TESTS = [
    ("stg_fact_listings", "fact_key"),
    ("stg_dim_property", "property_key"),
    ("stg_dim_host", "host_key"),
    ("stg_dim_location", "location_key"),
]
ACCEPTED_VALUES_TESTS = [("stg_dim_property", "price_tier", P.PRICE_TIERS)]


def not_null_checks(models: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and NULL rows per scope for each not-null test; one aggregate per model."""
    frames = []
    for model in dict.fromkeys(m for m, _ in NOT_NULL_TESTS):
        cols = [c for m, c in NOT_NULL_TESTS if m == model]
        agg = models[model].groupBy(*SCOPE).agg(
            F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        long = agg.unpivot([*SCOPE, "rows"], cols, "column_name", "null_rows")
        frames.append(
            long.select(
                F.lit(model).alias("model"), "column_name", *SCOPE, "rows", F.col("null_rows").cast("long").alias("null_rows")
            )
        )
    return _union_all(frames)


def unique_checks(models: Mapping[str, DataFrame]) -> DataFrame:
    """Key values repeated within a scope, with their number of occurrences."""
    frames = []
    for model, col in UNIQUE_TESTS:
        dup = (
            models[model].where(F.col(col).isNotNull())
            .groupBy(*SCOPE, col)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where("occurrences > 1")
        )
        frames.append(
            dup.select(
                F.lit(model).alias("model"), F.lit(col).alias("column_name"), *SCOPE,
                F.col(col).cast("string").alias("value"), "occurrences",
            )
        )
    return _union_all(frames)


def accepted_values_check(model: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Values outside the accepted list per scope (NULL passes), with their row counts."""
    c = F.col(column)
    return (
        model.where(c.isNotNull() & ~c.isin(*accepted))
        .groupBy(*SCOPE, c.alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def data_tests(models: Mapping[str, DataFrame]) -> DataFrame:
    """One row per data test, always fourteen: failures and whether it passed.

    Each failure count is a global aggregate (one row even over no input), so
    a test that finds nothing still reports 0.
    """
    frames = []

    def row(kind: str, model: str, col: str, failures: Column, src: DataFrame) -> DataFrame:
        agg = src.agg(F.coalesce(failures, F.lit(0)).cast("long").alias("failures"))
        return agg.select(
            F.lit(f"{kind}_{model}_{col}").alias("test_name"), F.lit(model).alias("model"),
            F.lit(col).alias("column_name"), F.lit(kind).alias("kind"), "failures",
            (F.col("failures") == 0).alias("passed"),
        )

    for model, col in NOT_NULL_TESTS:
        frames.append(row("not_null", model, col, F.count_if(F.col(col).isNull()), models[model]))
    for model, col in UNIQUE_TESTS:
        dup = models[model].where(F.col(col).isNotNull()).groupBy(*SCOPE, col).count().where("count > 1")
        frames.append(row("unique", model, col, F.count(F.lit(1)), dup))
    for model, col, accepted in ACCEPTED_VALUES_TESTS:
        c = F.col(col)
        frames.append(row("accepted_values", model, col, F.count_if(c.isNotNull() & ~c.isin(*accepted)), models[model]))
    return _union_all(frames)


def listing_references(listings: DataFrame, children: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of child tables whose listing is missing from the same scope's silver listings, and why.

    Takes raw tables. One grouping by scope and listing brings together how many
    child rows name the listing, whether the dump has it, and whether a row of it
    passes the cleaning; so nothing is joined, and a listing with a tenth of all
    rows is counted before the shuffle. `dropped_listings` are orphans that the dump has.
    """
    zero, has_id = F.lit(0).cast("long"), F.col("listing_id").isNotNull()
    checked = C.with_reject_reason(listings).select(*SCOPE, F.col("_id").alias("listing_id"), (F.col("reason").isNull()).cast("int").alias("state"))
    rows = checked.where(has_id).select(*SCOPE, "listing_id", "state", *[zero.alias(t) for t in children])
    for table, child in children.items():
        own = [(F.lit(1).cast("long") if t == table else zero).alias(t) for t in children]
        rows = rows.unionByName(child.select(*SCOPE, P.parse_bigint("listing_id").alias("listing_id"), F.lit(None).cast("int").alias("state"), *own).where(has_id))
    # state: 1 for a silver listing, 0 for one that the cleaning dropped, NULL for one not in the dump.
    by_listing = rows.groupBy(*SCOPE, "listing_id").agg(F.max("state").alias("state"), *[F.sum(t).alias(t) for t in children])
    long = by_listing.unpivot([*SCOPE, "listing_id", "state"], list(children), "child_table", "n").where("n > 0")
    orphan = ~F.coalesce(F.col("state") == 1, F.lit(False))
    return long.groupBy("child_table", *SCOPE).agg(
        F.sum("n").alias("child_rows"), F.coalesce(F.sum(F.when(orphan, F.col("n"))), zero).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_listings"), F.count_if(F.col("state") == 0).alias("dropped_listings"),
    )


# ---------------------------------------------------------------- headers


def header_columns(headers: DataFrame) -> DataFrame:
    """One row per landed file and header column, with its position (copies collapsed)."""
    files = headers.select("city_slug", "snapshot_date", "file_name", "header").dropDuplicates(
        ["city_slug", "snapshot_date", "file_name"]
    )
    return files.select(
        "city_slug", "snapshot_date", "file_name",
        F.posexplode(F.split("header", ",")).alias("position", "column_name"),
    )


def schema_drift(headers: DataFrame) -> DataFrame:
    """Columns added or removed against the same file of the city's previous snapshot.

    Only column names are compared: order alone is not drift, and every raw
    column is text, so no type change can be reported.
    """
    from pyspark.sql import Window

    files = headers.select("city_slug", "file_name", "snapshot_date").distinct()
    w = Window.partitionBy("city_slug", "file_name").orderBy("snapshot_date")
    pairs = files.withColumn("previous_snapshot_date", F.lag("snapshot_date").over(w)).where(
        F.col("previous_snapshot_date").isNotNull()
    )
    cols = header_columns(headers).select("city_slug", "file_name", "snapshot_date", "column_name").distinct()
    cur = pairs.join(cols, ["city_slug", "file_name", "snapshot_date"])
    prev = pairs.join(
        cols.withColumnRenamed("snapshot_date", "previous_snapshot_date"),
        ["city_slug", "file_name", "previous_snapshot_date"],
    )
    keys = ["city_slug", "file_name", "snapshot_date", "previous_snapshot_date", "column_name"]
    added = cur.join(prev, keys, "left_anti").withColumn("change", F.lit("added"))
    removed = prev.join(cur, keys, "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed).select(*keys, "change")


def missing_required_columns(
    spark: SparkSession, headers: DataFrame, required: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Every required column absent from a landed file's header.

    The requirement list is a small fixed table keyed by file name, joined by
    equality (broadcast), then anti-joined with the header's own columns.
    """
    spec = spark.createDataFrame(
        [(f"{table}.csv.gz", col) for table, cols in required.items() for col in cols],
        "file_name string, column_name string",
    )
    files = headers.select("city_slug", "snapshot_date", "file_name").distinct()
    need = files.join(F.broadcast(spec), "file_name")
    have = header_columns(headers).select("city_slug", "snapshot_date", "file_name", "column_name")
    return need.join(have, ["city_slug", "snapshot_date", "file_name", "column_name"], "left_anti").select(
        "city_slug", "snapshot_date", "file_name", "column_name"
    )


def missing_columns_by_file(headers: DataFrame, table: str, required: Sequence[str]) -> DataFrame:
    """One row per landed file of a table with the required columns that its header lacks, none included."""
    lacking = F.array_except(F.array(*[F.lit(c) for c in sorted(required)]), F.split("header", ","))
    files = headers.where(F.col("file_name") == f"{table}.csv.gz").dropDuplicates(SCOPE)
    return files.select(*SCOPE, F.lit(table).alias("table_name"), lacking.alias("missing_columns"), F.size(lacking).alias("missing_count"))


# ---------------------------------------------------------------- publication


def judge_snapshots(landed: DataFrame, earlier: DataFrame | None = None, max_drop_rate: float = 0.05, min_share: float = 0.5) -> DataFrame:
    """Per snapshot, its silver rows and the reasons that speak against publishing it, none for a good one.

    `landed` has a row for each snapshot with raw_rows, silver_rows and lacks_column.
    A snapshot must not lack a required column, drop more than `max_drop_rate` of
    its rows, or have less than `min_share` of the listings of the city's latest
    published one before it. `earlier` holds results of earlier calls, which stand.
    """
    dropped = (F.col("raw_rows") - F.col("silver_rows")) / F.col("raw_rows") > max_drop_rate
    own = F.array_compact(F.array(F.when(dropped, "drop rate"), F.when(F.col("lacks_column"), "missing column")))
    rows = landed.select(*SCOPE, "silver_rows", own.alias("reasons"), F.lit(False).alias("stands"))
    if earlier is not None:
        known = earlier.select(*SCOPE, "silver_rows", "reasons", F.lit(True).alias("stands"))
        rows = rows.join(known, SCOPE, "left_anti").unionByName(known)

    # Each verdict depends on those before it, so a city's few snapshots are folded in order.
    def fold(state: Column, x: Column) -> Column:
        few = ~x["stands"] & F.coalesce(x["silver_rows"] < min_share * state["published_rows"], F.lit(False))
        reasons = F.concat(x["reasons"], F.when(few, F.array(F.lit("too few listings"))).otherwise(F.array().cast("array<string>")))
        verdict = F.struct(x["snapshot_date"].alias("snapshot_date"), x["silver_rows"].alias("silver_rows"), reasons.alias("reasons"))
        published = F.when(F.size(reasons) == 0, x["silver_rows"]).otherwise(state["published_rows"])
        return F.struct(published.alias("published_rows"), F.concat(state["verdicts"], F.array(verdict)).alias("verdicts"))

    start = F.expr("named_struct('published_rows', CAST(NULL AS BIGINT), 'verdicts', CAST(array() AS array<struct<snapshot_date: string, silver_rows: bigint, reasons: array<string>>>))")
    in_order = F.sort_array(F.collect_list(F.struct("snapshot_date", "silver_rows", "reasons", "stands")))
    cities = rows.groupBy("city_slug").agg(in_order.alias("snapshots"))
    return cities.select("city_slug", F.inline(F.aggregate("snapshots", start, fold)["verdicts"]))


# ---------------------------------------------------------------- breaches


def threshold_breaches(metrics: DataFrame, limits: DataFrame) -> DataFrame:
    """Metric rows beyond caller-given limits, as rows instead of alerts.

    metrics: (metric, subject, scope_city, snapshot_date, value). limits:
    (metric, limit_value, direction) with direction 'above' or 'below'; a value
    equal to its limit is no breach, and NULL values are skipped. The limits
    table has one row per metric kind, so it is broadcast.
    """
    m = metrics.where(F.col("value").isNotNull()).join(F.broadcast(limits), "metric")
    breach = ((F.col("direction") == "above") & (F.col("value") > F.col("limit_value"))) | (
        (F.col("direction") == "below") & (F.col("value") < F.col("limit_value"))
    )
    return m.where(breach).select("metric", "subject", "scope_city", "snapshot_date", "value", "limit_value")
