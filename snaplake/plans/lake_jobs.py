"""Lake jobs: landing, bronze to silver, silver to gold, warehouse models, incremental runs.

A lake lives under one root folder:

    <root>/bronze/<table>/city_slug=C/snapshot_date=D/*.csv.gz
    <root>/silver/<table>/city_slug=C/snapshot_date=D/*.parquet
    <root>/gold/<table>/city_slug=C/snapshot_date=D/*.parquet
    <root>/quality/<metric>/...      <root>/warehouse/<model>/
    <root>/history/v<N>/             <root>/ledger/events/

Every write replaces only the scopes it processes, so a rerun or a restart
after a failure gives the same tables; ledger events are appended only after
the writes they record have succeeded.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.operators import history as H
from snaplake.operators import ledger as L
from snaplake.operators import models as M
from snaplake.operators import quality as Qy
from snaplake.operators import star as S
from snaplake.operators.cleaning import CLEANERS, REQUIRED_COLUMNS, run_timestamp
from snaplake.operators.dedup import SCOPE
from snaplake.runtime import run_folder
from snaplake.sources.dumps import file_scope, land_dumps, list_dump_files, scan_dumps
from snaplake.sources.lake import Scope, read_scopes, scope_filter, write_scopes
from snaplake.sources.tables import read_raw, read_table

log = logging.getLogger(__name__)

TABLES = ["listings", "calendar", "reviews"]
GOLD_TABLES = ["dim_date", "dim_host", "dim_location", "dim_property", "fact_listings"]


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


# ---------------------------------------------------------------- bronze


def land_bronze(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Lands every raw table as headered CSV under <root>/bronze/<table>/<scope>/."""
    reports = []
    for table in TABLES:
        report = land_dumps(read_raw(spark, tables_dir, table), f"{root}/bronze/{table}")
        reports.append(report.select(F.lit(table).alias("table_name"), *SCOPE, "row_count"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def land_bronze_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands the raw dumps in a new lake folder and reports rows per landed scope."""
    return land_bronze(spark, tables_dir, run_folder(spark, "lake"))


# ---------------------------------------------------------------- silver


def bronze_to_silver(
    table: str,
    bronze: DataFrame,
    headers: DataFrame,
    root: str,
    scopes: Sequence[Scope] | None = None,
    run_ts=None,
) -> DataFrame:
    """Cleans one bronze table into silver for the given scopes and records quality.

    Before cleaning, each landed file's header is checked: the required columns
    it lacks, if any, and drift against the city's previous snapshot
    are recorded under <root>/quality. Row counts per scope go to <root>/quality/row_counts.
    Returns the silver table read back from the lake.
    """
    spark = bronze.sparkSession
    file_name = f"{table}.csv.gz"
    heads = headers.where(F.col("file_name") == file_name)
    if scopes:
        heads_now = heads.where(scope_filter(scopes))
        bronze = bronze.where(scope_filter(scopes))
    else:
        heads_now = heads
    # A column that a file lacks reads as NULL for its rows; each file's gaps are
    # recorded, complete files included, and are not treated as fatal.
    write_scopes(Qy.missing_columns_by_file(heads_now, table, REQUIRED_COLUMNS[table]), f"{root}/quality/missing_columns/{table}", scopes)
    drift = Qy.schema_drift(heads)
    if scopes:
        drift = drift.where(scope_filter(scopes))
    write_scopes(drift.withColumn("table_name", F.lit(table)), f"{root}/quality/schema_drift/{table}", scopes)

    silver = CLEANERS[table](bronze, run_ts if run_ts is not None else run_timestamp())
    silver_path = f"{root}/silver/{table}"
    write_scopes(silver, silver_path, scopes)
    stored = read_scopes(spark, silver_path, silver.schema, scopes)
    metrics = Qy.row_count_metrics(table, bronze, stored).withColumnRenamed("city", "city_slug")
    write_scopes(metrics, f"{root}/quality/row_counts/{table}", scopes)
    return stored


def recorded_headers(headers: DataFrame, table: str) -> dict[Scope, list[str]]:
    """The header of each landed file of a table, as recorded when it landed; one row per file comes to the driver."""
    files = headers.where(F.col("file_name") == f"{table}.csv.gz").select(*SCOPE, "header").collect()
    return {(r.city_slug, r.snapshot_date): r.header.split(",") for r in files}


def clean_landed_dumps(spark: SparkSession, folder: str, headers: DataFrame, root: str, scopes: Sequence[Scope] | None = None) -> DataFrame:
    """Turns landed dump files (<folder>/<table>/<scope>/) into silver, and reports what each scope and table gave.

    Files cannot be split while they are CSV, so each is parsed once, into
    <root>/parsed; cleaning and counting read that. `status` is 'written', or
    'no file' where a table has no file in a scope that others have landed for.
    rows_read counts the records of the file, rows_written the silver rows.
    """
    run_ts, reports = run_timestamp(), []
    wanted = headers.select(*SCOPE).distinct()
    wanted = wanted.where(scope_filter(scopes)) if scopes else wanted
    for table in TABLES:
        files = [f for f in list_dump_files(spark, f"{folder}/{table}") if not scopes or file_scope(f) in set(scopes)]
        landed = sorted({file_scope(f) for f in files})
        found = spark.createDataFrame(landed, "city_slug string, snapshot_date string").withColumn("status", F.lit("written"))
        report = wanted.join(found, SCOPE, "left")
        counts = {"raw_row_count": "rows_read", "clean_row_count": "rows_written"}
        if files:
            raw = scan_dumps(spark, folder, files, recorded_headers(headers, table))
            # The task that parses a file also stores it: Parquet can be split later, so no row moves here.
            write_scopes(raw, f"{root}/parsed/{table}", landed, rebalance=False)
            parsed = read_scopes(spark, f"{root}/parsed/{table}", raw.schema, landed)
            bronze_to_silver(table, parsed, headers, root, landed, run_ts)
            stored = spark.read.parquet(f"{root}/quality/row_counts/{table}").withColumn("snapshot_date", F.col("snapshot_date").cast("string"))
            report = report.join(stored.select(*SCOPE, *counts), SCOPE, "left")
        else:
            report = report.withColumns({c: F.lit(None).cast("long") for c in counts})
        status = F.coalesce("status", F.lit("no file")).alias("status")
        reports.append(report.select(*SCOPE, F.lit(table).alias("table_name"), status, *[F.when(F.col("status").isNotNull(), F.coalesce(c, F.lit(0))).otherwise(0).cast("long").alias(n) for c, n in counts.items()]))
    return reduce(DataFrame.unionByName, reports)


def dq_missing_columns_by_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleans every table into a new lake and returns what it recorded of each file's required columns."""
    root = run_folder(spark, "lake")
    headers, records = read_table(spark, tables_dir, "dump_headers"), []
    for table in TABLES:
        bronze_to_silver(table, read_raw(spark, tables_dir, table), headers, root)
        stored = spark.read.parquet(f"{root}/quality/missing_columns/{table}")
        records.append(stored.select("city_slug", F.col("snapshot_date").cast("string").alias("snapshot_date"), "table_name", "missing_columns", "missing_count"))
    return reduce(DataFrame.unionByName, records)


def silver_job(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Lands a raw table as dump files in a new lake, cleans the files, and returns the silver rows."""
    root = run_folder(spark, "lake")
    folder = f"{root}/bronze/{table}"
    land_dumps(read_raw(spark, tables_dir, table), folder)
    return bronze_to_silver(table, scan_dumps(spark, folder), read_table(spark, tables_dir, "dump_headers"), root)


def bronze_to_silver_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_job(spark, tables_dir, "listings")


def bronze_to_silver_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_job(spark, tables_dir, "calendar")


def bronze_to_silver_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_job(spark, tables_dir, "reviews")


# ---------------------------------------------------------------- gold


def silver_to_gold(
    spark: SparkSession,
    root: str,
    listings: DataFrame,
    calendar: DataFrame | None,
    catalog: DataFrame,
    scopes: Sequence[Scope] | None = None,
) -> dict[str, DataFrame]:
    """Builds and writes the five gold tables for the given scopes.

    Calendar medians are aggregated before they meet the listings, and the
    repriced listings feed both the property dimension and the fact, so they
    are persisted for the duration of the writes. Scopes without silver
    listings are skipped and logged.
    """
    if scopes:
        have = {(r[0], r[1]) for r in listings.select(*SCOPE).distinct().collect()}
        skipped = [s for s in scopes if s not in have]
        scopes = [s for s in scopes if s in have]
    elif calendar is not None:
        # Over all scopes: a calendar without listings in its scope builds nothing.
        orphan = calendar.select(*SCOPE).distinct().join(listings.select(*SCOPE).distinct(), SCOPE, "left_anti")
        skipped = [(r[0], r[1]) for r in orphan.collect()]
    else:
        skipped = []
    for city, date in skipped:
        log.warning("skipping %s/%s: no silver listings", city, date)
    repriced = S.reprice(listings, calendar).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        star = {
            "dim_date": S.dim_date(listings),
            "dim_host": S.dim_host(listings),
            "dim_location": S.dim_location(listings, catalog),
            "dim_property": S.dim_property(repriced),
            "fact_listings": S.fact_listings(repriced, catalog),
        }
        out = {}
        for name, df in star.items():
            write_scopes(df, f"{root}/gold/{name}", scopes)
            out[name] = read_scopes(spark, f"{root}/gold/{name}", df.schema, scopes)
    finally:
        repriced.unpersist()
    return out


def silver_to_gold_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the gold star for every scope into a new lake and returns the fact."""
    root = run_folder(spark, "lake")
    ts = run_timestamp()
    listings = bronze_to_silver("listings", read_raw(spark, tables_dir, "listings"), read_table(spark, tables_dir, "dump_headers"), root, run_ts=ts)
    calendar = bronze_to_silver("calendar", read_raw(spark, tables_dir, "calendar"), read_table(spark, tables_dir, "dump_headers"), root, run_ts=ts)
    gold = silver_to_gold(spark, root, listings, calendar, read_table(spark, tables_dir, "city_catalog"))
    return gold["fact_listings"].select(*M.STG_FACT_COLUMNS[:10], "price", *M.STG_FACT_COLUMNS[10:])


# ---------------------------------------------------------------- warehouse


def gold_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The gold tables of a lake, read with string scope columns."""
    out = {}
    for name in GOLD_TABLES:
        df = spark.read.parquet(f"{root}/gold/{name}")
        out[name] = read_scopes(spark, f"{root}/gold/{name}", df.schema)
    return out


def publish(spark: SparkSession, root: str, measured_at=None) -> dict[str, str]:
    """Publishes the warehouse: gold as named sources, models as views or tables.

    Gold sources and the staging and enriched views are SQL views over the
    lake paths, re-resolved on every query, so they reflect gold changes
    without republishing. Marts and the quality summary are materialised and
    replaced whole. Returns each published name with its kind.
    """
    for name in GOLD_TABLES:
        path = f"{root}/gold/{name}"
        # Partition discovery would type snapshot_date as a date; the view keeps
        # the scope columns as text, like every other table of the lake.
        cols = ", ".join(
            f"CAST(`{c}` AS STRING) AS `{c}`" if c in SCOPE else f"`{c}`" for c in spark.read.parquet(path).columns
        )
        spark.sql(f"CREATE OR REPLACE TEMP VIEW gold_{name} AS SELECT {cols} FROM parquet.`{path}`")
    kinds = {}
    for name, sql in M.STAGING_VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {sql}")
        kinds[name] = "view"
    spark.sql(f"CREATE OR REPLACE TEMP VIEW int_listing_enriched AS {M.ENRICHED_VIEW_SQL}")
    kinds["int_listing_enriched"] = "view"
    tables = {
        "mart_neighbourhood_summary": M.mart_neighbourhood_summary(spark.table("int_listing_enriched")),
        "mart_host_performance": M.mart_host_performance(spark.table("int_listing_enriched")),
        "dq_metrics_summary": M.dq_metrics_summary(
            spark.table("stg_fact_listings"), measured_at if measured_at is not None else run_timestamp()
        ),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").option("path", f"{root}/warehouse/{name}").saveAsTable(name)
        kinds[name] = "view" if spark.catalog.getTable(name).isTemporary else "table"
    return kinds


def publish_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes every model of a freshly built lake; one row per model with its row count."""
    root = run_folder(spark, "lake")
    build_gold(spark, tables_dir, root)
    kinds = publish(spark, root)
    frames = [
        spark.sql(f"SELECT '{name}' AS name, '{kind}' AS kind, count(*) AS rows FROM {name}")
        for name, kind in kinds.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_gold(spark: SparkSession, tables_dir: str, root: str, scopes: Sequence[Scope] | None = None) -> dict[str, DataFrame]:
    ts = run_timestamp()
    headers = read_table(spark, tables_dir, "dump_headers")
    silver = {
        t: bronze_to_silver(t, read_raw(spark, tables_dir, t), headers, root, scopes, ts) for t in TABLES
    }
    return silver_to_gold(spark, root, silver["listings"], silver["calendar"], read_table(spark, tables_dir, "city_catalog"), scopes)


def update_history(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Applies the newest snapshot date to the property history, written to a new version folder.

    The history before the newest date is built from all older rows, then the
    newest rows are merged in; each version goes to its own folder.
    """
    newest = rows.agg(F.max("snapshot_date")).first()[0]
    base = f"{root}/history"
    older = rows.where(F.col("snapshot_date") < newest)
    v0 = f"{base}/v{_now():%Y%m%d%H%M%S%f}-base"
    H.scd2_history(older).write.parquet(v0)
    merged = H.apply_snapshots(spark.read.parquet(v0), older, rows.where(F.col("snapshot_date") == newest))
    v1 = f"{base}/v{_now():%Y%m%d%H%M%S%f}"
    merged.write.parquet(v1)
    return spark.read.parquet(v1)


def _latest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest version folder (by name) under a history folder, if any."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    names = sorted(
        st.getPath().getName() for st in fs.listStatus(p)
        if st.isDirectory() and st.getPath().getName().startswith("v")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    )
    return f"{folder}/{names[-1]}" if names else None


def advance_history(spark: SparkSession, root: str, rows: DataFrame, scopes: Sequence[Scope]) -> DataFrame:
    """Applies the rows of this run's scopes to the latest history version.

    Only listings present in those scopes are touched; a listing that gets a
    snapshot older than one already applied is rebuilt from all its rows. The
    result is written as a new version folder (only complete versions, with a
    _SUCCESS marker, are ever read back), never over the version it read.
    """
    folder = f"{root}/history"
    latest = _latest_version(spark, folder)
    new_rows = rows.where(scope_filter(scopes))
    applied = rows.where(~scope_filter(scopes))
    if latest is None:
        history = spark.createDataFrame([], H.scd2_history(rows).schema)
    else:
        history = spark.read.parquet(latest)
    out = f"{folder}/v{_now():%Y%m%d%H%M%S%f}"
    H.apply_snapshots(history, applied, new_rows, sorted({date for _, date in scopes})).write.parquet(out)
    return spark.read.parquet(out)


def warehouse_models_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds gold, publishes the models, updates history and runs the fourteen data tests."""
    root = run_folder(spark, "lake")
    build_gold(spark, tables_dir, root)
    publish(spark, root)
    update_history(spark, root, spark.table("stg_dim_property"))
    models = {name: spark.table(name) for name in ["stg_fact_listings", "stg_dim_property", "stg_dim_host", "stg_dim_location"]}
    return Qy.data_tests(models)


# ---------------------------------------------------------------- scopes


def read_snapshot_scope(
    spark: SparkSession, tables_dir: str, scopes: Sequence[Scope] = (("old_kessel", "2024-09-11"), ("cael_mara", "2024-09-08"))
) -> DataFrame:
    """Silver listings of some scopes with their calendar day counts, pruned to those scopes.

    The scope predicate is applied to the raw scans (cleaning is per scope,
    so filtering first changes nothing) and reaches the Parquet reader as a
    pushed filter. calendar_days is NULL where the scope has no calendar.
    """
    ts = run_timestamp()
    listings = CLEANERS["listings"](read_raw(spark, tables_dir, "listings").where(scope_filter(scopes)), ts)
    calendar = CLEANERS["calendar"](read_raw(spark, tables_dir, "calendar").where(scope_filter(scopes)), ts)
    days = calendar.groupBy(*SCOPE, F.col("listing_id").alias("id")).agg(F.count(F.lit(1)).alias("_days"))
    out = listings.select(*SCOPE, "id").join(days, SCOPE + ["id"], "left").join(S.calendar_scopes(calendar), SCOPE, "left")
    return out.select(
        *SCOPE, "id",
        F.when(F.col("_has_calendar"), F.coalesce("_days", F.lit(0))).cast("long").alias("calendar_days"),
    )


# ---------------------------------------------------------------- incremental


def pending_scopes(state: DataFrame, headers: DataFrame) -> list[Scope]:
    """Scopes whose ledger status is uploaded or processed and whose listings file landed."""
    landed = headers.where(F.col("file_name") == "listings.csv.gz").select(*SCOPE).distinct()
    todo = state.where(F.col("status").isin("uploaded", "processed")).select(*SCOPE).join(landed, SCOPE, "left_semi")
    return sorted((r[0], r[1]) for r in todo.collect())


def run_incremental(spark: SparkSession, tables_dir: str, root: str, stop_after: str | None = None, dumps: str | None = None) -> DataFrame:
    """One incremental run over a lake: transform pending scopes, then record progress.

    With `dumps`, the folder where dump files land, only the files of pending
    scopes are read; without it the raw tables of `tables_dir` are.

    The ledger at <root>/ledger/events starts as a copy of the given events.
    Pending scopes go through silver and gold; then 'processed' is appended.
    Models and the history are rebuilt from all gold (so an older snapshot
    arriving late is placed correctly), then 'complete' is appended. A run
    stopped part-way leaves its scopes pending, and the next run redoes them;
    every write replaces whole scopes, so nothing is duplicated. `stop_after`
    ('silver' or 'processed') simulates such a stop.
    """
    events_path = f"{root}/ledger/events"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(events_path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        read_table(spark, tables_dir, "ledger_events").write.parquet(events_path)
    events = spark.read.parquet(events_path)
    headers = read_table(spark, tables_dir, "dump_headers")
    scopes = pending_scopes(L.ledger_state(events), headers)
    if scopes:
        ts = run_timestamp()
        if dumps:
            clean_landed_dumps(spark, dumps, headers, root, scopes)
            silver = {t: read_scopes(spark, f"{root}/silver/{t}", spark.read.parquet(f"{root}/silver/{t}").schema, scopes) for t in TABLES}
        else:
            silver = {t: bronze_to_silver(t, read_raw(spark, tables_dir, t), headers, root, scopes, ts) for t in TABLES}
        if stop_after == "silver":
            return L.ledger_state(spark.read.parquet(events_path)).select(*L.STATE_COLUMNS)
        silver_to_gold(spark, root, silver["listings"], silver["calendar"], read_table(spark, tables_dir, "city_catalog"), scopes)
        # A scope that gave no listings was skipped and stays pending.
        done = silver["listings"].select(*SCOPE).distinct().join(spark.createDataFrame(scopes, "city_slug string, snapshot_date string"), SCOPE, "left_semi")
        L.next_events(spark.read.parquet(events_path), done, "processed", _now()).write.mode("append").parquet(events_path)
        if stop_after == "processed":
            return L.ledger_state(spark.read.parquet(events_path)).select(*L.STATE_COLUMNS)
        publish(spark, root)
        advance_history(spark, root, spark.table("stg_dim_property"), scopes)
        L.next_events(spark.read.parquet(events_path), done, "complete", _now()).write.mode("append").parquet(events_path)
    return L.ledger_state(spark.read.parquet(events_path)).select(*L.STATE_COLUMNS)


def incremental_lake_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental run into a new lake; returns the ledger state afterwards."""
    return run_incremental(spark, tables_dir, run_folder(spark, "lake"))
