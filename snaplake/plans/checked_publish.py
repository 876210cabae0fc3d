"""The quality gate before gold: judges landed snapshots and publishes only those that pass.

Gold, marts and property history hold published snapshots alone. The silver rows
of the others wait in quarantine tables, beside a stored verdict for every snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.operators import quality as Q
from snaplake.operators.cleaning import REQUIRED_COLUMNS, clean_calendar, clean_listings, run_timestamp
from snaplake.operators.dedup import SCOPE
from snaplake.plans.mart_refresh import refresh_marts
from snaplake.plans.snapshot_reload import load_snapshots
from snaplake.runtime import run_folder
from snaplake.sources.lake import scope_filter
from snaplake.sources.tables import read_raw, read_table
from snaplake.sources.versions import VersionedTables

VERDICTS = "snapshot_verdicts"


def publish_checked(tables: VersionedTables, listings: DataFrame, calendar: DataFrame, catalog: DataFrame, headers: DataFrame) -> None:
    """Judges the snapshots in `listings` that have no verdict yet, and loads those that pass.

    Verdicts are stored last, so a run that stopped before is done again with the
    same result. Where every snapshot has its verdict, nothing is written.
    """
    spark, current = tables.spark, tables.current()
    judged = current.get(VERDICTS, {})
    # One row for each snapshot, here and below.
    new = sorted(s for s in map(tuple, listings.select(*SCOPE).distinct().collect()) if s not in judged)
    if not new:
        return
    raw = listings.where(scope_filter(new))
    cleaned = tables.stage("silver_listings", clean_listings(raw, run_timestamp()), SCOPE, new)
    silver = tables.read("silver_listings", SCOPE, cleaned)

    sizes = raw.groupBy(*SCOPE).agg(F.count("*").alias("raw_rows"))
    kept = (raw.where("false") if silver is None else silver).groupBy(*SCOPE).agg(F.count("*").alias("silver_rows"))
    lacking = Q.missing_required_columns(spark, headers, REQUIRED_COLUMNS).select(*SCOPE, F.lit(True).alias("lacks_column")).distinct()
    landed = sizes.join(kept, SCOPE, "left").join(lacking, SCOPE, "left").fillna({"silver_rows": 0, "lacks_column": False})
    earlier = tables.read(VERDICTS, SCOPE)
    verdicts = [(*s, r.silver_rows, r.reasons) for r in Q.judge_snapshots(landed, earlier).collect() if (s := (r.city_slug, r.snapshot_date)) in set(new)]

    passed = [v[:2] for v in verdicts if not v[3]]
    held = [v[:2] for v in verdicts if v[3]]
    if passed:
        load_snapshots(tables, listings, calendar, catalog, passed, silver_listings={s: cleaned[s] for s in passed})
        refresh_marts(tables, passed)
    changes = {}
    if held:
        aside = tables.read("silver_listings", SCOPE, {s: cleaned[s] for s in held})
        if aside is not None:
            changes["quarantine_listings"] = tables.stage("quarantine_listings", aside, SCOPE, held)
        changes["quarantine_calendar"] = tables.stage("quarantine_calendar", clean_calendar(calendar.where(scope_filter(held)), run_timestamp()), SCOPE, held)
    rows = spark.createDataFrame(verdicts, "city_slug string, snapshot_date string, silver_rows long, reasons array<string>")
    changes[VERDICTS] = tables.stage(VERDICTS, rows, SCOPE)
    tables.commit(changes)


def verdict_report(tables: VersionedTables) -> DataFrame | None:
    """Every judged snapshot: whether it is published, what holds it back, and its rows in the listing fact."""
    verdicts, fact = tables.read(VERDICTS, SCOPE), tables.read("gold_fact_listings", SCOPE)
    if verdicts is None:
        return None
    facts = (verdicts.where("false") if fact is None else fact).groupBy(*SCOPE).agg(F.count("*").alias("fact_rows"))
    published = (F.size("reasons") == 0).alias("published")
    return verdicts.join(facts, SCOPE, "left").select(*SCOPE, published, "reasons", F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"))


def publish_checked_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes all landed snapshots that pass the gate, and reports the verdict on each."""
    tables = VersionedTables(spark, run_folder(spark, "checked-lake"))
    publish_checked(
        tables, read_raw(spark, tables_dir, "listings"), read_raw(spark, tables_dir, "calendar"),
        read_table(spark, tables_dir, "city_catalog"), read_table(spark, tables_dir, "dump_headers"),
    )
    report = verdict_report(tables)
    empty = "city_slug string, snapshot_date string, published boolean, reasons array<string>, fact_rows long"
    return spark.createDataFrame([], empty) if report is None else report
