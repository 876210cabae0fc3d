"""Brings stored marts up to date, scope by scope, as new snapshots reach gold."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.operators import ledger as L
from snaplake.operators import models as M
from snaplake.operators import star as S
from snaplake.operators.cleaning import run_timestamp
from snaplake.operators.dedup import SCOPE
from snaplake.plans.snapshot_reload import load_snapshots
from snaplake.sources.lake import Scope
from snaplake.sources.versions import VersionedTables

MARTS = ["mart_neighbourhood_summary", "mart_host_performance", "dq_metrics_summary"]


def refresh_marts(tables: VersionedTables, scopes: Sequence[Scope]) -> None:
    """Computes the marts of the given scopes from their gold alone and replaces what is stored of them, in one commit."""
    scopes = [tuple(s) for s in scopes]
    current = tables.current()
    gold = {name: tables.read(f"gold_{name}", SCOPE, {s: current.get(f"gold_{name}", {}).get(s) for s in scopes}) for name in ("fact_listings", "dim_property", "dim_host", "dim_location", "dim_date")}
    if gold["fact_listings"] is None:
        return
    # A dimension can be empty where no listing of these scopes names a host, a place or a date.
    cities = tables.spark.createDataFrame([], "city_slug string, city_name string, country string")
    empty = S.build_star(tables.read("silver_listings", SCOPE).where("false"), None, cities)
    gold = {name: rows if rows is not None else empty[name] for name, rows in gold.items()}
    # The marts group by the city's name; with its slug in front they stay apart by scope.
    fact = gold["fact_listings"].withColumn("city", F.concat_ws("/", "city_slug", "city"))
    staged = M.staging_models({**gold, "fact_listings": fact})
    enriched = M.int_listing_enriched(staged["stg_fact_listings"], staged["stg_dim_property"], staged["stg_dim_host"], staged["stg_dim_location"])
    marts = [M.mart_neighbourhood_summary(enriched), M.mart_host_performance(enriched), M.dq_metrics_summary(staged["stg_fact_listings"], run_timestamp())]
    changes = {}
    for name, rows in zip(MARTS, marts, strict=True):
        rows = rows.withColumns({"city_slug": F.substring_index("city", "/", 1), "city": F.expr("substring(city, instr(city, '/') + 1)")})
        changes[name] = tables.stage(name, rows, SCOPE, scopes)
    tables.commit(changes)


def refresh_from_ledger(tables: VersionedTables, events_path: str, listings: DataFrame, calendar: DataFrame, catalog: DataFrame) -> list[Scope]:
    """Takes the scopes that the ledger has as uploaded through gold and into the marts, and returns them.

    They are recorded as complete once all marts are stored. A run that stopped
    before left them pending, so the next one does them again; a run without
    pending scopes writes nothing. A pending scope that gives no listings stays pending.
    """
    spark = tables.spark
    state = L.ledger_state(spark.read.parquet(events_path)).where("status = 'uploaded'")
    pending = sorted((r[0], r[1]) for r in state.select(*SCOPE).collect())
    if not pending:
        return []
    load_snapshots(tables, listings, calendar, catalog, pending, keep_history="history_open" in tables.current())
    refresh_marts(tables, pending)
    done = [s for s in pending if s in tables.current().get("silver_listings", {})]
    if done:
        scopes = spark.createDataFrame(done, "city_slug string, snapshot_date string")
        events = spark.read.parquet(events_path)
        L.next_events(events, scopes, "complete", dt.datetime.now(dt.timezone.utc)).coalesce(1).write.mode("append").parquet(events_path)
    return done


def stored_mart_rows(tables: VersionedTables, refreshed: Sequence[Scope]) -> DataFrame:
    """For each mart and scope with listings: whether it is among the refreshed, and how many rows the mart stores."""
    spark, new = tables.spark, {tuple(s) for s in refreshed}
    scopes = [(m, *s, s in new) for m in MARTS for s in tables.current().get("silver_listings", {})]
    wanted = spark.createDataFrame(scopes, "model string, city_slug string, snapshot_date string, refreshed boolean")
    for name in MARTS:
        rows = tables.read(name, SCOPE)
        if rows is not None:
            counts = rows.groupBy(*SCOPE).agg(F.count("*").alias(f"_{name}")).withColumn("model", F.lit(name))
            wanted = wanted.join(counts, ["model", *SCOPE], "left")
    stored = [F.col(f"_{name}") for name in MARTS if f"_{name}" in wanted.columns]
    return wanted.select("model", *SCOPE, "refreshed", F.coalesce(*stored, F.lit(0)).cast("long").alias("row_count"))
