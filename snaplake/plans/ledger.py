"""Ledger and discovery jobs: current registry state, pending scopes, offered dates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from snaplake.operators import discovery as D
from snaplake.operators import ledger as L
from snaplake.runtime import run_folder
from snaplake.sources.tables import read_raw, read_table

# The status whose scopes the pending-selection job returns.
PENDING_STATUS = "uploaded"


def ledger_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.ledger_state(read_table(spark, tables_dir, "ledger_events")).select(*L.STATE_COLUMNS)


def ledger_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.ledger_summary(ledger_state(spark, tables_dir))


def select_new_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.select_new_scopes(read_raw(spark, tables_dir, "listings"), ledger_state(spark, tables_dir))


def select_pending_snapshots(spark: SparkSession, tables_dir: str, status: str = PENDING_STATUS) -> DataFrame:
    return L.select_scopes_in_state(read_raw(spark, tables_dir, "listings"), ledger_state(spark, tables_dir), status)


def discover_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.discover_snapshots(read_table(spark, tables_dir, "index_pages"), read_table(spark, tables_dir, "city_catalog"))


def snapshot_discovery_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offered snapshots not yet uploaded, processed or complete, recorded as downloaded.

    The offered-but-not-done scopes are appended to a copy of the ledger as
    'downloaded' events (the fetch itself is outside Spark); the result lists
    those scopes in ascending order.
    """
    events = read_table(spark, tables_dir, "ledger_events")
    state = L.ledger_state(events)
    offered = D.offered_dates(read_table(spark, tables_dir, "index_pages"), read_table(spark, tables_dir, "city_catalog"))
    done = state.where(state.status.isin(*L.DONE_STATUSES)).select("city_slug", "snapshot_date")
    todo = offered.join(done, ["city_slug", "snapshot_date"], "left_anti")
    folder = run_folder(spark, "ledger") + "/events"
    events.write.parquet(folder)
    at = _dt.datetime.now(_dt.timezone.utc)
    L.next_events(spark.read.parquet(folder), todo, "downloaded", at).write.mode("append").parquet(folder)
    recorded = spark.read.parquet(folder).where("status = 'downloaded'").select("city_slug", "snapshot_date")
    return todo.join(recorded.distinct(), ["city_slug", "snapshot_date"], "left_semi").orderBy("city_slug", "snapshot_date")
