"""The snapshot ledger: append-only transition events replayed into current state.

Events are (seq, city_slug, snapshot_date, status, at), seq increasing in
recording order. Replay rules, last by seq wins whatever the `at` values:
'downloaded' replaces the scope's whole entry; 'uploaded' creates or updates
it; 'processed' and 'complete' are ignored while the scope has no entry.

So an entry starts at the scope's last 'downloaded' event, or, if it was
never downloaded, at its first 'uploaded' event; every later event updates
it. The replay is therefore one grouped aggregate per scope, with no
sequential loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplake.operators.dedup import SCOPE

STATUSES = ["downloaded", "uploaded", "processed", "complete"]
DONE_STATUSES = ["uploaded", "processed", "complete"]
STATE_COLUMNS = [*SCOPE, "status", "downloaded_at", "uploaded_at", "processed_at", "completed_at"]


def ledger_state(events: DataFrame) -> DataFrame:
    """Current status and stage times of every scope with an entry."""
    w = Window.partitionBy(*SCOPE)
    status = F.col("status")
    start = F.coalesce(
        F.max(F.when(status == "downloaded", F.col("seq"))).over(w),
        F.min(F.when(status == "uploaded", F.col("seq"))).over(w),
    )
    live = events.withColumn("_start", start).where(F.col("_start").isNotNull() & (F.col("seq") >= F.col("_start")))

    def last_at(s: str):
        return F.max_by(F.when(status == s, F.col("at")), F.when(status == s, F.col("seq")))

    return live.groupBy(*SCOPE).agg(
        F.max_by("status", "seq").alias("status"),
        last_at("downloaded").alias("downloaded_at"),
        last_at("uploaded").alias("uploaded_at"),
        last_at("processed").alias("processed_at"),
        last_at("complete").alias("completed_at"),
    )


def scope_row_counts(raw: DataFrame) -> DataFrame:
    """Rows per scope of a raw table (aggregated before any join)."""
    return raw.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("raw_rows"))


def select_new_scopes(raw: DataFrame, state: DataFrame) -> DataFrame:
    """Row counts of scopes not yet uploaded, processed or complete.

    The ledger holds one row per scope, so it is far smaller than any data
    table; the anti-join keeps scopes with no entry or still 'downloaded'.
    """
    done = state.where(F.col("status").isin(*DONE_STATUSES)).select(*SCOPE)
    return scope_row_counts(raw).join(done, SCOPE, "left_anti")


def select_scopes_in_state(raw: DataFrame, state: DataFrame, wanted: str) -> DataFrame:
    """Row counts of scopes whose current ledger status equals `wanted`."""
    chosen = state.where(F.col("status") == wanted).select(*SCOPE)
    return scope_row_counts(raw).join(chosen, SCOPE, "left_semi")


def ledger_summary(state: DataFrame) -> DataFrame:
    """Number of scopes currently in each status."""
    return state.groupBy("status").agg(F.count(F.lit(1)).alias("snapshots"))


def next_events(existing: DataFrame, scopes: DataFrame, status: str, at) -> DataFrame:
    """New events for `scopes`, numbered after the highest seq already recorded.

    The highest seq is one number read from the ledger; the new rows (one per
    scope being recorded) are numbered in scope order.
    """
    top = existing.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    w = Window.orderBy(*SCOPE)
    return scopes.select(*SCOPE).select(
        (F.lit(top) + F.row_number().over(w)).cast("long").alias("seq"),
        *SCOPE,
        F.lit(status).alias("status"),
        F.lit(at).cast("timestamp").alias("at"),
    )
