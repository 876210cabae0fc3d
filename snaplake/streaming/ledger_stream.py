"""Registry state maintained from a stream of ledger events.

Per-scope state lives in Spark's state store (in the checkpoint), updated by
applyInPandasWithState: each micro-batch hands a scope's new events to a
small function that applies them in seq order with the ledger rules. Every
batch's changed states are written to their own folder (overwritten when a
batch is replayed), and the current state is the latest row per scope.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from snaplake.operators.dedup import SCOPE
from snaplake.operators.ledger import STATE_COLUMNS

EVENT_SCHEMA = "seq bigint, city_slug string, snapshot_date string, status string, at timestamp"
OUTPUT_SCHEMA = (
    "city_slug string, snapshot_date string, status string, downloaded_at timestamp, "
    "uploaded_at timestamp, processed_at timestamp, completed_at timestamp, last_seq bigint"
)
STATE_SCHEMA = (
    "status string, downloaded_at timestamp, uploaded_at timestamp, processed_at timestamp, "
    "completed_at timestamp, last_seq bigint"
)
_TIME_OF = {"downloaded": "downloaded_at", "uploaded": "uploaded_at", "processed": "processed_at", "complete": "completed_at"}


def apply_events(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Applies one scope's new events, in seq order, to its kept entry."""
    entry = dict(zip(["status", "downloaded_at", "uploaded_at", "processed_at", "completed_at", "last_seq"], state.get)) if state.exists else None
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    events = pd.concat(frames).sort_values("seq")
    for ev in events.itertuples(index=False):
        if entry is not None and entry["last_seq"] is not None and ev.seq <= entry["last_seq"]:
            continue  # already applied before a restart
        if ev.status == "downloaded":
            entry = {"status": "downloaded", "downloaded_at": ev.at, "uploaded_at": None, "processed_at": None, "completed_at": None}
        elif ev.status == "uploaded":
            entry = entry or {"status": None, "downloaded_at": None, "uploaded_at": None, "processed_at": None, "completed_at": None}
            entry.update(status="uploaded", uploaded_at=ev.at)
        elif ev.status in ("processed", "complete") and entry is not None and entry.get("status") is not None:
            entry.update({"status": ev.status, _TIME_OF[ev.status]: ev.at})
        if entry is not None:
            entry["last_seq"] = ev.seq
    if entry is None:
        return
    state.update(tuple(entry[c] for c in ["status", "downloaded_at", "uploaded_at", "processed_at", "completed_at", "last_seq"]))
    yield pd.DataFrame([{"city_slug": key[0], "snapshot_date": key[1], **entry}])


def run_ledger_stream(
    spark: SparkSession, events_folder: str, updates_path: str, checkpoint: str, max_files_per_trigger: int = 1
) -> None:
    """Applies every not yet seen events file to the kept state, then stops."""
    events = (
        spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(events_folder)
    )
    states = events.groupBy(*SCOPE).applyInPandasWithState(
        apply_events, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{updates_path}/batch_id={batch_id}")

    query = (
        states.writeStream.outputMode("update").foreachBatch(sink)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def current_state(spark: SparkSession, updates_path: str) -> DataFrame:
    """The latest kept state of each scope across all written batches."""
    updates = spark.read.parquet(updates_path)
    latest = updates.groupBy(*SCOPE).agg(F.max_by(F.struct(*STATE_COLUMNS[2:]), "batch_id").alias("s"))
    return latest.select(*SCOPE, "s.*")
