"""Property history jobs: full build, periodic merge, per-date fold and late arrivals.

Each step of an iterative job is written to its own new folder under the
shared checkpoint root and read back before the next step, so lineage stays
short, a lost executor never forces a replay of earlier steps, and a step
never overwrites its own input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.operators import history as H
from snaplake.plans.models import staged
from snaplake.runtime import run_folder
from snaplake.sources.lake import scope_filter
from snaplake.sources.tables import read_table

# Date of the property history's point-in-time view.
AS_OF_DATE = "2024-10-01"
# Snapshots dated on or after this day form the newest quarter applied by the merge job.
NEWEST_QUARTER_FROM = "2025-03-01"


def property_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged property rows of every scope, the input of the history."""
    return staged(spark, tables_dir)["stg_dim_property"]


def _write_version(spark: SparkSession, history: DataFrame, folder: str) -> DataFrame:
    history.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def scd2_property_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.scd2_history(property_rows(spark, tables_dir))


def host_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each host's superhost flag and response and acceptance rates changed over the snapshots."""
    history = H.host_history(staged(spark, tables_dir)["stg_dim_host"])
    return history.select(
        "scd_id", "host_key", "host_id", "host_name", "host_since", "host_location", "host_response_time", "is_superhost",
        "host_response_rate_pct", "host_acceptance_rate_pct", "host_total_listings_count", "snapshot_date", "valid_from", "valid_to",
    )


def host_as_of(spark: SparkSession, tables_dir: str, at: str = AS_OF_DATE) -> DataFrame:
    """Every host's attributes as they stood on a date; hosts first seen later are left out."""
    return H.as_of(host_history(spark, tables_dir), F.lit(at).cast("date"))


def scd2_merge_snapshot(spark: SparkSession, tables_dir: str, since: str = NEWEST_QUARTER_FROM) -> DataFrame:
    """History of the older snapshots, then the newest quarter merged into it.

    The existing history and the merged one are written to two new folders;
    the merge reads one and writes the other.
    """
    base = run_folder(spark, "history-merge")
    # Stored once, for the merge reads them in several branches.
    rows = _write_version(spark, property_rows(spark, tables_dir), f"{base}/rows")
    older = rows.where(F.col("snapshot_date") < since)
    newest = rows.where(F.col("snapshot_date") >= since)
    existing = _write_version(spark, H.scd2_history(older), f"{base}/v0")
    return _write_version(spark, H.apply_snapshots(existing, older, newest), f"{base}/v1")


def scd2_as_of_point(spark: SparkSession, tables_dir: str, at: str = AS_OF_DATE) -> DataFrame:
    hist = scd2_property_history(spark, tables_dir)
    return H.as_of(hist, F.lit(at).cast("date")).select(
        "scd_id", "listing_id", "property_type", "room_type", "accommodates", "bedrooms", "price_tier",
        "valid_from", "valid_to",
    )


def facts_with_property_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = staged(spark, tables_dir)
    return H.facts_with_version(stg["stg_fact_listings"], H.scd2_history(stg["stg_dim_property"]))


def scd2_incremental_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History built by applying each snapshot date in turn, as a periodic merge would.

    The list of snapshot dates (a few per quarter) is the only thing brought
    to the driver; each step's history is written to a new folder.
    """
    rows = property_rows(spark, tables_dir)
    base = run_folder(spark, "history-fold")
    rows_path = f"{base}/rows"
    rows.write.parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    dates = [r[0] for r in rows.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    history = spark.createDataFrame([], H.scd2_history(rows).schema)
    for i, d in enumerate(dates):
        # Dates go strictly upwards, so no step can hold a late snapshot: the
        # late-arrival check (an aggregate over all applied rows) is skipped.
        step = H.apply_snapshots(history, None, rows.where(F.col("snapshot_date") == d))
        history = _write_version(spark, step, f"{base}/step={i:04d}")
    return history


def landing_batches(spark: SparkSession, tables_dir: str) -> list[list[tuple[str, str]]]:
    """Scopes grouped into batches in the order their listings files landed.

    A new batch starts when a scope is dated at or before a snapshot already
    applied: such a late scope is applied on its own so it is detected and
    its listings are rebuilt.
    """
    headers = read_table(spark, tables_dir, "dump_headers").where(F.col("file_name") == "listings.csv.gz")
    landed = headers.groupBy("city_slug", "snapshot_date").agg(F.min("landed_at").alias("landed_at"))
    order = [(r[0], r[1]) for r in landed.orderBy("landed_at", "city_slug", "snapshot_date").collect()]
    batches: list[list[tuple[str, str]]] = []
    newest = None
    for scope in order:
        late = newest is not None and scope[1] <= newest
        if late or not batches:
            batches.append([scope])
        else:
            batches[-1].append(scope)
        if late:
            batches.append([])
        newest = scope[1] if newest is None or scope[1] > newest else newest
    return [b for b in batches if b]


def rebuild_history_after_late_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History kept correct while snapshots land out of date order.

    Batches are applied in landing order; a listing that receives a snapshot
    older than one already applied is rebuilt from all of its rows. Each
    batch's history goes to a new folder, and a pointer table records which
    folder is current.
    """
    rows_all = property_rows(spark, tables_dir)
    base = run_folder(spark, "history-landing")
    rows_path = f"{base}/rows"
    rows_all.write.parquet(rows_path)
    rows_all = spark.read.parquet(rows_path)
    history = spark.createDataFrame([], H.scd2_history(rows_all).schema)
    applied: list[tuple[str, str]] = []
    for i, batch in enumerate(landing_batches(spark, tables_dir)):
        applied_rows = rows_all.where(scope_filter(applied)) if applied else None
        step = H.apply_snapshots(history, applied_rows, rows_all.where(scope_filter(batch)))
        folder = f"{base}/history/v{i:04d}"
        history = _write_version(spark, step, folder)
        spark.createDataFrame([(folder,)], "current string").write.mode("overwrite").json(f"{base}/current")
        applied += batch
    return history
