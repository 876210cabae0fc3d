"""Deterministic deduplication within a scope."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCOPE = ["city_slug", "snapshot_date"]


def keep_one(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], map_side_limit: bool = True
) -> DataFrame:
    """Keeps the first row of each key group by `order`, whole.

    With map_side_limit, the filtered row_number is planned as a
    WindowGroupLimit: each map task keeps only its best row per key before the
    shuffle, so a key repeated many times (a busy host) ships at most one row
    per task. That costs a sort of the map output. Where keys are nearly unique
    and no key is hot (calendar days), map_side_limit=False skips the map-side
    sort: the rank test is written as (rank - 1) = 0, which Spark does not turn
    into a group limit, and rows are ranked only after the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_keep_rank", F.row_number().over(w))
    first = (F.col("_keep_rank") == 1) if map_side_limit else ((F.col("_keep_rank") - 1) == 0)
    return ranked.where(first).drop("_keep_rank")


def text_order(columns: Sequence[str]) -> list[Column]:
    """Ascending order on raw text columns with NULLs last: a total tie-break."""
    return [F.col(c).asc_nulls_last() for c in columns]
