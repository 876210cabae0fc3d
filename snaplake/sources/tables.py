"""Access to the input tables of a lake folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = {"listings": "raw_listings", "calendar": "raw_calendar", "reviews": "raw_reviews"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, e.g. 'raw_listings' or 'city_catalog', read from `tables_dir`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A raw dump table ('listings', 'calendar' or 'reviews'), all columns text."""
    return read_table(spark, tables_dir, RAW_TABLES[table])
