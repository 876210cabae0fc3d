"""Partitioned lake tables: scope-level overwrite and scope-pruned reads.

Tables are laid out as <path>/city_slug=C/snapshot_date=D/. Writing replaces
exactly the scopes being written (dynamic partition overwrite), and a scope
whose new result is empty is cleared through a static-partition INSERT
OVERWRITE, so stale files of a rerun never survive and other scopes are never
touched. Reads give partition columns an explicit string type and filter on
them, so Spark prunes whole folders before opening any file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from snaplake.operators.dedup import SCOPE

Scope = tuple[str, str]


def scope_filter(scopes: Iterable[Scope]):
    """A predicate on the partition columns selecting the given scopes.

    Three flat membership tests, however many scopes there are. The first two
    reach the file scan; the third tells apart pairs that both of them admit.
    """
    scopes = sorted(set(scopes))
    cities, dates = (sorted(set(x)) for x in zip(*scopes)) if scopes else ([], [])
    pairs = F.concat_ws("/", "city_slug", "snapshot_date").isin([f"{city}/{date}" for city, date in scopes])
    return F.col("city_slug").isin(cities) & F.col("snapshot_date").isin(dates) & pairs


def with_string_scope(schema: StructType) -> StructType:
    """The table schema with the scope columns typed as strings (no date inference)."""
    fields = [f for f in schema.fields if f.name not in SCOPE]
    return StructType(fields + [StructField(c, StringType()) for c in SCOPE])


def _scopes_with_files(spark: SparkSession, path: str) -> list[Scope]:
    """The scopes that hold data files, by one listing of the table's folders."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/city_slug=*/snapshot_date=*/[^_.]*")
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p) or []
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    folders = {tuple(str(x.getPath().getParent()).rsplit("/", 2)[1:]) for x in found}
    return sorted((unescape(city.partition("=")[2]), unescape(date.partition("=")[2])) for city, date in folders)


def _quote(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clear_scopes(spark: SparkSession, path: str, schema: StructType, scopes: Sequence[Scope], fmt: str = "parquet") -> None:
    """Empties the given scopes of a partitioned table with a static partition overwrite.

    A temporary external table is declared over the path (dropping it keeps
    the data), and each scope is overwritten with no rows: Spark itself
    replaces that partition folder, leaving every other scope as it was. Scopes
    without old files, as most are, cost nothing.
    """
    scopes = [(city, date) for city, date in _scopes_with_files(spark, path) if (city, date) in set(scopes)]
    if not scopes:
        return
    table = f"snaplake_scopes_{uuid.uuid4().hex}"
    data_cols = [f for f in schema.fields if f.name not in SCOPE]
    cols_sql = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in data_cols)
    spark.sql(
        f"CREATE TABLE {table} ({cols_sql}, city_slug string, snapshot_date string) USING {fmt} "
        f"PARTITIONED BY (city_slug, snapshot_date) LOCATION {_quote(path)}"
    )
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        for city, date in scopes:
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (city_slug={_quote(city)}, snapshot_date={_quote(date)}) "
                f"SELECT {nulls} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


@contextmanager
def files_side_by_side(spark: SparkSession, count: int = 8) -> Iterator[None]:
    """Lets a write task keep the files of a few scopes open at once, so that it need not
    sort all its rows by scope first. A task with more scopes than that sorts the rest."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(count))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_scopes(
    df: DataFrame,
    path: str,
    scopes: Sequence[Scope] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    rebalance: bool = True,
) -> list[Scope]:
    """Replaces the scopes of a partitioned table with the rows of df.

    Scopes present in df are replaced by dynamic partition overwrite. Scopes
    listed in `scopes` but absent from df are cleared. The set of written
    scopes is observed during the write itself (no second pass over df) and
    returned.
    """
    obs = Observation(f"scopes_{uuid.uuid4().hex}")
    if rebalance:
        # Cluster rows by scope before writing, so each scope gets a few
        # well-sized files rather than one file per upstream task; adaptive
        # execution splits a scope too large for one task and merges small ones.
        df = df.hint("rebalance", *SCOPE)
    observed = df.observe(obs, F.collect_set(F.struct(*SCOPE)).alias("scopes"))
    writer = observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*SCOPE)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    with files_side_by_side(df.sparkSession):
        writer.format(fmt).save(path)
    written = [(r["city_slug"], r["snapshot_date"]) for r in (obs.get.get("scopes") or [])]
    if scopes:
        empty = [s for s in scopes if s not in set(written)]
        clear_scopes(df.sparkSession, path, df.schema, empty, fmt)
    return written


def read_scopes(
    spark: SparkSession, path: str, schema: StructType, scopes: Sequence[Scope] | None = None
) -> DataFrame:
    """A partitioned table, optionally pruned to some scopes by partition filter."""
    df = spark.read.schema(with_string_scope(schema)).option("basePath", path).parquet(path)
    return df.where(scope_filter(scopes)) if scopes else df
