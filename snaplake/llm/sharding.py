"""Shuffles a corpus into shards with a two-pass external shuffle.

Pass one scatters records uniformly over buckets that fit in memory, by a seeded
hash. Pass two shuffles each bucket with Fisher-Yates. The buckets, one after
the other, are one random order of all records; shards are equal slices of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplake.sources.tables import read_table

#: Buckets whose rows are counted together before the groups are put in order.
GROUP_BUCKETS = 1024


def _bytes(field: T.StructField) -> Column:
    """About how much room a column takes in a row."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        value = value.cast("string")
    elif not isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.lit(8)
    return F.coalesce(F.octet_length(value), F.lit(0)) + 16


def _starts(scattered: DataFrame) -> DataFrame:
    """Where each bucket begins in the whole order, summed up within groups of buckets and then over the groups."""
    before = lambda window: F.coalesce(F.sum("rows").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = scattered.groupBy("bucket").agg(F.count("*").alias("rows")).withColumn("group", F.floor(F.col("bucket") / GROUP_BUCKETS))
    # One row for each group.
    groups = sizes.groupBy("group").agg(F.sum("rows").alias("rows")).select("group", before(Window.orderBy("group")).alias("group_begin"))
    within = sizes.select("bucket", "group", before(Window.partitionBy("group").orderBy("bucket")).alias("begin"))
    return within.join(groups, "group").select("bucket", (F.col("begin") + F.col("group_begin")).alias("begin"))


def shard(docs: DataFrame, shards: int = 8, seed: int = 17, bucket_bytes: int = 64 << 20) -> DataFrame:
    """The rows with their own columns as `record`, and `shard` and `slot`.

    Row counts of shards differ by one at most, and slots of a shard run from 0
    without a gap. A seed gives the same order again for the same rows. The hash
    covers all columns, so copies and NULL keys spread too; only rows equal in
    every column share a bucket. NULL and empty texts are rows like others, and
    a bucket holds its longest row whole. An empty table gives an empty one.
    """
    maps = [field.name for field in docs.schema if isinstance(field.dataType, T.MapType)]
    plain = docs.select(*[(F.map_entries(f"`{c}`") if c in maps else F.col(f"`{c}`")).alias(c) for c in docs.columns])  # maps have no hash and no order
    rows, size = plain.agg(F.count("*"), F.sum(sum(map(_bytes, plain.schema), F.lit(0)))).first()
    buckets = max(1, -(-(size or 0) // bucket_bytes))
    key = F.xxhash64(F.lit(seed), *[F.col(f"`{name}`") for name in docs.columns])
    scattered = plain.select(F.pmod(key, F.lit(buckets)).cast("int").alias("bucket"), F.struct(key.alias("key"), F.struct("*").alias("record")).alias("entry"))
    # The beginning of a bucket travels to it as a row without an entry.
    marked = scattered.unionByName(_starts(scattered), allowMissingColumns=True)
    # One partition for each bucket: Spark seeds `shuffle` with the seed and the partition's number.
    gathered = marked.repartitionById(buckets, F.col("bucket")).groupBy("bucket").agg(F.sort_array(F.collect_list("entry")).alias("entries"), F.max("begin").alias("begin"))
    placed = gathered.select("begin", F.posexplode(F.shuffle("entries", seed)).alias("at", "entry")).select("entry.record", (F.col("begin") + F.col("at")).alias("place"))
    if maps:
        own = lambda c: F.col(f"record.`{c}`")
        placed = placed.select(F.struct(*[(F.map_from_entries(own(c)) if c in maps else own(c)).alias(c) for c in docs.columns]).alias("record"), "place")
    number = F.expr(f"place * {shards} div {max(1, rows)}")
    first = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", number.cast("int")).select("record", "shard", (F.col("place") - first).alias("slot"))


def sharded_documents(spark, tables_dir: str) -> DataFrame:
    """Where each document lands among eight shards, with its size and checksum."""
    placed = shard(read_table(spark, tables_dir, "documents"))
    text = F.coalesce("record.text", F.lit(""))
    return placed.select(
        "record.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
