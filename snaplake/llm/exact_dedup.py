"""Groups documents whose texts are equal but for white space, by sorting the corpus by content.

Spark samples splitters and deals the texts into ranges, which it sorts on disk.
Equal texts are neighbours then, and each row is compared in full with the row
before it. The sort key starts with the first bytes of a text and goes on with
its digest, so splitters stay small however long texts are. It ends with the id,
so a text that a third of all documents share fills many ranges instead of one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplake.runtime import run_folder
from snaplake.sources.tables import read_table

#: Bytes of a text by which the corpus is split before digests are.
HEAD_BYTES = 32


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; empty for NULL."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


class _Run:
    """Neighbouring rows with one text, as they arrive."""

    def __init__(self, number: int, text: pa.Scalar, digest: pa.Scalar):
        self.number, self.text, self.digest, self.ids = number, text, digest, []

    def rows(self, part: int, edge: bool) -> pa.RecordBatch:
        """The run's documents; one at the edge of its range also shows its text, on the first row."""
        ids = pa.concat_arrays(self.ids)
        size = len(ids)
        text = pa.concat_arrays([pa.array([self.text.as_py() if edge else None], pa.string()), pa.nulls(size - 1, pa.string())])
        same = lambda value, kind: pa.repeat(pa.scalar(value, kind), size)
        columns = [ids, pa.repeat(ids[0], size), same(size, pa.int64()), pa.array(np.arange(size) == 0), pa.repeat(self.digest, size)]
        columns += [same(part, pa.int64()), same(self.number, pa.int64()), text]
        return pa.RecordBatch.from_arrays(columns, ["id", "keep_id", "group_size", "kept", "digest", "part", "run", "edge_text"])


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted rows (id, text, digest), what each run of equal texts keeps. Only ids of the open run are held."""
    part, run = TaskContext.get().partitionId(), None
    for batch in batches:
        ids, texts, digests = (batch.column(x) for x in ("id", "text", "digest"))
        if not len(ids):
            continue
        fresh = np.ones(len(ids), bool)
        fresh[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        fresh[0] = run is None or run.text.as_py() != texts[0].as_py()
        starts = np.flatnonzero(fresh)
        if run is not None:
            run.ids.append(ids[: starts[0] if len(starts) else len(ids)])
        if not len(starts):
            continue
        if run is not None:
            yield run.rows(part, edge=run.number == 0)
        number = 0 if run is None else run.number + 1
        if run is None and len(starts) > 1:  # a range's first run is an edge
            first = _Run(0, texts[0], digests[0])
            first.ids.append(ids[: starts[1]])
            yield first.rows(part, edge=True)
            starts, number = starts[1:], 1
        if len(starts) > 1:  # runs that begin and end in this batch
            sizes = np.diff(starts)
            inner = slice(starts[0], starts[-1])
            at = pa.array(np.repeat(starts[:-1], sizes))
            columns = [ids[inner], ids.take(at), pa.array(np.repeat(sizes, sizes)), pa.array(fresh[inner]), digests[inner]]
            columns += [pa.repeat(pa.scalar(part, pa.int64()), len(at)), pa.array(np.repeat(np.arange(number, number + len(sizes)), sizes)), pa.nulls(len(at), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "keep_id", "group_size", "kept", "digest", "part", "run", "edge_text"])
            number += len(sizes)
        run = _Run(number, texts[starts[-1]], digests[starts[-1]])
        run.ids.append(ids[starts[-1] :])
    if run is not None:
        yield run.rows(part, edge=True)


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, keep_id (least id with that text), group_size, kept, text_sha256 (of the normalised text).

    Texts are equal if they are once each run of white space is one space. NULL
    counts as the empty text; white space alone is one space, which differs from
    it. In each group exactly one row is kept, the one with the least id. Ids may
    repeat: of rows with the same id and text one is kept. A NULL id comes after
    all others, so it is kept only where every id of the group is NULL. Other
    columns are not read, whatever their names. No rows give no rows.
    """
    spark = docs.sparkSession
    text = normalised(F.col(text_column))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    rows = rows.withColumns({"digest": F.sha2("text", 256), "head": F.substring(F.col("text").cast("binary"), 1, HEAD_BYTES)})
    order = [F.col("head").asc(), F.col("digest").asc(), F.col("id").asc_nulls_last()]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text", "digest")
    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("keep_id", docs.schema[id_column].dataType)])
    for name, kind in [("group_size", "long"), ("kept", "boolean"), ("digest", "string"), ("part", "long"), ("run", "long"), ("edge_text", "string")]:
        schema = schema.add(name, kind)
    folder = run_folder(spark, "exact-copies")
    ordered.mapInArrow(_compare_neighbours, schema).write.parquet(folder)
    runs = spark.read.schema(schema).parquet(folder)
    # A group can go on in the next range. Only the first and last run of a range can, and they show their text.
    edges = runs.where("edge_text IS NOT NULL").groupBy("edge_text").agg(
        F.min("keep_id").alias("whole_id"), F.sum("group_size").alias("whole_size"), F.min("part").alias("first_part"),
        F.collect_list(F.struct("part", "run")).alias("pieces"),
    )
    split = edges.where("size(pieces) > 1").select("whole_id", "whole_size", "first_part", F.explode("pieces").alias("piece")).select("*", "piece.*").drop("piece")
    # At most two rows for each range, of which there are as many as shuffle partitions.
    whole = runs.drop("edge_text").join(F.broadcast(split), ["part", "run"], "left")
    in_one = F.col("first_part").isNull()
    return whole.select(
        F.col("id").alias(id_column), F.when(in_one, F.col("keep_id")).otherwise(F.col("whole_id")).alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"), (F.col("kept") & (in_one | (F.col("part") == F.col("first_part")))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def document_copies(spark, tables_dir: str) -> DataFrame:
    """For each document, which document of the same text stays, and how many share the text."""
    return exact_copies(read_table(spark, tables_dir, "documents"))
