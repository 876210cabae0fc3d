"""Removes word passages that occur more than once in a corpus, found by fixed-block anchors.

Each document is cut into non-overlapping blocks of words, which form the index.
Every rolling window of a block's length probes it, from all documents. A
repeated passage of `width` words holds one whole block of its own document,
which some probe elsewhere must hit. Passages around hit blocks are then
extended word by word: each window there is compared as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplake.llm.exchange import MARKER_BITS, Bucket, contains, deal, mark_repeats
from snaplake.llm.rolling import SubstringHashes
from snaplake.sources.tables import read_table


class _Words(Bucket):
    """The words of a bucket's documents in one buffer, one space between any two."""

    def __init__(self, docs: pa.Table, width: int):
        self.ids, self.width = docs["id"], width
        self.block = (width + 1) // 2  # the longest block of which any window holds a whole one
        self.words = [x.split() for x in docs["text"].to_pylist()]  # bytes split at ASCII white space only
        counts = np.array([len(x) for x in self.words], np.int64)
        self.first = np.cumsum(counts) - counts
        every = [w for x in self.words for w in x]
        sizes = np.fromiter(map(len, every), np.int64, len(every))
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        self.text = b" ".join(every)
        self.hashes = SubstringHashes(np.frombuffer(self.text, np.uint8))
        self.offset = np.arange(len(every)) - np.repeat(self.first, counts)
        self.left = np.repeat(counts, counts) - self.offset  # words from here to the document's end

    def _hash(self, at: np.ndarray, length: int) -> np.ndarray:
        return self.hashes.between(self.starts[at], self.ends[at + length - 1])

    def markers(self) -> np.ndarray:
        return self._hash(np.flatnonzero(self.left >= self.block), self.block) & MARKER_BITS

    def candidates(self, repeated: np.ndarray) -> np.ndarray:
        blocks = np.flatnonzero((self.offset % self.block == 0) & (self.left >= self.block))
        hit = blocks[contains(repeated, self._hash(blocks, self.block) & MARKER_BITS)]
        near = np.zeros(len(self.left) + 1, np.int32)  # windows that hold the block start up to width - block words before it
        np.add.at(near, np.maximum(hit - (self.width - self.block), 0), 1)
        np.add.at(near, hit + 1, -1)
        return np.flatnonzero((np.cumsum(near[:-1]) > 0) & (self.left >= self.width))

    def window_hashes(self, starts: np.ndarray) -> np.ndarray:
        # These decide what goes, so each window's own bytes are hashed. The sums that
        # find candidates can be made to collide by texts written for it.
        text, digest = memoryview(self.text), xxhash.xxh3_64_intdigest
        spans = zip(self.starts[starts].tolist(), self.ends[starts + self.width - 1].tolist(), strict=True)
        return np.fromiter((digest(text[a:b]) for a, b in spans), np.uint64, len(starts))

    def result(self, starts: np.ndarray) -> pa.Table:
        depth = np.zeros(len(self.left) + 1, np.int32)
        depth[starts] += 1
        depth[starts + self.width] -= 1
        covered = np.cumsum(depth[:-1]) > 0
        spans, kept = [], []
        for words, begin in zip(self.words, self.first.tolist(), strict=True):
            own = covered[begin : begin + len(words)]
            edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)).reshape(-1, 2).tolist() if own.any() else []
            spans.append([{"start": a, "end": b} for a, b in edges])
            stay = [0, *(x for span in edges for x in span), len(words)]
            kept.append(b" ".join([w for a, b in zip(stay[::2], stay[1::2], strict=True) for w in words[a:b]]))
        of = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"id": self.ids, "n_words": pa.array([len(x) for x in self.words], pa.int64()), "removed": pa.array(spans, of), "kept": pa.array(kept, pa.binary())})


def remove_repeated_passages(docs: DataFrame, width: int = 35, id_column: str = "doc_id", text_column: str = "text", bucket_bytes: int = 2 << 20) -> DataFrame:
    """One row per input row: id, n_words, removed (spans of word positions), kept (the other words, one space between them).

    Every word that a repeated sequence of `width` words covers goes, in all its
    copies. Sequences are judged on the input, overlaps count, and none crosses
    from one document into another. NULL and empty texts have no words; texts
    under `width` words stay whole. Ids may be NULL or repeat: each row is a
    document of its own. Other columns are not read. A task needs about 80 bytes
    of memory for each byte of a bucket or, if larger, of its longest document.
    """
    dealt, total = deal(docs, id_column, F.col(text_column), bucket_bytes)
    kind = docs.schema[id_column].dataType
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([T.StructField("id", kind), T.StructField("n_words", T.LongType()), T.StructField("removed", span), T.StructField("kept", T.BinaryType())])
    found = mark_repeats(dealt, total, lambda rows: _Words(rows, width), schema)
    # Arrow refuses text that is not valid UTF-8, which Spark's strings may hold; bytes pass as they are.
    return found.withColumnRenamed("id", id_column).withColumn("kept", F.col("kept").cast("string"))


def repeated_passages(spark, tables_dir: str) -> DataFrame:
    """What deduplication at 35 words removes from each document, with the rest and its digest."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"), F.col("kept").alias("text"))
