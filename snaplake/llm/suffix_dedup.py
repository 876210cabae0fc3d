"""Removes long byte strings that occur more than once in a corpus.

A string of `width` bytes that also starts anywhere else is a repeat. Sorting
every suffix of the corpus would find them all, but suffix tuples take many
times the text's size on disk. Here only sampled suffixes are compared: in each
window the half-width substring with the least hash. Equal windows sample equal
substrings, so a window whose sample is unique needs no further look. What is
left, about the repeated part of the text, is decided by the windows' own hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplake.llm.exchange import MARKER_BITS, Bucket, contains, deal, mark_repeats
from snaplake.llm.rolling import SubstringHashes, sliding_min
from snaplake.sources.tables import read_table


class _Bytes(Bucket):
    """Documents joined to one buffer; no window crosses from one into the next."""

    def __init__(self, docs: pa.Table, width: int):
        self.ids, self.width, self.sample = docs["id"], width, width // 2
        self.texts = docs["text"].to_pylist()
        self.ends = np.cumsum([len(x) for x in self.texts])
        self.data = np.frombuffer(b"".join(self.texts), np.uint8)
        self.hashes = SubstringHashes(self.data)
        self.valid = np.ones(max(0, len(self.data) - width + 1), bool)
        for end in self.ends[:-1].tolist():  # windows that reach into the next document
            self.valid[max(0, end - width + 1) : end] = False

    def _least(self) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all samples, and the least in each window."""
        grams = self.hashes.windows(self.sample) & MARKER_BITS
        return grams, sliding_min(grams, self.width - self.sample + 1)

    def markers(self) -> np.ndarray:
        grams, least = self._least()
        if not len(least):
            return grams[:0]
        chosen = np.unique(least[np.append(True, least[1:] != least[:-1])])
        low = grams[grams <= chosen[-1]]
        return low[contains(chosen, low)]

    def candidates(self, repeated: np.ndarray) -> np.ndarray:
        _, least = self._least()
        if not len(least):
            return np.empty(0, np.int64)
        runs = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        found = np.repeat(contains(repeated, least[runs]), np.diff(np.append(runs, len(least))))
        return np.flatnonzero(found & self.valid)

    def window_hashes(self, starts: np.ndarray) -> np.ndarray:
        return self.hashes.between(starts, starts + self.width)

    def result(self, starts: np.ndarray) -> pa.Table:
        depth = np.zeros(len(self.data) + 1, np.int32)
        depth[starts] += 1
        depth[starts + self.width] -= 1
        covered = np.cumsum(depth[:-1], dtype=np.int32) > 0
        spans, kept, begin = [], [], 0
        for text, end in zip(self.texts, self.ends.tolist(), strict=True):
            own = covered[begin:end]
            if own.any():
                edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0))
                spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(self.data[begin:end][~own].tobytes())
            else:
                spans.append([])
                kept.append(text)
            begin = end
        of = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"id": self.ids, "n_bytes": pa.array([len(x) for x in self.texts], pa.int64()), "removed": pa.array(spans, of), "kept": pa.array(kept, pa.binary())})


def remove_repeated_bytes(docs: DataFrame, width: int = 400, id_column: str = "doc_id", text_column: str = "text", bucket_bytes: int = 1 << 19) -> DataFrame:
    """One row per input row: id, n_bytes, removed (spans of byte offsets), kept (the other bytes).

    Every byte that a repeated string of `width` bytes covers goes, in all its
    copies. Strings are judged on the input, overlaps count, and none crosses
    from one document into another. NULL and empty texts keep nothing; texts
    under `width` bytes stay whole. Ids may be NULL or repeat: each row is a
    document of its own. Other columns are not read. A task needs about 80 bytes
    of memory for each byte of a bucket or, if larger, of its longest document.
    """
    dealt, total = deal(docs, id_column, F.col(text_column), bucket_bytes)
    kind = docs.schema[id_column].dataType
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([T.StructField("id", kind), T.StructField("n_bytes", T.LongType()), T.StructField("removed", span), T.StructField("kept", T.BinaryType())])
    found = mark_repeats(dealt, total, lambda rows: _Bytes(rows, width), schema)
    return found.withColumnRenamed("id", id_column)


def repeated_bytes(spark, tables_dir: str) -> DataFrame:
    """What deduplication at 400 bytes removes from each document, with the rest and its digest.

    In `text`, a character that a removed string cut in two shows as a replacement character.
    """
    found = remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), text.alias("text")
    )
