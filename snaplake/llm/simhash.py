"""Near-duplicate documents by SimHash, with a binary trie joined to itself.

Distinct fingerprints are cut into six blocks. Two that differ in at most four
bits agree in two whole blocks, so each pair of blocks deals the fingerprints
into small groups that tasks share out. Within its groups a task walks pairs of
trie nodes down together, adds up the bits in which they differ, and leaves a
pair as soon as these are too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplake.llm.components import connected_components
from snaplake.runtime import shared_root
from snaplake.sources.tables import read_table

BITS = 64
#: Node pairs that are walked at once; what goes beyond waits on a stack.
FRONTIER = 1 << 19


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Bit by bit the majority of the hashes of a text's shingles; 0 without words."""
    words = text.lower().split()  # of bytes, these know ASCII only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.array([digest(line[a:b], 42) for a, b in spans], "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text_column: str = "text", shingle_words: int = 4) -> DataFrame:
    """The rows as `record`, and `fingerprint` as a long."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint((x or "").encode(), shingle_words) for x in batch.column("words").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("record"), pa.array(np.array(marks, np.uint64).view(np.int64))], ["record", "fingerprint"])

    rows = docs.select(F.struct("*").alias("record"), F.col(text_column).alias("words"))
    return rows.mapInArrow(add, T.StructType([rows.schema["record"], T.StructField("fingerprint", T.LongType())]))


class _Unions:
    """Which members are linked already, directly or through others."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            left, right = self.root[a], self.root[b]
            apart = left != right
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(left, right)[apart], np.minimum(left, right)[apart])
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def trie_join(groups: np.ndarray, values: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the values of each group wherever a chain of pairs within `most` bits does.

    The arrays are ordered by group and value, each value once in a group. A trie
    node is a range of them that agree in their upper bits. Budgets of one bit, two,
    and so on go first, and node pairs whose members are all linked are left, so
    a dense cluster costs no more than a few steps a member.
    """
    size = len(values)
    links = _Unions(size)
    first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])) if size else np.empty(0, np.int64)
    last = np.append(first[1:], size)
    roots = last - first > 1
    ones = np.zeros(size + 1, np.int64)
    for budget in range(1, most + 1):
        stack = [(BITS - 1, first[roots], last[roots], first[roots], last[roots], np.zeros(roots.sum(), np.int8))]
        while stack:
            bit, a, a_end, b, b_end, apart = stack.pop()
            if len(a) > FRONTIER:
                half = len(a) // 2
                stack += [(bit, *(x[:half] for x in (a, a_end, b, b_end, apart))), (bit, *(x[half:] for x in (a, a_end, b, b_end, apart)))]
                continue
            changes = np.append(0, np.cumsum(links.root[1:] != links.root[:-1]))
            done = (links.root[a] == links.root[b]) & (changes[a_end - 1] == changes[a]) & (changes[b_end - 1] == changes[b])
            single = (a_end - a == 1) & (b_end - b == 1) & ~done
            near = np.bitwise_count(values[a[single]] ^ values[b[single]]) <= budget
            links.join(a[single][near], b[single][near])
            go = ~done & ~single
            if bit < 0 or not go.any():
                continue
            a, a_end, b, b_end, apart = (x[go] for x in (a, a_end, b, b_end, apart))
            np.cumsum((values >> np.uint64(bit)) & np.uint64(1), out=ones[1:], dtype=np.int64)
            a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
            other = a != b  # of a node paired with itself, one of the two mixed pairs is enough
            pairs = [(a, a_mid, b, b_mid, apart), (a_mid, a_end, b_mid, b_end, apart), (a, a_mid, b_mid, b_end, apart + 1)]
            pairs.append(tuple(x[other] for x in (a_mid, a_end, b, b_mid, apart + 1)))
            a, a_end, b, b_end, apart = (np.concatenate(x) for x in zip(*pairs, strict=True))
            keep = (a < a_end) & (b < b_end) & (apart <= budget) & ~((a == b) & (a_end - a == 1))
            stack.append((bit - 1, *(x[keep] for x in (a, a_end, b, b_end, apart))))
    hung = np.flatnonzero(links.root != np.arange(size))
    return values[hung], values[links.root[hung]]


def near_fingerprints(fingerprints: DataFrame, most: int = 4) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints within `most` bits, directly or through others."""
    blocks = most + 2
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:], strict=False)]
    pairs = [x | y for x, y in combinations(masks, 2)]
    signed = [x - 2**BITS if x >> (BITS - 1) else x for x in pairs]
    keys = F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(x)).alias("key")) for i, x in enumerate(signed)])
    dealt = fingerprints.select("fingerprint", F.explode(keys).alias("group")).select(F.xxhash64("group.pair", "group.key").alias("group"), "fingerprint")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(x.column("group").to_numpy(), x.column("fingerprint").to_numpy()) for x in batches]
        if not parts:
            return
        groups, values = (np.concatenate(x) for x in zip(*parts, strict=True))
        values = values.view(np.uint64)
        order = np.lexsort((values, groups))
        a, b = trie_join(groups[order], values[order], most)
        yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

    return dealt.repartition("group").mapInArrow(walk, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, most: int = 4, shingle_words: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows as `record`, with fingerprint (long), root (the same for all near-duplicates) and component_id (their least id).

    Documents are near-duplicates if a chain of fingerprints leads from one to the
    other, each within `most` bits of the next. A text shorter than a shingle is
    one shingle; NULL, empty and blank texts have fingerprint 0, like any other.
    Ids may repeat or be NULL; a component of NULL ids has NULL as its id.
    """
    shared_root(docs.sparkSession)
    marked = with_fingerprints(docs, text_column, shingle_words)
    # Copies share a fingerprint, so a group of any size is one row from here on.
    distinct = marked.groupBy("fingerprint").agg(F.min(f"record.{id_column}").alias("least")).checkpoint()
    roots = connected_components(near_fingerprints(distinct.select("fingerprint"), most))
    known = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    ids = known.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(known.join(ids, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def keep_one_of_each(docs: DataFrame, most: int = 4, shingle_words: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, the one with the least id, with its own columns."""
    found = near_duplicates(docs, most, shingle_words, id_column, text_column)
    # Rows that share the least id are few; only these are ranked.
    least = found.where(F.col(f"record.{id_column}").eqNullSafe(F.col("component_id")))
    ranked = least.withColumn("rank", F.row_number().over(Window.partitionBy("root").orderBy("fingerprint")))
    return ranked.where("rank = 1").select("record.*")


def near_duplicate_groups(spark, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, and the least document id among its near-duplicates."""
    found = near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("record.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
