"""Finds credentials in texts by pattern, and further ones by the formats that these have."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplake.llm.format_automata import class_likelihood, classes, infer_counted, table
from snaplake.runtime import run_folder
from snaplake.sources.tables import read_table

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: What an unlabelled credential may be part of: the characters and the least length of named values.
WORD = re.compile(r"[A-Za-z0-9+/_.=-]{6,}")
NAME = re.compile(r"(?:[A-Za-z_][A-Za-z0-9_.-]*=)+(?=[^=])")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, credential) of all matches, leftmost first and not overlapping within a kind."""
    found = []
    low = text.lower()
    if "pass" in low or "secret" in low or "token" in low or "api" in low:
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(word: str) -> list[tuple[int, int]]:
    """(start, end) of what may be a credential in a word: without a leading `name=`, a final stop, and the parts of a link apart."""
    start = m.end() if (m := NAME.match(word)) else 0
    cut = r"[^/=]+" if word.startswith("//") else r".+"
    found = [(m.start(), m.start() + len(m[0].rstrip("."))) for m in re.compile(cut).finditer(word, start)]
    return [(a, b) for a, b in found if b - a >= 6]


class Format:
    """The automaton of some credentials, given as class strings with counts, and how likely the least likely one is."""

    def __init__(self, counts: dict[str, int]):
        self.rows = table(infer_counted(counts))
        # A length that no example has costs an end or a few steps more, which the slack allows.
        self.least = min(class_likelihood(self.rows, x) / len(x) for x in counts) - 0.5

    def likelihood(self, symbols: str) -> float:
        own = class_likelihood(self.rows, symbols)
        return own if own / len(symbols) >= self.least else -math.inf


def learn_formats(docs: DataFrame, text_column: str, rarest: int = 100_000) -> tuple[list[Format], list] | None:
    """An automaton for each kind's credentials and one for other words, from all distinct ones.

    Spark counts the class strings of all of them. Those that fewer than one in `rarest`
    of their kind have are not learnt, so at most `rarest` of a kind reach the driver,
    however large the corpus is.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[str] = set()
        for batch in batches:
            rows = set()
            for text in batch.column(0).to_pylist():
                found = pattern_spans(text or "")
                rows |= {(kind, value.rstrip(".")) for _, kind, _, value in found if value.rstrip(".")}
                if found:
                    words = {m[0] for m in WORD.finditer(text) if not any(a < m.end() and m.start() < b for a, _, b, _ in found)}
                else:
                    words = set(WORD.findall(text or ""))
                words -= done
                if len(done) < 200_000:
                    done |= words
                rows |= {(3, word[a:b]) for word in words for a, b in candidates(word)}
            kinds, values = zip(*sorted(rows), strict=True) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array(values, pa.string())], ["kind", "value"])

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = [classes(value) for value in batch.column("value").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("kind"), pa.array(symbols, pa.string())], ["kind", "symbols"])

    seen = docs.select(text_column).mapInArrow(collect, "kind int, value string").distinct()
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "formats")
    seen.mapInArrow(classify, "kind int, symbols string").groupBy("kind", "symbols").count().write.parquet(folder)
    counted = spark.read.parquet(folder)
    sizes = counted.groupBy("kind").agg(F.sum("count").alias("size"))  # one row for each of the four kinds
    counts: list[dict[str, int]] = [{}, {}, {}, {}]
    for row in counted.join(F.broadcast(sizes), "kind").where(F.col("count") * rarest >= F.col("size")).collect():
        counts[row.kind][row.symbols] = row["count"]
    *own, others = counts
    # Credentials without a name are among the other words, and must not count as usual.
    totals = [max(1, sum(of.values())) for of in counts]
    usual = {x: n for x, n in others.items() if all(of.get(x, 0) / total <= n / totals[3] for of, total in zip(own, totals))}
    usual["w" * 6] = usual.get("w" * 6, 0) + 1  # there is always an ordinary word
    formats = [Format(of) for of in own if of]
    return (formats, table(infer_counted(usual))) if formats else None


def find_secrets(docs: DataFrame, text_column: str = "text", margin: float = 8.0) -> DataFrame:
    """The rows as `record`, with `spans`: kind, start and end (exclusive) in characters.

    Kinds are assign (a named value), access (a cloud access key), hex (a long
    hexadecimal string) and format: a word, or part of one, that is about as
    likely as the credentials of one of the first three in their learnt format, and
    at least e**margin times as likely there as in that of other words.
    Every text is searched whole. NULL and empty texts have no spans.
    """
    learnt = learn_formats(docs, text_column)

    def accepted(word: str) -> list[tuple[int, int]]:
        formats, usual = learnt
        judged = [(a, b, classes(word[a:b])) for a, b in candidates(word)]
        return [(a, b) for a, b, x in judged if max(of.likelihood(x) for of in formats) >= class_likelihood(usual, x) + margin]

    def scan(text: str, judge: Callable[[str], list[tuple[int, int]]], ordinary: set[str]) -> list[dict]:
        found = pattern_spans(text)
        known = [(a, b) for a, _, b, _ in found]
        # Most words are ordinary and known as such, so few texts are gone through word by word.
        words = set(WORD.findall(text)) - ordinary if learnt else set()
        hits = {word for word in words if judge(word)}
        if len(ordinary) < 200_000:
            ordinary |= words - hits
        for m in WORD.finditer(text) if hits else ():
            for a, b in judge(m[0]) if m[0] in hits else ():
                start, end = m.start() + a, m.start() + b
                if not any(x < end and start < y for x, y in known):
                    found.append((start, 3, end, text[start:end]))
        return [{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b, _ in sorted(found)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        judge, ordinary = lru_cache(1 << 17)(accepted), set()  # words repeat
        for batch in batches:
            spans = [scan(text or "", judge, ordinary) for text in batch.column("searched").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("record"), pa.array(spans, of)], ["record", "spans"])

    rows = docs.select(F.struct("*").alias("record"), F.col(text_column).alias("searched"))
    return rows.mapInArrow(add, T.StructType([rows.schema["record"], T.StructField("spans", SPANS)]))


def secret_report(spark, tables_dir: str) -> DataFrame:
    """How many credentials of each kind a document holds, and where they are."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_secrets(docs.select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("spans", lambda x: x["kind"] != "format")
    return found.select("record.doc_id", *[count(kind) for kind in KINDS], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
