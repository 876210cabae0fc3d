"""Rule-based document filter that runs its rules as a short-circuit cascade.

A document goes if any rule rejects it, so the order of the rules changes the
cost and never the verdict. A small sample shows what each rule costs and how
much it rejects; the rule that rejects most per second goes first, and later
rules only see what earlier ones let through.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.llm.words import characters, words
from snaplake.sources.tables import read_table


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Column, Column], Column]  # from a text and its words


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often `use` reads it and wherever the optimizer moves it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeat_words(words: Column) -> Column:
    """Words that stand in a three-word window found at least twice in the text."""
    at = F.get
    # The last two windows are cut short, and so equal no other.
    windows = F.transform(words, lambda word, i: F.struct(F.xxhash64(word, at(words, i + 1), at(words, i + 2)).alias("hash"), i.alias("start")))
    repeated = lambda ordered: F.filter(ordered, lambda x, i: (x["hash"] == at(ordered, i - 1)["hash"]) | (x["hash"] == at(ordered, i + 1)["hash"]))
    starts = lambda ordered: F.sort_array(F.transform(repeated(ordered), lambda x: x["start"]))
    new = lambda starts: F.transform(starts, lambda start, i: F.least(F.coalesce(at(starts, i + 1) - start, F.lit(3)), F.lit(3)))
    covered = lambda starts: F.aggregate(new(starts), F.lit(0), lambda total, x: total + x)
    return bind(bind(F.sort_array(windows), starts), covered).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def symbols(text: Column) -> Column:
    return characters(text, r"[#*$%&|<>]")


def word_characters(words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def default_rules() -> list[Rule]:
    """Rejects texts too short to learn from, and texts mostly made of repeats, symbols, shouting or word salad."""
    lines = lambda text: F.size(F.split(text, "\n"))
    return [
        Rule("few_words", lambda text, words: F.size(words) < 50),
        Rule("repeated_words", lambda text, words: 100 * repeat_words(words) > 50 * F.size(words)),
        Rule("symbols", lambda text, words: symbols(text) > 0.3 * F.size(words)),
        Rule("duplicate_lines", lambda text, words: duplicate_lines(text) > 0.5 * lines(text)),
        Rule("capitals", lambda text, words: characters(text, r"\p{Lu}") > 0.6 * characters(text, r"\p{L}")),
        Rule("long_words", lambda text, words: word_characters(words) > 25 * F.size(words)),
    ]


def order_rules(docs: DataFrame, rules: list[Rule], text_column: str = "text", sample_rows: int = 2000) -> list[Rule]:
    """Rules by documents rejected per second of work, measured on about `sample_rows` rows.

    The sample decides the order alone. On an empty table the order stays.
    """
    total = docs.count()
    if not total:
        return rules
    picked = docs.select(F.coalesce(text_column, F.lit("")).alias("text")).sample(min(1.0, sample_rows / total), seed=7)
    sample = picked.withColumn("words", words(F.col("text"))).persist()
    try:
        rows = sample.count()
        begin = time.monotonic()
        sample.agg(F.sum(F.size("words"))).collect()
        overhead = time.monotonic() - begin
        score = {}
        for rule in rules:
            begin = time.monotonic()
            rejected = sample.agg(F.count_if(rule.rejects(F.col("text"), F.col("words")))).first()[0]
            score[rule.name] = (rejected / max(1, rows)) / max(time.monotonic() - begin - overhead, 0.01)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -score[rule.name])


def cascade(rules: list[Rule], text: Column, words: Column) -> Column:
    """The name of the first rule that rejects, else NULL. CASE evaluates no rule after it."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        found = F.when(rule.rejects(text, words), F.lit(rule.name)).otherwise(found)
    return found


def filter_by_rules(docs: DataFrame, rules: list[Rule] | None = None, text_column: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their own columns.

    NULL and empty texts have no words and go. A rule over nothing (no letters,
    no lines) does not reject. Repeated rows share one verdict. An empty table
    gives an empty one.
    """
    rules = order_rules(docs, default_rules() if rules is None else rules, text_column)
    text = F.coalesce(text_column, F.lit(""))
    return docs.where(bind(words(text), lambda tokens: cascade(rules, text, tokens)).isNull())


def quality_report(spark, tables_dir: str) -> DataFrame:
    """Each document's counts behind the rules, and whether the cascade keeps it."""
    docs = read_table(spark, tables_dir, "documents")
    rules = order_rules(docs, default_rules())
    text, tokens = F.coalesce("text", F.lit("")), F.col("words")
    counted = docs.select("doc_id", text.alias("text"), words(text).alias("words")).select(
        "*",
        F.size(tokens).cast("long").alias("n_words"),
        word_characters(tokens).alias("word_chars"),
        symbols(text).alias("n_symbols"),
        duplicate_lines(text).alias("n_dup_lines"),
        repeat_words(tokens).alias("n_repeat_words"),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    counts = {"repeated_words": too_repetitive, "symbols": F.col("n_symbols") > 0.3 * F.col("n_words")}  # not counted again
    rules = [Rule(rule.name, lambda text, words, of=rule: counts[of.name] if of.name in counts else of.rejects(text, words)) for rule in rules]
    base_failed = (F.col("n_words") < 50) | too_repetitive
    judged = counted.select("*", base_failed.alias("base_failed"), cascade(rules, text, tokens).alias("rejected_by")).drop("text", "words")
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
