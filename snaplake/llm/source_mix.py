"""Mixes sources to target weights by fitting each source's word budget exactly.

Documents are counted by their exact length. Whole passes over a source are taken
first. What is left of its budget is a subset-sum problem over lengths: most is
filled in proportion, the last few words by bounded-knapsack dynamic programming.
Seeded hashes then pick as many documents of each length as it says.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplake.llm.words import word_count
from snaplake.sources.tables import read_table

#: Parts into which the documents of one source and length are dealt, so that no task gets them all.
SALTS = 64


def fit_budget(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents of each length to take to fill a budget of words, never beyond it.

    The last few thousand words are filled as well as any choice of lengths can.
    """
    total = sum(size * count for size, count in counts.items())
    if budget <= 0 or not total:
        return {}
    rest = max(2 * max(counts), 4000)  # words that are left to the table
    share = max(0, budget - rest) / total
    taken = {size: min(count, int(count * share)) for size, count in counts.items() if size}
    left = budget - sum(size * count for size, count in taken.items())
    for size in sorted(taken, reverse=True):  # down to a rest that the table below can hold
        more = min(counts[size] - taken[size], max(0, left - rest) // size)
        taken[size] += more
        left -= more * size
    # Bit s of `reached` is set if some choice of what is still free sums to s.
    reached, steps = 1, []
    limit = (1 << (left + 1)) - 1
    for size in sorted(taken):
        free = min(counts[size] - taken[size], left // size)
        part = 1
        while free > 0 and not reached >> left & 1:
            part = min(part, free)
            new = (reached | reached << size * part) & limit
            if new != reached:
                steps.append((size, part, reached))
                reached = new
            free -= part
            part *= 2
    rest = reached.bit_length() - 1
    for size, part, before in reversed(steps):
        if not before >> rest & 1:
            taken[size] += part
            rest -= size * part
    return {size: count for size, count in taken.items() if count}


def targets(sizes: list[tuple[str | None, int]], weights: tuple[float, ...], total_share: float, most: float) -> dict[str | None, float]:
    """Each source's words: shares by weight, none above `most` times its size; what is cut off goes to the others."""
    order = sorted(sizes, key=lambda x: (x[0] is None, x[0] or ""))
    weight = {source: weights[i % len(weights)] for i, (source, _) in enumerate(order)}
    size = dict(order)
    budget, open_, fixed = total_share * sum(size.values()), set(size), {}
    while open_:
        unit = budget / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > most * size[s]}
        if not full:
            return fixed | {s: weight[s] * unit for s in open_}
        fixed |= {s: most * size[s] for s in full}
        budget -= sum(most * size[s] for s in full)
        open_ -= full
    return fixed


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, most: float = 2.0, seed: int = 11, text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Every row as `record`, with size, source_size, target (in words) and `copies`, how often the mix takes it.

    Sources in code point order, NULL last, take the weights in turn. Together
    they get `total_share` of all words, and none more than `most` times its own.
    NULL and wordless texts have size 0 and are taken only in whole passes over
    their source. Rows equal in every column count as separate documents. The
    same rows give the same mix again. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    columns = [F.col(f"`{name}`") for name in docs.columns]
    order = F.xxhash64(F.lit(seed), *columns)
    sized = docs.select(F.struct("*").alias("record"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"), order.alias("order"), F.pmod(order, F.lit(SALTS)).cast("int").alias("salt"))
    # A source is known by one value, never NULL, in all that follows.
    sized = sized.withColumn("source", F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name")))
    cells = sized.groupBy("source", "size", "salt").count()
    lengths = cells.groupBy("source", "size").agg(F.sum("count").alias("count"))
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("words")).collect()  # one row a source
    sizes = [(None if row.source["none"] else row.source["name"], row.words) for row in totals]
    goal = targets(sizes, weights, total_share, most)
    plan = [((source is None, source or ""), words, float(goal[source]), int(goal[source] // words) if words else 1) for source, words in sizes]
    schema = "source struct<none: boolean, name: string>, source_size long, target double, passes int"
    planned = spark.createDataFrame(plan, schema)

    def quota(group: pd.DataFrame) -> pd.DataFrame:
        first = group.iloc[0]
        counts = dict(zip(group["size"].tolist(), group["count"].tolist(), strict=True))
        chosen = fit_budget(counts, int(round(first["target"]) - first["passes"] * first["source_size"]))
        return pd.DataFrame({"none": first["none"], "name": first["name"], "size": list(chosen), "quota": list(chosen.values())})

    # A group has one row for each length that occurs in its source.
    by_length = lengths.join(planned, "source").select("source.*", "size", "count", "source_size", "target", "passes")
    quotas = by_length.groupBy("none", "name").applyInPandas(quota, "none boolean, name string, size long, quota long")
    quotas = quotas.select(F.struct("none", "name").alias("source"), "size", "quota")
    # Each salt's part of the quota follows from the documents up to it, so that the parts add up.
    cell = Window.partitionBy("source", "size").orderBy("salt")
    parts = (
        cells.join(quotas, ["source", "size"])
        .withColumn("upto", F.sum("count").over(cell))
        .withColumn("all", F.sum("count").over(Window.partitionBy("source", "size")))
        .selectExpr("source", "size", "salt", "quota * upto div all - quota * (upto - count) div all AS part")
    )
    rank = F.row_number().over(Window.partitionBy("source", "size", "salt").orderBy("order"))
    placed = sized.withColumn("rank", rank).join(parts, ["source", "size", "salt"], "left").join(F.broadcast(planned), "source")
    copies = F.col("passes") + (F.col("rank") <= F.coalesce("part", F.lit(0))).cast("int")
    return placed.select("record", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(spark, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix(docs).select("record.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
