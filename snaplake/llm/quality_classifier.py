"""Quality classifier trained without labels.

Heuristic labellers look at each document and vote good, bad or nothing. They
overlap and err. Expectation-maximisation estimates from their agreement which
kinds of bad documents there are and how often each labeller sees them; the posterior of each document then trains a linear scorer
over hashed features, which also judges documents on which all labellers abstain.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.llm.words import characters, words
from snaplake.sources.tables import read_table

GOOD, BAD, ABSTAIN = 1, 0, -1


def _measures(text: Column) -> dict[str, Column]:
    tokens = F.col("words")
    count = F.greatest(F.size(tokens), F.lit(1))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(line) > 0)
    return {
        "length": F.size(tokens).cast("double"),
        "symbols": characters(text, r"[#*$%&|<>]") / count,
        "capitals": characters(text, r"\p{Lu}") / F.greatest(characters(text, r"\p{L}"), F.lit(1)),
        "marks": characters(text, r"[.!?]") / count,
        "variety": F.size("distinct") / F.sqrt(2.0 * count),
        "lines": F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1)),
    }


def _labellers() -> dict[str, Column]:
    """Votes from the measures: bad beyond one limit, good beyond another, nothing between."""

    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, F.lit(BAD)).when(good, F.lit(GOOD)).otherwise(F.lit(ABSTAIN))

    m = F.col
    return {
        "length": vote(m("length") < 20, m("length") > 80),
        "symbols": vote(m("symbols") > 0.3, m("symbols") < 0.02),
        "capitals": vote(m("capitals") > 0.5, m("capitals") < 0.2),
        "marks": vote((m("marks") > 0.5) | ((m("marks") == 0) & (m("length") > 100)), m("marks").between(0.02, 0.3)),
        "variety": vote(m("variety") < 2, m("variety") > 3),
        "lines": vote(m("lines") < 0.5, m("lines") > 0.95),
    }


def estimate_accuracies(patterns: list[tuple[tuple[int, ...], int]], passes: int = 50, false_alarms: float = 0.1) -> tuple[list[list[dict[int, float]]], dict[tuple[int, ...], float]]:
    """How often each labeller casts each vote, for good documents and then for each kind of bad ones, and each vote pattern's probability of good.

    Bad documents are of different kinds, and most labellers see only one of them.
    Within all bad documents their votes therefore depend on each other; within
    one kind they hardly do. There is one kind for each labeller. Votes alone
    cannot tell a kind that a single labeller sees from that labeller's false
    alarms, so at most the share `false_alarms` of what it alone rejects is good.
    """
    labellers = range(len(patterns[0][0]) if patterns else 0)
    total = sum(count for _, count in patterns)
    alone = [sum(count for votes, count in patterns if votes[k] == BAD and votes.count(BAD) == 1) for k in labellers]
    # Each pattern's shares in good and in each kind of bad. The first guess trusts any vote for bad.
    shares = {}
    for votes, _ in patterns:
        against = votes.count(BAD)
        shares[votes] = [0.1, *[0.9 / against * (vote == BAD) for vote in votes]] if against else [0.9, *[0.1 / len(votes)] * len(votes)]
    accuracy: list[list[dict[int, float]]] = []
    for _ in range(passes):
        accuracy, sizes = [], []
        for kind in range(len(labellers) + 1):
            own = [(votes, shares[votes][kind] * count) for votes, count in patterns]
            sizes.append(sum(part for _, part in own))
            # One imagined vote of each.
            accuracy.append([{vote: (sum(part for votes, part in own if votes[k] == vote) + 1) / (sizes[kind] + 3) for vote in (GOOD, BAD, ABSTAIN)} for k in labellers])
        for k in labellers:
            accuracy[0][k][BAD] = min(accuracy[0][k][BAD], false_alarms * (alone[k] + 1) / total)
        for votes, _ in patterns:
            logs = [math.log(size + 1) + sum(math.log(of[vote]) for vote, of in zip(votes, row, strict=True)) for size, row in zip(sizes, accuracy, strict=True)]
            weights = [math.exp(x - max(logs)) for x in logs]
            shares[votes] = [x / sum(weights) for x in weights]
    return accuracy, {votes: row[0] for votes, row in shares.items()}


def score_quality(docs: DataFrame, text_column: str = "text", training_rows: int = 20_000, hash_bits: int = 16) -> DataFrame:
    """The rows as `record`, with `score` (probability of good) and `weak_score` (the labellers' posterior).

    Accuracies come from the votes on all documents; the scorer is fitted on about
    `training_rows` of them, picked by hash. NULL and empty texts get a score like
    any other, a low one. Copies score alike. An empty table gives an empty one.
    """
    text = F.coalesce(text_column, F.lit(""))
    split = docs.select(F.struct("*").alias("record"), text.alias("text"), words(text).alias("words")).withColumn("distinct", F.array_distinct("words"))
    measured = split.select("record", "text", "distinct", *[value.alias(name) for name, value in _measures(F.col("text")).items()])
    voted = measured.withColumn("votes", F.array(*_labellers().values()))
    # At most three to the power of the number of labellers, whatever the corpus.
    patterns = [(tuple(row.votes), row["count"]) for row in voted.groupBy("votes").count().collect()]
    _, posterior = estimate_accuracies(patterns)
    spark = docs.sparkSession
    known = spark.createDataFrame([(list(votes), p) for votes, p in posterior.items()], "votes array<int>, weak_score double")
    labelled = voted.join(F.broadcast(known), "votes")

    names = list(_measures(F.lit("")))
    levels = [F.concat(F.lit(f"{name}="), F.round(F.log2(F.col(name) + 0.01)).cast("int").cast("string")) for name in names]
    features = labelled.select("record", "text", "weak_score", F.concat("distinct", F.array(*levels)).alias("features"))
    hashing = HashingTF(numFeatures=1 << hash_bits, binary=True, inputCol="features", outputCol="hashed")
    total = sum(count for _, count in patterns)
    if not total:
        return features.select("record", "weak_score", F.col("weak_score").alias("score"))
    step = max(1, total // training_rows)
    chosen = hashing.transform(features.where(F.pmod(F.xxhash64("text"), F.lit(step)) == 0).select("features", "weak_score"))
    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("weak_score").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("weak_score")).alias("weight"))))
    training = chosen.select("hashed", sides.alias("side")).select("hashed", "side.*").where("weight > 0.01")
    model = LogisticRegression(featuresCol="hashed", labelCol="label", weightCol="weight", regParam=0.01, maxIter=15, standardization=False).fit(training)
    scored = model.transform(hashing.transform(features))
    return scored.select("record", "weak_score", F.get(vector_to_array("probability"), F.lit(1)).alias("score"))


def quality_scores(spark, tables_dir: str) -> DataFrame:
    """Each document's quality score, and whether it is good enough to keep."""
    scored = score_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return scored.select("record.doc_id", "score", "weak_score", (F.col("score") >= 0.5).alias("kept"))
