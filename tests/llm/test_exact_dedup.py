"""Exact copies against a plain grouping, on made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from snaplake.llm.exact_dedup import exact_copies

# One text is shared by most rows, so that it fills several sorted ranges.
ROWS = [(i, "the  same\ttext") for i in range(400)] + [(i, f"text {i % 7}") for i in range(400, 480)]
ROWS += [(480, None), (481, ""), (482, " "), (483, "\n\n"), (484, "the same text "), (485, "x" * 200_000), (486, "x" * 200_000), (487, "x" * 199_999 + "y")]


def test_every_row_learns_which_copy_stays(spark):
    groups = defaultdict(list)
    for i, text in ROWS:
        groups[re.sub("[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    docs = spark.createDataFrame([(i, text, 1, 2) for i, text in ROWS], "doc_id long, text string, part int, keep_id int").repartition(5)
    # Small ranges are kept apart, as they would be on a cluster.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = exact_copies(docs).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected
    assert len(found) == len(ROWS)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(3, "a"), (3, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    found = exact_copies(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in found) == [
        ("3", "3", 3, False), ("3", "3", 3, True), ("None", "3", 3, False), ("None", "None", 2, False), ("None", "None", 2, True),
    ]
    assert exact_copies(docs.where("false")).count() == 0
