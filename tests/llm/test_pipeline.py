"""The corpus pipeline from documents to shards, on small tables made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = random.Random(8)


def _prose(words: int) -> str:
    names = ["".join(WORDS.choices("abcdefghilmnoprstu", k=WORDS.randint(3, 8))) for _ in range(words)]
    return " ".join(w + "." if i % 12 == 11 else w for i, w in enumerate(names)) + "."


def _tables(spark, folder, documents, items):
    spark.createDataFrame(documents, "doc_id long, text string, source string, shard string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    texts = [_prose(120) for _ in range(40)]
    item = _prose(20)
    rows = [(i, text, "ab"[i % 2], "x") for i, text in enumerate(texts)]
    rows += [(100, texts[3], "a", None), (101, f"{_prose(60)} {item} {_prose(60)}", "b", None), (102, None, None, None), (103, "", "a", None), (104, "go " * 90, "b", None)]
    _tables(spark, tmp_path, rows, [(1, item)])
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "text", "source", "document_shard", "shard", "slot"]
    out = found.collect()
    assert {r.doc_id for r in out} <= set(range(40)) and {r.text for r in out} <= set(texts)
    assert {r.document_shard for r in out} == {"x"} and len({(r.shard, r.slot) for r in out}) == len(out)


def test_no_documents_give_no_shards(spark, tmp_path):
    _tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
