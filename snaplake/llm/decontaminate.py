"""Finds benchmark items inside documents by MinHash containment search.

Items are partitioned by size. The sketch of an item is the shingles with the
smallest hashes, as many as the items of its partition may miss and one more. A
document that contains enough of an item must then hold at least one shingle of
its sketch, however long the document is, so the search loses none. Exact
containment decides on what it finds.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.llm.quality_rules import bind
from snaplake.runtime import run_folder
from snaplake.sources.tables import read_table

SHINGLE_WORDS = 5
#: Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
#: The most 64-bit words in the filter of sketch hashes: 2 MB. More hashes than some 300,000 let a few texts through in vain.
FILTER_WORDS = 1 << 18
#: Where in a hash the four bit numbers of the filter begin.
FILTER_SHIFTS = (0, 13, 26, 39)


def letters_and_digits(text: Column) -> Column:
    """Lower-cased words without punctuation. In scripts without spaces each character is a word."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $0 ")
    return F.split(F.btrim(F.regexp_replace(spaced, r"[^\p{L}\p{N}]+", " ")), " ")


def _run(words: Column, i: Column, length: int = SHINGLE_WORDS) -> list[Column]:
    return [F.get(words, i + k) for k in range(length)]


def _shingles(words: Column, lengths: list[int]) -> Column:
    """Distinct runs of as many words as each of the lengths says; none where there are fewer words."""
    runs = lambda n: F.transform(words, lambda _, i: F.when(i <= F.size(words) - n, F.concat_ws(" ", *_run(words, i, n))))
    return F.array_compact(F.array_distinct(F.concat(*map(runs, lengths))))


def _hashes(words: Column, lengths: list[int]) -> Column:
    """The hash of each run of words. The last runs are cut short, and so equal no whole one of their length."""
    return F.concat(*map(lambda n: F.transform(words, lambda _, i: F.xxhash64(*_run(words, i, n))), lengths))


def _wanted(items: DataFrame, containment: float, item_id: str, item_text: str) -> tuple[DataFrame, DataFrame, list[int]]:
    """Items as (item_id, shingles), their sketches as (hash, item_ids), and how many words their shingles have."""
    wanted = items.select(F.col(item_id).alias("item_id"), letters_and_digits(F.col(item_text)).alias("words")).where(F.get("words", F.lit(0)) != "")
    short = F.size("words") < SHINGLE_WORDS
    lengths = sorted({SHINGLE_WORDS} | {row[0] for row in wanted.where(short).select(F.size("words")).distinct().collect()})
    whole = F.array(F.concat_ws(" ", "words"))
    wanted = wanted.select("item_id", F.when(short, whole).otherwise(_shingles(F.col("words"), [SHINGLE_WORDS])).alias("shingles"))
    # Partitions by size double, and so does the sketch.
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("shingles"))) + 1) - 1
    sketch_size = F.floor(largest * (1 - containment) + 1e-9).cast("int") + 1
    # Words that a short shingle lacks are NULL, which a hash passes over.
    hashes = F.sort_array(F.transform("shingles", lambda x: F.xxhash64(*_run(F.split(x, " "), F.lit(0)))))
    sketches = wanted.select("item_id", F.explode(F.slice(hashes, F.lit(1), sketch_size)).alias("hash"))
    return wanted, _stored(items.sparkSession, sketches.groupBy("hash").agg(F.collect_set("item_id").alias("item_ids")), "sketches"), lengths


def _sketch_filter(sketches: DataFrame) -> Callable[[Column], Column]:
    """A test that every sketch hash passes and almost no other: four bits of a bitmap must be set (a Bloom filter).

    The bitmap grows with the sketches up to FILTER_WORDS, so that each task can hold it.
    """
    size = min(FILTER_WORDS, 1 << (4 * sketches.count()).bit_length())
    bit = lambda hashed, shift: F.shiftrightunsigned(hashed, shift).bitwiseAND(F.lit(64 * size - 1))
    word, place = lambda x: F.shiftright(x, 6).cast("int"), lambda x: x.bitwiseAND(F.lit(63)).cast("int")
    bits = sketches.select(F.explode(F.array(*[bit(F.col("hash"), s) for s in FILTER_SHIFTS])).alias("bit"))
    filled = bits.groupBy(word(F.col("bit")).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place(F.col("bit")))).alias("bits"))
    bitmap = [0] * size
    for row in filled.collect():
        bitmap[row.word] = row.bits
    held = F.split(F.lit(",".join(map(str, bitmap))), ",").cast("array<long>")  # folded into one constant
    is_set = lambda x: F.getbit(F.get(held, word(x)), place(x)) == 1
    return lambda hashed: reduce(lambda a, b: a & b, [is_set(bit(hashed, s)) for s in FILTER_SHIFTS])


def _probed(docs: DataFrame, sketches: DataFrame, lengths: list[int], text_column: str) -> DataFrame:
    """The rows as `record`, with `hits`: the hashes of their runs that may be in a sketch.

    They are looked up within the row, so that documents without a hit never move.
    """
    hashes = bind(letters_and_digits(F.col(text_column)), lambda words: _hashes(words, lengths))
    return docs.select(F.struct("*").alias("record"), F.array_distinct(F.filter(hashes, _sketch_filter(sketches))).alias("hits"))


def _confirmed(suspects: DataFrame, wanted: DataFrame, sketches: DataFrame, lengths: list[int], containment: float, text_column: str) -> DataFrame:
    """The suspects' `record` with `leaks`, those items of which they contain enough."""
    text = F.col(f"record.{text_column}")
    key = F.struct(F.xxhash64(text).alias("hash"), F.length(text).alias("length"))  # copies of a text are one
    pairs = suspects.select(key.alias("key"), F.explode("hits").alias("hash")).join(sketches, "hash").select("key", F.explode("item_ids").alias("item_id")).distinct()
    sought = pairs.join(wanted, "item_id").groupBy("key").agg(F.collect_list(F.struct("item_id", "shingles")).alias("items"))
    checked = suspects.select(key.alias("key"), "record", letters_and_digits(text).alias("words")).join(sought, "key", "left")
    checked = checked.select("record", F.coalesce("items", F.array()).alias("items"), _shingles(F.col("words"), lengths).alias("own"))
    share = lambda item: F.size(F.array_intersect(item["shingles"], F.col("own"))) / F.size(item["shingles"])
    leaks = F.transform("items", lambda item: F.struct(item["item_id"].alias("item_id"), share(item).alias("containment")))
    return checked.select("record", F.filter(leaks, lambda x: x["containment"] >= containment).alias("leaks"))


def _stored(spark, frame: DataFrame, purpose: str) -> DataFrame:
    """Written once and read again, so that it is computed once and Spark knows its size when it picks a join."""
    folder = run_folder(spark, purpose)
    frame.write.parquet(folder)
    return spark.read.parquet(folder)


def find_items(docs: DataFrame, items: DataFrame, containment: float = 0.8, text_column: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents, as their columns in `record`, with `leaks`: item_id and containment of each benchmark item found.

    Containment is the share of an item's distinct five-word shingles that the
    document has, wherever they stand. A shorter item is one shingle of its own
    length: all its words must stand in a row. Case and punctuation don't count.
    NULL texts and those without a letter or digit match nothing. Repeated
    documents are each reported; repeated items too. Documents without a leak are
    not returned.
    """
    wanted, sketches, lengths = _wanted(items, containment, item_id, item_text)
    suspects = _stored(docs.sparkSession, _probed(docs, sketches, lengths, text_column).where(F.size("hits") > 0), "suspects")
    return _confirmed(suspects, wanted, sketches, lengths, containment, text_column).where(F.size("leaks") > 0)


def remove_leaks(docs: DataFrame, items: DataFrame, containment: float = 0.8, text_column: str = "text") -> DataFrame:
    """The documents in which no benchmark item is found, with their own columns."""
    wanted, sketches, lengths = _wanted(items, containment, "item_id", "text")
    probed = _stored(docs.sparkSession, _probed(docs, sketches, lengths, text_column), "probed")
    cleared = _confirmed(probed.where(F.size("hits") > 0), wanted, sketches, lengths, containment, text_column).where(F.size("leaks") == 0)
    return probed.where(F.size("hits") == 0).select("record.*").union(cleared.select("record.*"))


def leaked_documents(spark, tables_dir: str) -> DataFrame:
    """Each document and benchmark item found in it, with the share of the item that it contains."""
    found = find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("record.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
