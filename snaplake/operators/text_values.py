"""Maps of every distinct raw text to its parsed value, for auditing the parsers.

Distinct texts are collected with a grouped aggregate (map-side partial
distinct), so even the calendar's billions of price cells reduce to one row
per distinct text before any shuffle of note.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions import parse as P


def distinct_texts(sources: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Distinct non-NULL values of the given text columns, as one column raw_value."""
    frames = [df.select(F.col(c).alias("raw_value")) for df, cols in sources for c in cols]
    return reduce(lambda a, b: a.unionByName(b), frames).where(F.col("raw_value").isNotNull()).distinct()


def distinct_texts_by_column(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-NULL (column_name, raw_value) pairs of the given text columns."""
    long = df.select(*cols).unpivot([], list(cols), "column_name", "raw_value")
    return long.where(F.col("raw_value").isNotNull()).distinct()


def value_map(texts: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Each distinct text beside its parsed values."""
    return texts.select("raw_value", *[fn(F.col("raw_value")).alias(name) for name, fn in parsers.items()])


# Listing text columns normalised by the cleaning, with their rules.
NORMALISED_TEXT = {
    "neighbourhood_cleansed": P.title_case,
    "room_type": P.trim_spaces,
    "property_type": P.trim_spaces,
    "host_name": P.blank_to_null,
}


def normalised_texts(listings_raw: DataFrame) -> DataFrame:
    """How each distinct raw text of the normalised listing columns comes out."""
    texts = distinct_texts_by_column(listings_raw, list(NORMALISED_TEXT))
    rule = None
    for name, fn in NORMALISED_TEXT.items():
        branch = fn(F.col("raw_value"))
        rule = F.when(F.col("column_name") == name, branch) if rule is None else rule.when(F.col("column_name") == name, branch)
    return texts.select("column_name", "raw_value", rule.alias("normalised"))
