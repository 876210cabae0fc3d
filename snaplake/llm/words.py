"""How texts are cut into words, as Spark expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space and the control characters tab to carriage return separate words.
SPACES = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def characters(text: Column, kind: str) -> Column:
    """How many characters of a text are of a kind, given as a regular expression's class."""
    return F.coalesce(F.length(text) - F.length(F.regexp_replace(text, f"{kind}+", "")), F.lit(0)).cast("long")
