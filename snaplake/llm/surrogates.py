"""Replaces personal data by made-up values of the same kind.

Every distinct value gets one surrogate, drawn with a secret key, that keeps its
format: digits stay digits, letters stay letters of the same script and case,
given names and surnames with a gender keep it. The same person is therefore still the same in all
documents. Surrogates that two values share, or that are someone's real value,
are drawn again until none is left.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator
from secrets import token_hex

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplake.llm.given_names import GIVEN, SYLLABLES, letters_like, script_of
from snaplake.runtime import shared_root
from snaplake.sources.tables import read_table

#: The session setting that holds the secret key of surrogates.
KEY_CONF = "spark.snaplake.surrogates.key"
EMAIL = re.compile(r"(?P<email>(?<![A-Za-z0-9_+.-])[A-Za-z0-9_+-]+(?:\.[A-Za-z0-9_+-]+)*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)")
NUMBER = re.compile(
    r"(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d))"
    r"|(?P<card>(?<![\dA-Za-z])\d{4}(?:[ -]?\d{4}){3}(?![\dA-Za-z]))"
    r"|(?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))"
    r"|(?P<phone>\+\d{1,3}[ -]?\(?\d{2,4}\)?[ -]?\d{3}[ -]?\d{3,4}(?!\d)"
    r"|(?:\+|(?<![\w.,+-])00)[1-9](?:[ ./()-]{0,3}\d){7,14}(?!\d)"  # any country, grouped in any way
    r"|(?<![\w.,+-])(?:[18][ -]?)?(?:"
    r"\(\d{2,5}\)[ -]?\d{2,4}(?:[ -]?\d{2,4}){1,3}"  # (212) 555-0100, 8 (495) 123-45-67
    r"|\d{3}(?P<us>[ .-])\d{3}(?P=us)\d{4}"  # 212-555-0100
    r"|0\d(?P<fr>[ .-]?)\d\d(?:(?P=fr)\d\d){3}"  # 01 23 45 67 89
    r"|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,5}|0\d{2,4}[ /-]\d\d(?: \d\d){2,3}|0[1-9]\d{8,9}"  # 030 1234567, 020 7946 0958
    r"|[6-9]\d\d \d{3} \d{3}|[6-9]\d\d(?: \d\d){3}|9\d \d{3} \d\d \d\d"  # 612 345 678
    r")(?![\w-]|[.,]\d))"
)
HER = ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Sra", "Señora", "г-жа", "госпожа", "κα")
HIM = ("Mr", "Herr", "Herrn", "M.", "Monsieur", "Sr", "Señor", "г-н", "господин", "κ.")
TITLE = re.compile(rf"(?<!\w)(?:(?P<her>{'|'.join(map(re.escape, HER))})|(?P<him>{'|'.join(map(re.escape, HIM))}))\.?[ \xa0]+(?:(?:Dr|Prof)\.?[ \xa0]+)*")
#: Signs that belong to the letter before them, as in decomposed accents and Indic vowels.
MARKS = "".join(c for c in map(chr, range(0x300, 0x11A00)) if unicodedata.category(c)[0] == "M")
#: A word with inner apostrophes, but without an ending such as 's.
WORD = re.compile(rf"[^\W\d_][\w{MARKS}]*(?:['’](?!(?:s|S|ll|re|ve|d|m|t)\b)[^\W\d_][\w{MARKS}]*)*")
#: What may stand between two words of a name: a hyphen, the stop of an initial, small words such as "van der".
PARTICLES = r"(?:(?:von|vom|zu|zur|van|der|den|de|del|della|di|da|dos|du|la|le|el|al|bin|ben|ibn)[ \xa0]+|d['’]|al-)*"
LINK = re.compile(rf"(?:-|(?:(?<=\b\w)\.)?[ \xa0]+|(?<=\b\w)\.){PARTICLES}")
PARTICLE = re.compile(PARTICLES)
#: Words that end a name even if they are capitalised, as in headlines.
NO_NAMES = set("and or und oder et ou y e и или και i you he she it we they is was has had will said the a an in on at to of for from with by".split())
DIGIT = re.compile(r"[0-9]")
#: Endings by which a surname shows gender; the surrogate has the same.
ENDINGS = {"her": ("ова", "ева", "ина", "ская", "ая", "ου"), "him": ("ов", "ев", "ин", "ский", "ий", "ος", "ης", "ας")}
ENTITIES = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("value", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def find_names(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, name) of each word of the names that follow a title, wherever in the text it stands.

    A name goes on as long as words are capitalised or of a script without capitals.
    A word in capitals counts as the same name.
    """
    found, kinds = {}, {}
    plain = lambda word: word.capitalize() if len(word) > 1 and word.isupper() else word
    for title in TITLE.finditer(text):
        word = WORD.match(text, PARTICLE.match(text, title.end()).end())
        if not word or word[0] in NO_NAMES or TITLE.match(text, word.start()):
            continue
        words, surname = [], 0
        while word:
            words.append(word)
            link = LINK.match(text, word.end())
            word = link and WORD.match(text, link.end())
            if word and (word[0][0].islower() or word[0].lower() in NO_NAMES or TITLE.match(text, word.start())):
                word = None
            if word and link[0] != "-":
                surname = len(words)
        for i, word in enumerate(words):
            name = plain(word[0])
            given = i < surname or name in GIVEN.get((script_of(name[0]), title.lastgroup), ())
            found[word.start()] = word.end(), kinds.setdefault(name, title.lastgroup + " given" * given), name
    # Initials and words in small letters are too common to be names without a title.
    sought = {name for name in kinds if not name[0].islower() and (len(name) > 1 or name.lower() == name.upper())}
    for word in WORD.finditer(text) if sought else ():
        name = plain(word[0])
        if name in sought:
            found[word.start()] = word.end(), kinds[name], name
    return [(start, *rest[:2], rest[2]) for start, rest in found.items()]


def find_entities(text: str) -> list[dict]:
    """Personal data in order; where two overlap, the first and longest counts. A pattern runs only on texts that hold what it needs."""
    patterns = [EMAIL] if "@" in text else []
    patterns += [NUMBER] if DIGIT.search(text) else []
    spans = [(m.start(), m.end(), m.lastgroup, m[0]) for pattern in patterns for m in pattern.finditer(text)]
    spans += find_names(text) if any(title in text for title in HER + HIM) else []
    found, end = [], 0
    for start, stop, kind, value in sorted(spans, key=lambda x: (x[0], -x[1])):
        if start >= end:
            found.append({"kind": kind, "value": value, "start": start, "end": stop})
            end = stop
    return found


def _roomier(kind: str, value: str, more: int) -> str:
    """The value's format with so many characters more; only its format goes into a surrogate."""
    if kind == "email":
        return "x" * more + value
    return value[0] + value[0].lower() * more + value[1:] if value[0].isalpha() else value + "0" * more


def _given_name(gender: str, value: str, draw: Iterator[int], more: int) -> str:
    """A given name of the same gender and script, with so many syllables before it."""
    script = script_of(value[0])
    names = GIVEN[script, gender]
    syllables = SYLLABLES.get(script) or letters_like(value[0])
    made = "".join(syllables[next(draw) % len(syllables)] for _ in range(more)) + names[next(draw) % len(names)]
    return made.lower() if value[0].islower() else made.capitalize()


def surrogate(kind: str, value: str, key: str, attempt: int) -> str:
    """A made-up value of the same kind and format; the same for the same key and attempt.

    Formats with few values, such as very short names, can be used up. From the
    third attempt on, the surrogate is therefore longer each time; addresses then
    take any number in each place, and in the end the longer form of eight groups.
    """
    more = max(0, attempt - 2)
    seed = hashlib.blake2b(f"{attempt}:{kind}:{value}".encode(), key=key.encode()[:64], digest_size=32).digest()
    value = _roomier(kind, value, more) if more else value
    draws = len(value) + attempt + 1
    draw = iter(int.from_bytes(hashlib.shake_128(seed).digest(4 * draws)[i : i + 4]) for i in range(0, 4 * draws, 4))
    if kind == "ip" and more > 20:
        return ":".join(seed[i : i + 2].hex() for i in range(0, 16, 2))
    if kind == "ip" and more:
        return ".".join(str(part) for part in seed[:4])
    if kind == "ip":
        return ".".join(str(next(draw) % 10 ** len(part) if len(part) < 3 else 100 + next(draw) % 156) for part in value.split("."))
    keep = value.rfind(".") if kind == "email" else -1
    if kind == "phone":  # the country, or the first digit where it tells the kind of line
        keep = value.find(" ") if value[0] == "+" and " " in value else len(value) - len(value.lstrip("0")) or value[0] in "6789"
    gender, _, given = kind.partition(" ")
    if given and (script_of(value[0]), gender) in GIVEN:
        return _given_name(gender, value, draw, attempt)
    made = []
    for i, char in enumerate(value):
        if (kind == "email" and i > keep) or (kind == "phone" and i < keep):  # top-level domain and country stay
            made.append(char)
        elif char.isdecimal():
            made.append(chr(ord(char) - int(char) + next(draw) % 10))
        elif char.isalpha():
            letters = letters_like(char)
            letter = letters[next(draw) % len(letters)]
            made.append(letter.upper() if char.isupper() else letter)
        elif char.isalnum():
            made.append(str(next(draw) % 10))
        elif unicodedata.category(char)[0] != "M":  # an accent belongs to the letter that went
            made.append(char)
    ending = next((x for x in ENDINGS.get(kind, ()) if value.endswith(x) and len(value) > len(x)), "")
    return "".join(made)[: -len(ending) or None] + ending


def draw_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct (kind, value), with no surrogate twice and none that is a real value."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            made = [surrogate(row["kind"], row["value"], key, row["attempt"]) for row in rows]
            yield batch.append_column("surrogate", pa.array(made, pa.string()))

    open_ = values.withColumn("attempt", F.lit(0))
    done = None
    while True:
        drawn = open_.mapInArrow(draw, "kind string, value string, attempt int, surrogate string")
        taken = drawn if done is None else done.unionByName(drawn)
        # Earlier draws keep their surrogate; of equal ones the first value does.
        rank = F.row_number().over(Window.partitionBy("surrogate").orderBy("attempt", "kind", "value"))
        real = values.select(F.col("value").alias("surrogate"), F.lit(True).alias("real")).distinct()
        judged = taken.withColumn("rank", rank).join(real, "surrogate", "left").withColumn("good", (F.col("rank") == 1) & F.col("real").isNull()).checkpoint()
        done = judged.where("good").select("kind", "value", "attempt", "surrogate")
        open_ = judged.where("not good").select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        if open_.isEmpty():
            return done.drop("attempt")


def replace_entities(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """The rows as `record`, with `clean` (the text with surrogates) and `entities` (how many were replaced).

    E-mail and IP addresses, phone, card and social security numbers are found in
    whole texts, and so are names after a title, with all other mentions of their
    words in the same text. NULL texts stay NULL, empty ones
    empty. Rows equal in every column get the same result. An empty table gives
    an empty one.
    """
    shared_root(docs.sparkSession)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [find_entities(text or "") for text in batch.column("text").to_pylist()]
            yield batch.append_column("entities", pa.array(found, of))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for text, entities, pairs in zip(*[batch.column(x).to_pylist() for x in ("text", "entities", "pairs")], strict=True):
                new, parts, at = {(x["kind"], x["value"]): x["surrogate"] for x in pairs}, [], 0
                for x in entities:
                    made_up, own = new[x["kind"], x["value"]], text[x["start"] : x["end"]]
                    parts += [text[at : x["start"]], made_up.upper() if own != x["value"] and own.isupper() else made_up]
                    at = x["end"]
                made.append("".join(parts) + text[at:])
            yield pa.RecordBatch.from_arrays([batch.column("record"), pa.array(made, pa.string()), pa.array([len(x) for x in batch.column("entities").to_pylist()], pa.int32())], ["record", "clean", "entities"])

    text = F.col(text_column)
    row_key = F.xxhash64(*[F.col(f"`{name}`") for name in docs.columns])
    rows = docs.select(F.struct("*").alias("record"), text.alias("text"), row_key.alias("key"))
    found = rows.mapInArrow(detect, T.StructType([*rows.schema.fields, T.StructField("entities", ENTITIES)]))
    mentions = found.select("key", F.explode("entities").alias("x")).select("key", "x.kind", "x.value").distinct().checkpoint()
    pairs = mentions.join(draw_surrogates(mentions.select("kind", "value").distinct(), key), ["kind", "value"])
    by_row = pairs.groupBy("key").agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias("pairs"))
    # Only texts that hold something are moved to meet their surrogates.
    schema = T.StructType([rows.schema["record"], T.StructField("clean", T.StringType()), T.StructField("entities", T.IntegerType())])
    changed = found.where(F.size("entities") > 0).join(by_row, "key").select("record", "text", "entities", "pairs").mapInArrow(write, schema)
    return found.where(F.size("entities") == 0).select("record", F.col("text").alias("clean"), F.lit(0).alias("entities")).union(changed)


def pseudonymised_documents(spark, tables_dir: str) -> DataFrame:
    """Each document's text with surrogates for personal data, and how many were put in.

    The key comes from the session's setting KEY_CONF, so that releases can share
    their surrogates. Where it is unset, each run draws a key of its own.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return replace_entities(docs, key=spark.conf.get(KEY_CONF, None) or token_hex(32)).select("record.doc_id", F.col("clean").alias("text"), "entities")
