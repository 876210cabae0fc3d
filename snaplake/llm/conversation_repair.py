"""Repairs the turn order of conversations by parsing them with a weighted grammar.

A sound conversation is empty, or an optional system turn and then pairs of user
and assistant turns. The grammar is in Chomsky normal form: a nonterminal stands
for getting from one state of that order to another, each turn rewrites to one
edit with its cost, and a span is two shorter spans. Between any two turns more
can be inserted. A cell holds, for each nonterminal, the cheapest edits of its
span, and of equally cheap ones the first in the alphabet.

Every way to split a span in two gives the same cell here, because a nonterminal
names the state between its halves. So spans of doubling length are enough, and
a conversation of any length is parsed in pieces that tasks share out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.llm.words import SPACES
from snaplake.runtime import run_folder

#: Turns that one piece of a conversation holds at most.
PIECE_TURNS = 256

#: What an edit costs. A truncated turn that is not deleted costs TRUNCATED more.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: States: nothing yet, and after a system, a user or an assistant turn. A sound end is nothing or an assistant turn.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(BEGIN, "s"): SYSTEM, (BEGIN, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}

#: By the states before and after a span: its least cost, and the edits as letters.
Cell = dict[tuple[int, int], tuple[int, str]]


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    out: Cell = {}
    for (a, b), (cost, edits) in left.items():
        for (c, d), (more, rest) in right.items():
            if b == c and (a, d) not in out or b == c and (cost + more, edits + rest) < out[a, d]:
                out[a, d] = (cost + more, edits + rest)
    return out


def parse(cells: list[Cell]) -> Cell:
    """The cell of a row of spans, built bottom-up: spans of one, two, four and so on."""
    while len(cells) > 1:
        pairs = [combine(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[2 * len(pairs) :]
    return cells[0]


def _insertions() -> Cell:
    """What inserted turns alone can do between two others: nothing, one step, or a pair."""
    none: Cell = {(s, s): (0, "") for s in range(4)}
    one: Cell = {(a, b): (INSERT, "I") for (a, role), b in FOLLOWS.items() if role != "s"}
    return combine(none | one, none | one)


INSERTIONS = _insertions()


def turn_cell(initial: str, fault: str) -> Cell:
    """One turn, by the first letter of its role and its fault (b, d, t, or a dash for none)."""
    cell: Cell = {(s, s): (DELETE, "D") for s in range(4)}
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        cell |= {(a, b): (REROLE + extra, "R") for (a, role), b in FOLLOWS.items() if role != "s"}
        cell |= {(a, b): (extra, "K") for (a, role), b in FOLLOWS.items() if role == initial}
    return combine(combine(INSERTIONS, cell), INSERTIONS)


TURNS = {(i, f): turn_cell(i, f) for i in "sua-" for f in "bdt-"}

#: What the two parsing steps return beside the conversation's id.
PIECES = "piece long, first long, initials string, faults string, n_turns long, low long, high long, cell array<struct<before: int, after: int, cost: long, edits: string>>"
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, plan array<struct<piece: long, first: long, edits: array<string>, roles: array<string>>>"
_ARROW_CELL = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
_ARROW_PLAN = pa.list_(pa.struct([("piece", pa.int64()), ("first", pa.int64()), ("edits", pa.list_(pa.string())), ("roles", pa.list_(pa.string()))]))


def _parse_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (conversation, piece, turns, firsts) with the turns' letters, their range and the piece's cell."""
    names = ["piece", "first", "initials", "faults", "n_turns", "low", "high", "cell"]
    for batch in batches:
        columns: dict[str, list] = {x: [] for x in names}
        for piece, turns, firsts in zip(*(batch.column(x).to_pylist() for x in ("piece", "turns", "firsts"))):
            first_seen = set(firsts)
            initials = "".join(t["initial"] for t in turns)
            faults = "".join(t["fault"] if t["fault"] == "b" or t["place"] in first_seen else "d" for t in turns)
            known = {t["turn"] for t in turns} - {None}
            cell = parse([TURNS[x] for x in zip(initials, faults)])
            entries = [{"before": a, "after": b, "cost": cost, "edits": edits} for (a, b), (cost, edits) in cell.items()]
            for name, value in zip(names, (piece, turns[0]["place"], initials, faults, len(known), min(known, default=None), max(known, default=None), entries)):
                columns[name].append(value)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), _ARROW_CELL]
        arrays = [pa.array(columns[x], k) for x, k in zip(names, kinds)]
        yield pa.RecordBatch.from_arrays([batch.column("conversation"), *arrays], ["conversation", *names])


def _plan(pieces: list[dict], audit: str) -> list[dict]:
    """The audit cut up again: for each turn its edit with the insertions before it, and the roles that come out."""
    state, at, out = BEGIN, 0, []
    for piece in pieces:
        edits, roles = [], []
        for initial in piece["initials"]:
            begin, given = at, ""
            while True:
                edit = audit[at]
                at += 1
                if edit == "D":
                    given += "-"
                else:
                    given += initial if edit == "K" else "a" if state == USER else "u"
                    state = FOLLOWS[state, given[-1]]
                if edit != "I":
                    break
            edits.append(audit[begin:at])
            roles.append(given)
        out.append({"piece": piece["piece"], "first": piece["first"], "edits": edits, "roles": roles})
    for _ in audit[at:]:  # insertions after the last turn
        out[-1]["roles"][-1] += "a" if state == USER else "u"
        state = ASSISTANT if state == USER else USER
    out[-1]["edits"][-1] += audit[at:]
    return out


def _repair(pieces: list[dict]) -> tuple:
    """A conversation's gaps, faults, illegal neighbours, least cost, edits, and the plan for its turns."""
    whole = parse([{(x["before"], x["after"]): (x["cost"], x["edits"]) for x in p["cell"]} for p in pieces])
    cost, audit = min(whole[BEGIN, end] for end in (BEGIN, ASSISTANT) if (BEGIN, end) in whole)
    initials, faults = ("".join(p[x] for p in pieces) for x in ("initials", "faults"))
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbered = [p for p in pieces if p["n_turns"]]
    gaps = 0
    if numbered:
        shared = sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
        gaps = numbered[-1]["high"] - numbered[0]["low"] + 1 - (sum(p["n_turns"] for p in numbered) - shared)
    return gaps, *(faults.count(x) for x in "bdt"), illegal, cost, audit, _plan(pieces, audit)


def _repair_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "plan"]
    kinds = [pa.int64()] * 6 + [pa.string(), _ARROW_PLAN]
    for batch in batches:
        found = list(zip(*(_repair(x) for x in batch.column("pieces").to_pylist()))) or [()] * 8
        yield pa.RecordBatch.from_arrays([batch.column("conversation"), *(pa.array(x, k) for x, k in zip(found, kinds))], ["conversation", *names])


class Repair(NamedTuple):
    """`turns` as they should be: conversation, place, step (in this order), edit, role, text.
    `report`: one row per conversation with gaps, blank, duplicate, truncated, illegal, cost and audit."""

    turns: DataFrame
    report: DataFrame


def _last_letter(text: Column) -> Column:
    return F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))


def repair_conversations(turns: DataFrame, id_column: str = "conv_id") -> Repair:
    """The cheapest edits that bring each conversation (id, turn, role, text) into sound order.

    Turns go by number, NULL first, then by role and text. Edits are K (keep), R
    (make it a user or assistant turn), D (delete) and I (insert an empty one).
    Blank turns and those whose role and text came before are always deleted. A turn
    is truncated if its last character is no full stop, exclamation or question
    mark; that costs more unless it is deleted. NULL in role or text counts as
    one space, so such a text is blank. Repeated rows are duplicates. `gaps` counts missing turn numbers. Turns of a NULL
    id are one conversation. Other columns are not read. No rows give no rows.
    A long conversation is parsed in pieces; only its edits, a letter a turn, come together.
    """
    spark = turns.sparkSession
    rows = turns.select(
        F.col(id_column).alias("conversation"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("arrival"),
    )
    rows = rows.withColumns({"digest": F.sha2(F.concat_ws(":", "role", "text"), 256), "head": F.substring("text", 1, 32)})
    # The row's arrival comes last, so that ranges can also split copies of one turn.
    order = [F.asc_nulls_first("conversation"), F.asc_nulls_first("turn"), *map(F.asc, ("role", "head", "digest", "arrival"))]
    folder = run_folder(spark, "conversation-repair")
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("head", "arrival").withColumn("place", F.monotonically_increasing_id())
    ordered.withColumn("piece", F.floor(F.col("place") / PIECE_TURNS)).write.parquet(f"{folder}/turns")
    stored = spark.read.schema(ordered.withColumn("piece", F.lit(0).cast("long")).schema).parquet(f"{folder}/turns")

    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    last = _last_letter(F.col("text"))
    fault = F.when(last == "", "b").when(last.isin(".", "!", "?"), "-").otherwise("t")
    letters = stored.select("conversation", "piece", F.struct("place", "turn", initial.alias("initial"), fault.alias("fault")).alias("letter"), F.lit(None).cast("long").alias("first"))
    seen = stored.groupBy("conversation", "digest").agg(F.min("place").alias("first"))
    seen = seen.select("conversation", F.floor(F.col("first") / PIECE_TURNS).alias("piece"), F.lit(None).cast(letters.schema["letter"].dataType).alias("letter"), "first")
    pieces = letters.unionByName(seen).groupBy("conversation", "piece").agg(F.array_sort(F.collect_list("letter")).alias("turns"), F.collect_list("first").alias("firsts"))

    own = f"conversation {turns.schema[id_column].dataType.simpleString()}"
    parsed = pieces.mapInArrow(_parse_pieces, f"{own}, {PIECES}")
    whole = parsed.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct(*parsed.columns[1:]))).alias("pieces"))
    whole.mapInArrow(_repair_conversations, f"{own}, {REPORT}").write.parquet(f"{folder}/report")
    report = spark.read.schema(f"{own}, {REPORT}").parquet(f"{folder}/report")

    plans = report.select(F.col("conversation").alias("of"), F.explode("plan").alias("plan")).select("of", "plan.*").withColumnRenamed("piece", "of_piece")
    both = stored.join(plans, F.col("conversation").eqNullSafe(F.col("of")) & (F.col("piece") == F.col("of_piece")))
    nth = (F.col("place") - F.col("first") + 1).cast("int")
    steps = both.select("conversation", "place", "role", "text", F.element_at("edits", nth).alias("edits"), F.element_at("roles", nth).alias("roles"))
    steps = steps.withColumn("step", F.explode(F.sequence(F.lit(1), F.length("edits")))).withColumns({"edit": F.substring("edits", F.col("step"), F.lit(1)), "to": F.substring("roles", F.col("step"), F.lit(1))})
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.col("to") == "u", "user").otherwise("assistant")
    text = F.when(F.col("edit") == "I", "").otherwise(F.col("text"))
    repaired = steps.where("edit <> 'D'").select(F.col("conversation").alias(id_column), "place", "step", "edit", role.alias("role"), text.alias("text"))
    return Repair(repaired, report.drop("plan").withColumnRenamed("conversation", id_column))


def conversation_digests(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The SHA-256 of each conversation's `role:text` lines, in the order of place and step.

    Such a digest needs the turns one after the other, so one task reads a
    conversation through; it holds one batch of turns at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            ids, done = [], []
            for conversation, line in zip(*(x.to_pylist() for x in batch.columns)):
                if state is None or conversation != current:
                    if state is not None:
                        ids.append(current)
                        done.append(state.hexdigest())
                    current, state = conversation, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(done, pa.string())], ["id", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field(0).type), pa.array([state.hexdigest()])], ["id", "sha256"])

    lines = turns.repartition(id_column).sortWithinPartitions(id_column, "place", "step").select(F.col(id_column).alias("id"), F.concat_ws(":", "role", "text").alias("line"))
    found = lines.mapInArrow(digest, f"id {turns.schema[id_column].dataType.simpleString()}, sha256 string")
    return found.withColumnRenamed("id", id_column)
