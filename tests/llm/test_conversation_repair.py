"""Conversation repair against a search over single edits, on turns made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from snaplake.llm import conversation_repair as R

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns):
    """Of (role, text, fault): least cost, first edits in the alphabet, and what they leave. Takes one edit at a time."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, left = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, edits, left
        if (at, last) in done:
            continue
        done.add((at, last))
        for new, name in (("u", "user"), ("a", "assistant")):
            if (last, new) in NEXT:
                heapq.heappush(heap, (cost + 3, edits + "I", at, new, (*left, f"{name}:")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last, left))
            if fault in ("", "truncated"):
                extra = 3 if fault else 0
                if (last, role[:1]) in NEXT:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, role[:1], (*left, f"{role}:{text}")))
                for new, name in (("u", "user"), ("a", "assistant")):
                    if (last, new) in NEXT:
                        heapq.heappush(heap, (cost + extra + 3, edits + "R", at + 1, new, (*left, f"{name}:{text}")))


def expected(rows):
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    seen, turns = set(), []
    for _, role, text in rows:
        letters = re.findall("[^\x20\x09-\x0D]", text)
        fault = "blank" if not letters else "duplicate" if (role, text) in seen else "truncated" if letters[-1] not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, text, fault))
    cost, edits, left = cheapest(turns)
    numbers = {t for t, _, _ in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    faults = [sum(f == x for _, _, f in turns) for x in ("blank", "duplicate", "truncated")]
    return (gaps, *faults, illegal, cost, edits), "\n".join(left)


@pytest.mark.parametrize("piece_turns", [4, 256])
def test_repairs_equal_a_search_over_single_edits(spark, monkeypatch, piece_turns):
    monkeypatch.setattr(R, "PIECE_TURNS", piece_turns)
    rng = random.Random(4)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", "", None]
    texts = ["a.", "b", "", "c!", None, " \n", "d? ", "e", "f.", "g.", "h.", "i.", "é"]
    conversations = {c: [(rng.choice([None, *range(40)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 50))] for c in range(40)}
    rows = [(c, *turn, "clash") for c, turns in conversations.items() for turn in turns]
    repair = R.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string").repartition(3))
    digests = {r.conv_id: r.sha256 for r in R.conversation_digests(repair.turns).collect()}
    found = {r.conv_id: tuple(r)[1:] for r in repair.report.collect()}
    for c, turns in conversations.items():
        report, left = expected(turns)
        assert found[c] == report
        assert digests.get(c) == (hashlib.sha256(left.encode()).hexdigest() if left else None)


def test_repaired_turns_keep_their_texts(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Anyone?"), (1, 2, "assistant", "Yes."), (None, 0, "assistant", "Lost.")]
    repair = R.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    found = [(r.conv_id, r.edit, r.role, r.text) for r in repair.turns.orderBy("conv_id", "place", "step").collect()]
    assert found == [(None, "I", "user", ""), (None, "K", "assistant", "Lost."), (1, "K", "user", "Hi."), (1, "I", "assistant", ""), (1, "K", "user", "Anyone?"), (1, "K", "assistant", "Yes.")]
    assert R.repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).report.count() == 0
