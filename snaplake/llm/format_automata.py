"""Probabilistic automata inferred from examples of a format.

The examples form a prefix tree over character classes. States whose next steps
and ends are as frequent as chance allows are merged, from the root outwards,
which turns the tree into a small automaton with loops.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable

#: Alphabets from narrow to wide: the class of a character is the narrowest one that holds its whole part of the text.
_ALPHABETS = [(symbol, re.compile(pattern), size) for symbol, pattern, size in (
    ("0", "[0-9]+", 10), ("w", "[A-Z]?[a-z]+", 26), ("W", "[A-Z]+", 26), ("h", "[0-9a-f]+", 16), ("H", "[0-9A-F]+", 16),
    ("l", "[0-9a-z]+", 36), ("U", "[0-9A-Z]+", 36), ("b", "[0-9A-Za-z]+", 62), ("c", ".+", 66),
)]
_SIZES = {symbol: size for symbol, _, size in _ALPHABETS}


class State:
    def __init__(self):
        self.count = self.ends = 0
        self.steps: dict[str, int] = {}
        self.next: dict[str, State] = {}


def _same(part: str) -> str:
    return next((symbol for symbol, pattern, _ in _ALPHABETS if pattern.fullmatch(part)), "c") * len(part)


def classes(text: str) -> str:
    """The class of each character. Random strings of one format and length share one class string, so few stand for many."""
    made = []
    for part in re.split(r"([.=])", text):
        inner = [_same(x) if x.isalnum() else x for x in re.split(r"([^0-9A-Za-z]+)", part) if x]
        # Signs between words or numbers are structure; in random characters they are letters like others.
        made += inner if len(inner) == 1 or all(x[0] in "0wW" or not x[0].isalnum() for x in inner) else ["c" * len(part)]
    return "".join(made)


def _close(hits: int, of: int, hits2: int, of2: int, alpha: float) -> bool:
    """Hoeffding's bound: could both frequencies come from one probability?"""
    if not of or not of2:
        return True
    return abs(hits / of - hits2 / of2) < math.sqrt(0.5 * math.log(2 / alpha)) * (of**-0.5 + of2**-0.5)


def _compatible(a: State, b: State, alpha: float) -> bool:
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        if not _close(a.ends, a.count, b.ends, b.count, alpha):
            return False
        for symbol in a.steps.keys() | b.steps.keys():
            if not _close(a.steps.get(symbol, 0), a.count, b.steps.get(symbol, 0), b.count, alpha):
                return False
            if symbol in a.next and symbol in b.next:
                todo.append((a.next[symbol], b.next[symbol]))
    return True


def _fold(into: State, tree: State) -> None:
    """Adds the counts of a subtree to the automaton from a state on."""
    todo = [(into, tree)]
    while todo:
        into, tree = todo.pop()
        into.count += tree.count
        into.ends += tree.ends
        for symbol, count in tree.steps.items():
            into.steps[symbol] = into.steps.get(symbol, 0) + count
            if symbol in into.next:
                todo.append((into.next[symbol], tree.next[symbol]))
            else:
                into.next[symbol] = tree.next[symbol]


def infer(examples: Iterable[str], alpha: float = 0.05) -> State:
    return infer_counted(Counter(map(classes, examples)), alpha)


def infer_counted(counts: dict[str, int], alpha: float = 0.05) -> State:
    """The automaton of examples given as class strings and how many have each."""
    root = State()
    for symbols, count in sorted(counts.items()):
        state = root
        for symbol in symbols:
            state.count += count
            state.steps[symbol] = state.steps.get(symbol, 0) + count
            state = state.next.setdefault(symbol, State())
        state.count += count
        state.ends += count
    kept, border = [root], [(root, symbol) for symbol in sorted(root.next)]
    while border:
        parent, symbol = border.pop(0)
        state = parent.next[symbol]
        if any(state is x for x in kept):
            continue
        twin = next((x for x in kept if _compatible(x, state, alpha)), None)
        if twin is None:
            kept.append(state)
            border += [(state, x) for x in sorted(state.next)]
        else:
            parent.next[symbol] = twin
            _fold(twin, state)
            border += [(x, s) for x in kept for s in sorted(x.next) if not any(x.next[s] is y for y in kept) and (x, s) not in border]
    return root


def table(root: State) -> list[tuple[float, dict[str, tuple[float, int]]]]:
    """States as (log probability of the end, steps as {class: (log probability of each character, state)})."""
    states, rows = [root], []
    for state in states:
        row = {}
        for symbol, after in state.next.items():
            at = next((i for i, x in enumerate(states) if x is after), None)
            if at is None:
                at = len(states)
                states.append(after)
            row[symbol] = (math.log(state.steps[symbol] / state.count / _SIZES.get(symbol, 1)), at)
        rows.append((math.log(max(state.ends, 0.01) / state.count), row))
    return rows


def likelihood(rows: list, text: str) -> float:
    """Log probability of a text; a step that no example took costs as much as one in a million."""
    return class_likelihood(rows, classes(text))


def class_likelihood(rows: list, symbols: str) -> float:
    at, total = 0, 0.0
    for symbol in symbols:
        cost, at = rows[at][1].get(symbol, (-13.8, at))
        total += cost
    return total + rows[at][0]
