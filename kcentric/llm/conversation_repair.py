"""Repair conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation may begin with a system turn, and then user and
assistant alternate, beginning with the user and ending with the assistant. The
repair is the cheapest sequence of edits that leads there:

======  ==================================================  ====
letter  edit                                                cost
======  ==================================================  ====
K       keep a turn                                         0
R       give a turn the role of user or assistant           2
D       delete a turn                                       3
I       insert an empty turn of the user or the assistant   2
======  ==================================================  ====

A turn without text and one that repeats an earlier turn must go. A turn that
does not end with a full stop, question or exclamation mark adds 1 where it
stays. Among repairs of equal cost, the one whose letters come first in ASCII
order is taken.

The edits form a lattice: a place is the number of turns used up and what the
repaired conversation ended with so far. Two searches by least cost, one from
each end, settle places until they meet. All places where they meet at the least
total cost are kept, and the letters are then read off along the cheapest paths
through these places. Spark brings the turns of each conversation together;
conversations with the same roles and faults share one search.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

# Role initials that may follow what the repaired conversation ended with so far
# (nothing at its start). It is complete where it ended with nothing or with "a".
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
FORMER = {"": [], "s": [""], "u": ["", "s", "a"], "a": ["u"]}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}  # roles that turns are given

Place = tuple[int, str]
TURNS = "array<struct<role: string, text: string>>"


def _stay(initial: str, fault: str, role: str) -> tuple[str, int] | None:
    """Letter and cost of having a turn stay with a role that begins with ``role``."""
    if fault in "bd" or (initial != role and role not in ROLES):
        return None
    letter, cost = ("K", 0) if initial == role else ("R", REROLE)
    return letter, cost + (CUT_OFF if fault == "t" else 0)


def _edits(place: Place, initials: str, faults: str) -> list[tuple[str, int, Place]]:
    """Letter, cost and next place of every edit."""
    at, ended = place
    found = [("I", INSERT, (at, role)) for role in NEXT[ended] if role in ROLES]
    if at < len(initials):
        found.append(("D", DELETE, (at + 1, ended)))
        for role in NEXT[ended]:
            if stay := _stay(initials[at], faults[at], role):
                found.append((*stay, (at + 1, role)))
    return found


def _edits_back(place: Place, initials: str, faults: str) -> list[tuple[str, int, Place]]:
    """Letter, cost and former place of every edit that leads to ``place``."""
    at, ended = place
    found = [("I", INSERT, (at, former)) for former in FORMER[ended] if ended in ROLES]
    if at:
        found.append(("D", DELETE, (at - 1, ended)))
        if ended and (stay := _stay(initials[at - 1], faults[at - 1], ended)):
            found += [(*stay, (at - 1, former)) for former in FORMER[ended]]
    return found


class _Search:
    """Settles places by their least cost from the places it starts at."""

    def __init__(self, starts: list[Place], edits: Callable[[Place], list]) -> None:
        self.heap = [(0, place) for place in starts]
        self.edits = edits
        self.settled: dict[Place, int] = {}

    def least(self) -> float:
        """Cost of the cheapest place not yet settled."""
        while self.heap and self.heap[0][1] in self.settled:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle_next(self, other: dict[Place, int]) -> float:
        """Settle one place; returns the least cost of a path over it that meets
        what the other search has settled."""
        cost, place = heapq.heappop(self.heap)
        self.settled[place] = cost
        met = cost + other.get(place, float("inf"))
        for _, added, reached in self.edits(place):
            met = min(met, cost + added + other.get(reached, float("inf")))
            if reached not in self.settled:
                heapq.heappush(self.heap, (cost + added, reached))
        return met


@lru_cache(maxsize=50_000)
def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the repair of turns with these role initials and faults
    (``b`` blank, ``d`` duplicate, ``t`` truncated, ``-`` none)."""
    ahead = _Search([(0, "")], lambda place: _edits(place, initials, faults))
    behind = _Search([(len(initials), e) for e in COMPLETE], lambda place: _edits_back(place, initials, faults))
    best = float("inf")
    # Up to and with the least total cost, so that every equally cheap crossing is found.
    while (front := ahead.least()) + (back := behind.least()) <= best and min(front, back) < float("inf"):
        one, other = (ahead, behind) if front <= back else (behind, ahead)
        best = min(best, one.settle_next(other.settled))

    # Least cost to an end from each place: carried over the crossings to the start,
    # later turns first and, between turns, the dearer places first.
    rest = dict(behind.settled)
    for place in sorted(ahead.settled, key=lambda p: (-p[0], -ahead.settled[p])):
        if place not in rest:
            onward = [cost + rest[to] for _, cost, to in ahead.edits(place) if to in rest]
            rest[place] = min(onward, default=float("inf"))
    place, letters = (0, ""), []
    while rest[place] or place[0] < len(initials):
        cheapest = [e for e in ahead.edits(place) if e[1] + rest.get(e[2], float("inf")) == rest[place]]
        letter, _, place = min(cheapest)
        letters.append(letter)
    return int(best), "".join(letters)


def _repaired(turns: list[dict], letters: str) -> list[dict]:
    """The turns that the edits leave behind."""
    left, ended, rows = [], "", iter(turns)
    for letter in letters:
        turn = {"role": None, "text": ""} if letter == "I" else next(rows)
        if letter == "D":
            continue
        role = turn["role"] if letter == "K" else ROLES[NEXT[ended][-1]]
        left.append({"role": role, "text": turn["text"]})
        ended = role[0]
    return left


def _repair(turns: list[dict]) -> dict:
    """Faults, cost, letters and repaired turns of one conversation."""
    seen, faults = set(), []
    for turn in turns:
        key, text = (turn["role"], turn["text"]), (turn["text"] or "").rstrip(BLANKS)
        faults.append("b" if not text else "d" if key in seen else "-" if text[-1] in ".!?" else "t")
        seen.add(key)
    initials = "".join((turn["role"] or " ")[0] for turn in turns)
    numbers = {turn["turn"] for turn in turns} - {None}
    cost, letters = cheapest_edits(initials, "".join(faults))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": faults.count("b"),
        "duplicate": faults.count("d"),
        "truncated": faults.count("t"),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": letters,
        "repaired": _repaired(turns, letters),
    }


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repair every conversation of ``turns`` (``conv_id, turn, role, text``).

    One row per conversation: ``conv_id``; ``gaps``, how many turn numbers are
    missing between the lowest and the highest; ``blank``, ``duplicate`` and
    ``truncated``, the turns by their first fault in this order; ``illegal``, the
    neighbours whose roles may not follow each other; ``cost`` and ``audit``, the
    letters of the edits in order; and ``repaired``, the turns left.

    ``conversations`` may name conversations by ``conv_id`` that get a row even
    without turns: zeros, no edits and no turns. Turns are taken by their number,
    those without one first, and equal numbers by role and text. Null texts are
    blank and null or empty roles fit nowhere. Turns without a ``conv_id`` belong to
    no conversation and are left out. Other columns are not read. A conversation is
    repaired in one task, as its repaired turns are one value of the result.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), "role", "text").alias("one")
    rows = turns.select("conv_id", turn)
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).alias("one")))
    gathered = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
    kind = gathered.schema["conv_id"].dataType.simpleString()
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])
    fields = [(name, pa.int64()) for name in numbers] + [("audit", pa.string()), ("repaired", pa.list_(turn_type))]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.RecordBatch.from_pylist([_repair(t.as_py()) for t in batch["turns"]], pa.schema(fields))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *found.columns], ["conv_id", *found.schema.names])

    longs = ", ".join(f"{name} long" for name in numbers)
    return gathered.mapInArrow(repair, f"conv_id {kind}, {longs}, audit string, repaired {TURNS}")
