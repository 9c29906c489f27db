"""Conversation repair against trying every sequence of edits.

All turns are made up for the tests, with faults on purpose.
"""

from __future__ import annotations

import itertools
import random
import re

import pytest

from kcentric.llm.conversation_repair import _repaired, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def tried_edits(initials, faults, most_inserted=4):
    """Least cost and letters over all sequences of edits, by trying them."""
    best = None

    def go(at, roles, letters, cost, inserted):
        nonlocal best
        if best and cost > best[0]:
            return
        if at == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, letters), (cost, letters))
        if inserted < most_inserted:
            for role in "ua":
                go(at, roles + role, letters + "I", cost + 2, inserted + 1)
        if at < len(initials):
            go(at + 1, roles, letters + "D", cost + 3, inserted)
            if faults[at] not in "bd":
                more = cost + (faults[at] == "t")
                go(at + 1, roles + initials[at], letters + "K", more, inserted)
                for role in "ua":
                    go(at + 1, roles + role, letters + "R", more + 2, inserted)

    go(0, "", "", 0, 0)
    return best


def test_every_short_conversation_is_repaired_at_least_cost():
    for length in range(4):
        for initials in itertools.product("sua ", repeat=length):
            for faults in itertools.product("-bt", repeat=length):
                asked = "".join(initials), "".join(faults)
                assert cheapest_edits(*asked) == tried_edits(*asked), asked


def test_longer_conversations_are_repaired_at_least_cost():
    rng = random.Random(11)
    for _ in range(150):
        length = rng.randint(4, 6)
        asked = "".join(rng.choices("suax", [1, 4, 4, 1], k=length)), "".join(rng.choices("-bdt", [6, 1, 1, 2], k=length))
        assert cheapest_edits(*asked) == tried_edits(*asked, most_inserted=3), asked


def test_a_very_long_conversation():
    cost, letters = cheapest_edits("s" + "ua" * 20_000 + "u", "-" * 40_002)
    assert (cost, letters) == (2, "K" * 40_002 + "I")


def test_repaired_turns_keep_their_words():
    turns = [{"role": r, "text": t} for r, t in [("system", "A."), ("assistant", "B."), ("user", "C"), ("user", "D.")]]
    left = _repaired(turns, "KRDID")
    assert [(t["role"], t["text"]) for t in left] == [("system", "A."), ("user", "B."), ("assistant", "")]


def test_odd_turns(spark):
    rows = [
        (1, 1, "assistant", "Yes."), (1, 0, "user", "Is it so?"),
        (2, None, "user", "First."), (2, 5, "assistant", "No stop"), (2, 9, "user", " \t"), (2, 9, None, None),
        (3, 0, "user", "Same."), (3, 0, "user", "Same."), (3, 1, "assistant", "Ok."),
        (4, None, "", "Who?"), (None, 1, "user", "Lost."),
    ]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA + ", one string")
    ids = spark.createDataFrame([(1,), (7,), (None,)], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(turns, ids).collect()}
    assert sorted(found) == [1, 2, 3, 4, 7]
    counts = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert counts(found[1]) == (0, 0, 0, 0, 0, 0, "KK")
    assert counts(found[2]) == (3, 2, 0, 1, 2, 7, "KKDD")
    assert counts(found[3]) == (0, 0, 1, 0, 1, 3, "KDK")
    assert counts(found[4]) == (0, 0, 0, 0, 0, 3, "D")
    assert counts(found[7]) == (0, 0, 0, 0, 0, 0, "") and found[7].repaired == []
    assert [tuple(t) for t in found[1].repaired] == [("user", "Is it so?"), ("assistant", "Yes.")]


def test_without_turns(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("partitions", [1, 7])
def test_the_order_of_rows_does_not_matter(spark, partitions):
    rows = [(c, t, "user" if t % 2 else "assistant", f"Turn {t}.") for c in range(5) for t in range(9)]
    random.Random(partitions).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    assert {r.audit for r in repair_conversations(turns).collect()} == {cheapest_edits("auauauaua", "-" * 9)[1]}
