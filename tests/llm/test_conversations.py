"""Conversation repair against a search through all possible edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from cartwheel.llm.conversations import Repair, repair_report, repaired

TURN = st.tuples(st.sampled_from("suax"), st.booleans(), st.booleans())


def best_of_all(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Price and letters of the cheapest edits, trying all, with up to two insertions at each place."""
    found = []
    for inserted in product(range(3), repeat=len(turns) + 1):
        for edits in product("DKR", repeat=len(turns)):
            price, kept, letters = 5 * sum(inserted), "I" * inserted[0], "I" * inserted[0]
            for (initial, must_go, cut_off), edit, more in zip(turns, edits, inserted[1:]):
                if must_go and edit != "D":
                    break
                price += {"D": 2, "K": 0, "R": 1}[edit] + (5 if cut_off and edit != "D" else 0)
                kept += {"D": "", "K": initial, "R": "I"}[edit] + "I" * more
                letters += edit + "I" * more
            else:
                # I stands for a user or assistant turn, whichever fits.
                if re.fullmatch("(s?([uI][aI])+)?", kept):
                    found.append((price, letters))
    return min(found)


@settings(max_examples=150, deadline=None)
@given(st.lists(TURN, max_size=4))
def test_cheapest_edits_equal_full_search(turns):
    repair = Repair()
    letters = "".join([repair.add(*t) for t in turns])
    assert letters + repair.finish() == best_of_all(turns)[1]


def plain_edits(turns: list[tuple[str, bool, bool]]) -> str:
    """The same, keeping the whole string of edits for each state."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}
    for initial, must_go, cut_off in turns:
        found: dict[str, list[tuple[int, str]]] = {}
        for state, (price, letters) in best.items():
            found.setdefault(state, []).append((price + 2, letters + "D"))
            if must_go:
                continue
            price += 5 * cut_off
            if state == "" and initial == "s":
                found.setdefault("s", []).append((price, letters + "K"))
            for _ in range(3):
                state = after[state]
                found.setdefault(state, []).append(
                    (price, letters + "K") if initial == state else (price + 1, letters + "R"))
                price, letters = price + 5, letters + "I"
        best = {state: min(x) for state, x in found.items()}
    ends = {"": "", "a": "", "u": "I", "s": "II"}
    return min((price + 5 * len(ends[s]), letters + ends[s]) for s, (price, letters) in best.items())[1]


@settings(max_examples=300, deadline=None)
@given(st.lists(TURN, max_size=60))
def test_settled_edits_equal_whole_strings(turns):
    repair = Repair()
    letters = "".join([repair.add(*t) for t in turns])
    assert letters + repair.finish() == plain_edits(turns)


def test_a_long_conversation_leaves_memory_as_it_streams():
    repair, waiting = Repair(), 0
    for k in range(100_000):
        waiting += 1 - len(repair.add("ua"[k % 2], k % 9 == 0, k % 7 == 0).replace("I", ""))
        assert waiting < 100


def test_many_turns_may_stay_open():
    """Of an odd number of turns that all need a new role, the first one goes, which only the end shows."""
    for turns in (20_000, 20_001):
        repair = Repair()
        letters = "".join([repair.add("x", False, False) for _ in range(turns)]) + repair.finish()
        assert letters == "D" * (turns % 2) + "R" * (turns - turns % 2)


def turn(spark, *rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, fault string")


def test_repaired_turns(spark):
    rows = repaired(turn(
        spark, (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 2, "user", "Hello there."),
        (1, 4, "assistant", " \n"), (2, 0, "assistant", "cut off"), (3, None, "user", "First."),
        (3, 7, "assistant", "x" * 3_000_000 + ". "))).collect()
    found = {}
    for r in rows:
        found.setdefault(r.conv_id, []).append((r.turn, r.edit, r.role, r.text and r.text[:5], r.fault, r.illegal, r.cost))
    assert found == {
        1: [(0, "K", "system", "Be ki", None, False, 0), (1, "K", "user", "Hi!", None, False, 0),
            (1, "D", None, None, "duplicate", True, 2), (2, "R", "assistant", "Hello", None, True, 1),
            (4, "D", None, None, "blank", False, 2)],
        2: [(0, "D", None, None, "truncated", False, 2)],
        3: [(None, "K", "user", "First", None, False, 0), (7, "K", "assistant", "xxxxx", None, False, 0)]}


def test_report(spark):
    rows = {r.conv_id: tuple(r)[1:] for r in repair_report(turn(
        spark, (1, 0, "user", "A?"), (1, 3, "assistant", "B."), (1, 3, "tool", "b"), (2, None, None, None),
        (None, 5, "user", "C."), (None, 6, "user", "D."))).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert rows == {1: (2, 0, 0, 1, 1, 2, "KKD", sha("user:A?\nassistant:B.")), 2: (0, 1, 0, 0, 0, 2, "D", sha("")),
                    None: (0, 0, 0, 0, 1, 1, "KR", sha("user:C.\nassistant:D."))}


def test_no_turns(spark):
    assert repair_report(turn(spark)).count() == 0
