"""Repair of conversations against an exhaustive search, on small made-up chat turns."""

import hashlib
import heapq
import random

import pytest

from ordermart.llm import conversations

SCHEMA = "conv_id long, turn int, role string, text string, place string, fault int"


def cheapest_by_force(turns: str) -> tuple[int, str]:
    """Uniform-cost search over (turns read, roles so far as far as they matter), ties by the edits' letters."""
    queue = [(0, "", 0, 0)]
    seen = set()
    while queue:
        cost, edits, i, state = heapq.heappop(queue)
        if i == len(turns) and state in (0, 3):
            return cost, edits
        if (i, state) in seen:
            continue
        seen.add((i, state))
        heapq.heappush(queue, (cost + 5, edits + "I", i, 3 if state == 2 else 2))
        if i < len(turns):
            heapq.heappush(queue, (cost + 2, edits + "D", i + 1, state))
            if turns[i] != "-":
                cut = 5 * turns[i].isupper()
                heapq.heappush(queue, (cost + 1 + cut, edits + "R", i + 1, 3 if state == 2 else 2))
                to = {"s0": 1, "u0": 2, "u1": 2, "a2": 3, "u3": 2}.get(turns[i].lower() + str(state))
                if to:
                    heapq.heappush(queue, (cost + cut, edits + "K", i + 1, to))


@pytest.mark.parametrize("length", [0, 1, 2, 3, 5, 8, 49, 50, 51, 100, 160])
def test_edits_are_the_cheapest(length):
    rng = random.Random(length)
    for _ in range(60 if length < 20 else 8):
        turns = "".join(rng.choices("suaxSUAX-", (2, 9, 9, 1, 1, 2, 2, 1, 2), k=length))
        assert conversations.cheapest_edits(turns) == cheapest_by_force(turns), turns


def test_work_grows_with_the_number_of_turns():
    turns = "uuaasx-UA" * 5_000
    cost, edits = conversations.cheapest_edits(turns)
    assert cost > 0 and len(edits) - edits.count("I") == len(turns)


def test_repair_of_odd_turns(spark):
    # made-up turns: null role, text, number and id; repeated and blank ones; system turn in the middle
    rows = [(1, 0, "user", "Hello.", "x", 1), (1, 1, "assistant", "Hi!", "x", 1), (1, 1, "assistant", "Hi!", "x", 1),
            (1, 4, "user", " \n", "x", 1), (1, 5, None, "Who?", None, None), (1, 6, "assistant", "cut off", "x", 1),
            (2, None, "system", "Be kind.", "x", 1), (2, 3, "user", None, "x", 1), (2, 4, "user", "Fine. ", "x", 1),
            (None, 0, "assistant", "Lost.", "x", 1), (4, 2, "user", "word " * 50_000 + ".", "x", 1), (4, 3, "assistant", "Long.", "x", 1)]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (4,), (9,), (None,)], "conv_id long")
    audits = {r.conv_id: r for r in conversations.audit_conversations(turns, ids).collect()}
    assert set(audits) == {1, 2, 4, 9, None}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(audits[9]) == (9, 0, 0, 0, 0, 0, 0, "", digest(""))
    one = audits[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated) == (2, 1, 1, 1)
    assert (one.cost, one.audit) == (8, "KKDDDD")
    assert one.repaired_sha256 == digest("user:Hello.\nassistant:Hi!")
    assert (audits[4].cost, audits[4].audit, audits[4].illegal) == (0, "KK", 0)
    repaired = sorted((r.conv_id or 0, r.place, r.role, r.text[:9]) for r in conversations.repair_conversations(turns).collect())
    assert repaired == [(1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
                        (2, 1, "user", "Be kind."), (2, 2, "assistant", "Fine. "), (4, 1, "user", "word word"), (4, 2, "assistant", "Long.")]


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.audit_conversations(none, none).count() == 0
    assert conversations.repair_conversations(none).count() == 0
