"""Repair the structure of conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Iterative-deepening A* finds the edits: a depth-first search tries them in the order of their
letters under a cost bound, which rises to the least cost that the last round ran into, until a
round ends in a sound conversation. What a failed state needs at least is kept in a table, so no state
fails twice at the same bound, and the first path found is the cheapest one and, of equally
cheap ones, the first in alphabetical order.

Long conversations are searched in blocks of turns, the last first: once the cheapest cost from
each state at a block's end is known, the block before it can be searched alone. Work thus grows with the
number of turns, and no search goes deeper than a block.

Texts never meet in memory: a task reads a conversation's turns twice, first without texts to choose
the edits, then with them to carry the edits out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Edits by their letters: delete a turn, insert an empty one, keep it, change its role.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: Added when a turn that breaks off is kept or changed.
CUT_COST = 5
#: States of a conversation: empty, after its system turn, after a user turn, after an assistant turn. For each,
#: the role that must come next, the state this leads to, and the inserts that complete the conversation.
NEXT_ROLE = "uuau"
NEXT_STATE = (2, 2, 3, 2)
COMPLETE = ("", INSERT * 2, INSERT, "")
ROLES = {"u": "user", "a": "assistant"}
BLOCK_TURNS = 50
#: Values of the column fault, in order of precedence.
FAULTS = ("blank", "duplicate", "truncated")
GONE = "-"

SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class BlockSearch:
    """Cheapest edits of a run of turns, given what each state costs after them.

    A turn is the initial of its role, in upper case if it breaks off, or GONE if it has to be deleted.
    """

    def __init__(self, turns: str, after: tuple[int, ...]):
        self.turns, self.after = turns, after
        least = [0] * (len(turns) + 1)
        least[-1] = min(after)
        for i in reversed(range(len(turns))):  # a turn that must go or breaks off costs a deletion at least
            least[i] = least[i + 1] + (0 if turns[i].islower() else COST[DELETE])
        #: What each state is known to need at least; failed searches raise it.
        self.need = [[n] * 4 for n in least]
        self.need[-1] = list(after)

    def moves(self, i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits in the order of their letters, with their cost and where they lead."""
        turn = self.turns[i]
        yield DELETE, COST[DELETE], i + 1, state
        yield INSERT, COST[INSERT], i, NEXT_STATE[state]
        if turn == GONE:
            return
        extra, role = CUT_COST if turn.isupper() else 0, turn.lower()
        if role == NEXT_ROLE[state]:
            yield KEEP, extra, i + 1, NEXT_STATE[state]
        else:
            if role == "s" and state == 0:
                yield KEEP, extra, i + 1, 1
            yield REROLE, COST[REROLE] + extra, i + 1, NEXT_STATE[state]

    def descend(self, i: int, state: int, budget: int) -> tuple[str, int] | None:
        """First edits that stay within the budget and the state they end in; None if there are none."""
        if i == len(self.turns):
            return ("", state) if self.after[state] <= budget else None
        least = None
        for edit, cost, j, to in self.moves(i, state):
            if cost + self.need[j][to] <= budget and (rest := self.descend(j, to, budget - cost)):
                return edit + rest[0], rest[1]
            least = cost + self.need[j][to] if least is None else min(least, cost + self.need[j][to])
        self.need[i][state] = max(least, self.need[i][state])
        return None

    def solve(self, state: int) -> tuple[int, str, int]:
        """Cost with all that follows, edits of the block, and the state after it."""
        while True:
            bound = self.need[0][state]
            if found := self.descend(0, state, bound):
                return bound, *found


@lru_cache(maxsize=50_000)
def solve_block(turns: str, after: tuple[int, ...], states: tuple[int, ...]) -> tuple[tuple[int, str, int], ...]:
    search = BlockSearch(turns, after)
    return tuple(search.solve(state) for state in states)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the edits that make a conversation sound; turns as in BlockSearch."""
    after, solved = tuple(COST[INSERT] * len(edits) for edits in COMPLETE), []
    for start in reversed(range(0, len(turns), BLOCK_TURNS)):
        block = solve_block(turns[start : start + BLOCK_TURNS], after, (0, 1, 2, 3) if start else (0,))
        after = tuple(cost for cost, *_ in block)
        solved.append(block)
    state, audit = 0, []
    for block in reversed(solved):
        _, edits, state = block[state]
        audit.append(edits)
    return after[0], "".join(audit) + COMPLETE[state]


class Conversation:
    """One conversation while its turns pass by, first without texts, then with them."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.codes, self.last_role, self.edits = conv_id, bytearray(), None, None
        self.count = dict.fromkeys((*FAULTS, "illegal"), 0)
        self.first = self.last = None
        self.turn_numbers = self.place = 0
        self.digest = hashlib.sha256()

    def look_at(self, turn: int | None, role: str, fault: str | None) -> None:
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.turn_numbers += turn != self.last
            self.last = turn
        if fault:
            self.count[fault] += 1
        initial = role[:1]
        if self.last_role is not None:
            self.count["illegal"] += self.last_role + initial not in ("su", "ua", "au")
        self.last_role = initial
        known = initial if initial and initial in "sua" else "x"
        self.codes += (GONE if fault in FAULTS[:2] else known.upper() if fault else known).encode()

    def choose_edits(self) -> None:
        self.cost, self.audit = cheapest_edits(self.codes.decode())
        self.edits, self.state = iter(self.audit), 0

    def _add(self, role: str, text: str) -> tuple[int | None, int, str, str]:
        self.state = 1 if role[:1] == "s" else NEXT_STATE[self.state]
        self.digest.update(f"{chr(10) if self.place else ''}{role}:{text}".encode())
        self.place += 1
        return self.conv_id, self.place, role, text

    def _role(self) -> str:
        return ROLES[NEXT_ROLE[self.state]]

    def carry_out(self, role: str, text: str) -> Iterator[tuple]:
        """The repaired turns up to and with this one."""
        for edit in self.edits:
            if edit == INSERT:
                yield self._add(self._role(), "")
                continue
            if edit != DELETE:
                yield self._add(role if edit == KEEP else self._role(), text)
            return

    def finish(self) -> Iterator[tuple]:
        """The turns inserted after the last one."""
        if self.edits is None:
            self.choose_edits()
        for _ in self.edits:
            yield self._add(self._role(), "")

    def summary(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turn_numbers
        return self.conv_id, gaps, *self.count.values(), self.cost, self.audit, self.digest.hexdigest()


def fault(end: Column, repeated: Column) -> Column:
    """The first fault of a turn with this last visible character: none, said before, no end of a sentence; else null."""
    return (F.when(end == "", FAULTS[0]).when(repeated, FAULTS[1])
            .when(~end.isin(".", "!", "?"), FAULTS[2]))


def _twice_in_order(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation in one piece: a row for its id, its turns with faults but no texts, its turns with texts."""
    plain = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                         *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    # turns of the same number go by role and text, of which the beginning and a checksum suffice
    keyed = plain.withColumns({"head": F.substring("text", 1, 64), "print": F.xxhash64("text")})
    order = ["turn", "role", "head", "print"]
    ends = keyed.withColumn("end", F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))).drop("text")
    earlier = Window.partitionBy("conv_id", "role", "print").orderBy("turn")
    outline = ends.withColumn("fault", fault(F.col("end"), F.row_number().over(earlier) > 1)).drop("end")
    every = outline.withColumn("step", F.lit(1)).unionByName(keyed.withColumn("step", F.lit(2)), allowMissingColumns=True)
    if conversations is not None:
        every = every.unionByName(conversations.select("conv_id", F.lit(0).alias("step")).distinct(), allowMissingColumns=True)
    return every.repartition("conv_id").sortWithinPartitions("conv_id", "step", *order).select(
        "conv_id", "step", "turn", "role", "fault", "text")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple], list[tuple]]]:
    """Repaired turns and summaries of finished conversations, for each batch of `_twice_in_order`."""
    now = None
    for batch in batches:
        turns: list[tuple] = []
        done: list[tuple] = []
        for conv_id, step, turn, role, fault, text in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or conv_id != now.conv_id:
                if now is not None:
                    turns += now.finish()
                    done.append(now.summary())
                now = Conversation(conv_id)
            if step == 1:
                now.look_at(turn, role, fault)
            elif step == 2:
                if now.edits is None:
                    now.choose_edits()
                turns += now.carry_out(role, text)
        yield turns, done
    if now is not None:
        yield list(now.finish()), [now.summary()]


def _arrow(rows: list[tuple], schema: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.values())], list(schema))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after the cheapest repair: conv_id, place (from 1), role and text.

    `turns` has the columns conv_id, turn, role and text; others are ignored. A null role or text counts as
    a blank. Turns are taken by number, those without one first, and those of the same number by
    role and text. Blank turns and repeated ones (same role and text) go; turns that break off, without the
    end of a sentence, go unless that costs more. Conversations of which nothing is left have no rows.
    """
    schema = {"conv_id": pa.int64(), "place": pa.int64(), "role": pa.string(), "text": pa.string()}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for repaired, _ in _repair(batches):
            yield _arrow(repaired, schema)

    return _twice_in_order(turns, None).mapInArrow(write, "conv_id long, place long, role string, text string")


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong in each conversation, and the edits that `repair_conversations` makes.

    Returns conv_id; gaps, the turn numbers that are missing; blank, duplicate and truncated, the turns by their
    first fault; illegal, the neighbouring turns whose roles don't follow each other; cost and audit, the
    letters of the edits in order; and repaired_sha256, a digest of the repaired lines role:text.
    Conversations that stand in `conversations` (column conv_id) but have no turns are reported with zeros.
    """
    schema = {f.split()[0]: pa.string() if f.endswith("string") else pa.int64() for f in SUMMARY.split(", ")}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, done in _repair(batches):
            yield _arrow(done, schema)

    return _twice_in_order(turns, conversations).mapInArrow(write, SUMMARY)
