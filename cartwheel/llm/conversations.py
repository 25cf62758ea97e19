"""Repair the structure of conversations with as few changes as possible.

A sound conversation has at most one system turn, then user and assistant in turns. The
cheapest edits that lead there are the shortest path through a small automaton (Viterbi):
for each state that the turns read so far can end in, one surviving path of edits. The
paths form a tree of back pointers. As soon as all survivors go through one node, the edits up
to it are settled and leave the tree with their turns, so a conversation of any length streams
through; only the part that is still open stays in memory."""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"

#: Prices of the edits; a kept turn that is cut off costs ``CUT_OFF`` more.
RENAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

#: What the turns kept so far end in; a conversation may end in NOTHING or ASSISTANT.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_INITIAL = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
_ROLE = {USER: "user", ASSISTANT: "assistant"}
_ENDING = {NOTHING: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}


#: What it costs at most to go on from the first state as if in the second. A survivor that is
#: dearer by more than that can't win any more.
_DETOUR = {
    (ASSISTANT, NOTHING): DELETE, (USER, NOTHING): INSERT + DELETE, (SYSTEM, NOTHING): 2 * INSERT + DELETE,
    (NOTHING, SYSTEM): 0, (ASSISTANT, SYSTEM): 0, (USER, SYSTEM): INSERT,
    (NOTHING, USER): INSERT, (ASSISTANT, USER): INSERT, (SYSTEM, USER): INSERT,
    (NOTHING, ASSISTANT): 0, (USER, ASSISTANT): INSERT, (SYSTEM, ASSISTANT): 2 * INSERT}


def _options(state: int, initial: str) -> list[tuple[str, int, int]]:
    """Edits of a turn after ``state``, in ASCII order: letters (D delete, I insert a turn before
    it, K keep, R rename), the state after them and their price."""
    found = [("D", state, DELETE)]
    if state == NOTHING and initial == "s":
        found.append(("K", SYSTEM, 0))
    for letters, price in (("", 0), ("I", INSERT)):
        if letters:
            state = _NEXT[state]
        after = _NEXT[state]
        keeps = initial == _INITIAL[after]
        found.append((letters + "RK"[keeps], after, price + (0 if keeps else RENAME)))
    return sorted(found)


_OPTIONS = {(state, initial): _options(state, initial) for state in _NEXT for initial in ("s", "u", "a", "")}


class Node:
    """The edits of one turn on a surviving path, and of deletions that had to follow it.
    A node without children lives on only as a survivor's last one."""

    __slots__ = ("parent", "letters", "deleted", "children")

    def __init__(self, parent: Node | None, letters: str):
        self.parent, self.letters, self.deleted, self.children = parent, letters, 0, []


class Repair:
    """Cheapest edits of one conversation, settled turn by turn.

    ``add`` and ``finish`` return the letters of the edits that became certain. The survivors
    are kept in the ASCII order of their whole paths, so of equally cheap edits the first found wins."""

    def __init__(self):
        self.root = Node(None, "")
        self.survivors = [(NOTHING, 0, self.root)]

    def add(self, initial: str, must_go: bool, cut_off: bool) -> str:
        if must_go:
            for _, _, node in self.survivors:
                node.deleted += 1
            return self._settled()
        best: dict[int, tuple[int, int, Node, str]] = {}
        place = 0
        for state, cost, node in self.survivors:
            for letters, after, price in _OPTIONS[state, initial if initial in ("s", "u", "a") else ""]:
                total = cost + price + (CUT_OFF if cut_off and letters != "D" else 0)
                if after not in best or total < best[after][1]:
                    best[after] = place, total, node, letters
                place += 1
        last, self.survivors = self.survivors, []
        for after, (_, cost, node, letters) in sorted(best.items(), key=lambda x: x[1][0]):
            if any(other[1] + _DETOUR[state, after] < cost for state, other in best.items() if state != after):
                continue
            child = Node(node, letters)
            node.children.append(child)
            self.survivors.append((after, cost, child))
        for _, _, node in last:
            self._release(node)
        return self._settled()

    def _release(self, node: Node) -> None:
        """Remove a node that no survivor goes through, and those above it that have no other child."""
        while not node.children and node.parent:
            parent, node.parent = node.parent, None
            parent.children.remove(node)
            node = parent

    def _settled(self) -> str:
        letters = ["D" * self.root.deleted]
        self.root.deleted = 0
        while len(self.root.children) == 1:
            self.root = self.root.children.pop()
            self.root.parent = None
            letters.append(self.root.letters + "D" * self.root.deleted)
            self.root.deleted = 0
        return "".join(letters)

    def finish(self) -> str:
        state, _, node = min(self.survivors, key=lambda x: x[1] + INSERT * len(_ENDING[x[0]]))
        letters = [_ENDING[state]]
        while node is not self.root:
            letters.append(node.letters + "D" * node.deleted)
            node = node.parent
        return "".join(reversed(letters))


class _Conversation:
    """The turns of one conversation whose edits are still open, and where its settled ones end."""

    def __init__(self, conv_id: object):
        self.conv_id, self.repair, self.open, self.state = conv_id, Repair(), deque(), NOTHING
        self.before: str | None = None

    def settle(self, letters: str) -> Iterator[tuple]:
        """Rows of ``repaired`` for settled edits."""
        for letter in letters:
            if letter == "I":
                self.state = _NEXT[self.state]
                yield self.conv_id, None, "I", _ROLE[self.state], "", None, False, INSERT
                continue
            turn, role, text, fault, illegal = self.open.popleft()
            if letter == "D":
                yield self.conv_id, turn, "D", None, None, fault, illegal, DELETE
                continue
            starts = self.state == NOTHING and letter == "K" and role[:1] == "s"
            self.state = SYSTEM if starts else _NEXT[self.state]
            price = (RENAME if letter == "R" else 0) + (CUT_OFF if fault == "truncated" else 0)
            yield self.conv_id, turn, letter, _ROLE[self.state] if letter == "R" else role, text, fault, illegal, price

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        initial, must_go = role[:1], fault in ("blank", "duplicate")
        illegal = self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        self.open.append((turn, role, None if must_go else text, fault, illegal))
        return self.settle(self.repair.add(initial, must_go, fault == "truncated"))


#: Arrow rows that leave a task at once.
_ROWS = 10_000


def _repair(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    current, rows = None, []

    def batch() -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, schema)], schema=schema)

    for part in batches:
        for conv_id, turn, role, text, fault in zip(*(x.to_pylist() for x in part.columns)):
            if current is None or current.conv_id != conv_id:
                if current:
                    rows.extend(current.settle(current.repair.finish()))
                current = _Conversation(conv_id)
            rows.extend(current.add(turn, role, text, fault))
            if len(rows) >= _ROWS:
                yield batch()
                rows.clear()
    if current:
        rows.extend(current.settle(current.repair.finish()))
    yield batch()


def repaired(turns: DataFrame) -> DataFrame:
    """Edit each conversation so that it has at most one system turn, then user and assistant in turns.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored, null roles and texts
    are empty. Turns go in order (null first), equal ones by role and text. A turn may be
    ``blank`` (white space alone), a ``duplicate`` (role and text occurred before) or ``truncated``
    (not ending in ``.``, ``!`` or ``?``). The first two must go; keeping the third costs as much as
    inserting a turn.

    Returns, in the order of each conversation, one row per turn read or inserted: ``conv_id``,
    ``turn`` (null if inserted), ``edit`` (D deleted, I inserted, K kept, R renamed), ``role`` and ``text``
    after it (null if deleted), ``fault``, ``illegal`` (whether it can't follow the turn before it)
    and ``cost``. Among equally cheap repairs, the one whose edits come first in ASCII wins.
    Without turns there are no rows. One task reads a conversation as a stream, whatever its length.
    """
    key = turns.schema["conv_id"].dataType
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    rows = rows.repartition("conv_id").withColumn("seen", F.row_number().over(seen) > 1)
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (F.when(end == "", "blank").when(F.col("seen"), "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated"))
    ordered = rows.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "seen")
    schema = (f"conv_id {key.simpleString()}, turn long, edit string, role string, text string, fault string, "
              "illegal boolean, cost long")
    arrow = pa.schema([("conv_id", _arrow(key)), ("turn", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                       ("text", pa.string()), ("fault", pa.string()), ("illegal", pa.bool_()), ("cost", pa.int64())])
    return (ordered.select("conv_id", "turn", "role", "text", fault.alias("fault"))
            .mapInArrow(lambda batches: _repair(batches, arrow), schema))


def _arrow(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


FAULTS = ("blank", "duplicate", "truncated")


def repair_report(turns: DataFrame) -> DataFrame:
    """What ``repaired`` finds and does, for each conversation.

    ``gaps`` (turn numbers missing between the first and the last), the numbers of ``blank``,
    ``duplicate`` and ``truncated`` turns and of ``illegal`` neighbours, the ``cost`` of the repair, its
    edits as a string (``audit``) and ``repaired_sha256``, the digest of the repaired turns as lines
    ``role:text``. A digest needs all its text in order, so it is updated as the turns stream by.
    """
    edits = repaired(turns)
    key = edits.schema["conv_id"].dataType
    arrow = pa.schema([("conv_id", _arrow(key)), *((x, pa.int64()) for x in ("gaps", *FAULTS, "illegal", "cost")),
                       ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun, conv_id, done = False, None, []

        def batch() -> pa.RecordBatch:
            columns = zip(*done) if done else [[]] * len(arrow)
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, arrow)], schema=arrow)

        def row() -> tuple:
            gaps = 0 if first is None else last - first + 1 - turns_seen
            return conv_id, gaps, *(faults[x] for x in FAULTS), illegal, cost, "".join(audit), digest.hexdigest()

        for part in batches:
            for key, turn, edit, role, text, fault, odd, price in zip(*(x.to_pylist() for x in part.columns)):
                if not begun or key != conv_id:
                    if begun:
                        done.append(row())
                    begun, conv_id, audit, digest, lines = True, key, [], hashlib.sha256(), 0
                    faults, illegal, cost, first, last, turns_seen = dict.fromkeys(FAULTS, 0), 0, 0, None, None, 0
                if turn is not None and turn != last:
                    first, last, turns_seen = turn if first is None else first, turn, turns_seen + 1
                if fault:
                    faults[fault] += 1
                illegal, cost = illegal + odd, cost + price
                audit.append(edit)
                if edit != "D":
                    digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
            yield batch()
            done.clear()
        if begun:
            done.append(row())
        yield batch()

    counts = ", ".join(f"{x} long" for x in ("gaps", *FAULTS, "illegal", "cost"))
    return edits.mapInArrow(report, f"conv_id {key.simpleString()}, {counts}, audit string, repaired_sha256 string")
