"""Conversations put into the order system, user, assistant, user, assistant, by the fewest edits.

A row may be kept, given another role or deleted, and empty rows may be
inserted. The cheapest edits of a conversation are a shortest path through its
rows, where the state is the role that came last. One path survives for each
state. Survivors form a tree of steps that count their users, so a path that
loses is forgotten at once. As soon as all survivors share a step, it is
decided and its row leaves; only the rows behind it wait. Ties go to the edits
that sort first as text. Survivors are kept in that order, which compares their
undecided parts in full without reading them again.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
WHITE_SPACE = " \t\n\x0b\f\r"
TRUNCATED_COST = 1  # of a truncated row that stays

START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
MAY_FOLLOW = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
FILLER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
CLOSING = {START: "", ASSISTANT: "", USER: INSERT, SYSTEM: INSERT * 2}
#: What it costs at most to go on from the first state as if from the second; a survivor behind by more can't win.
DETOUR = {
    START: {SYSTEM: 0, ASSISTANT: 0, USER: 2},
    SYSTEM: {START: 4, ASSISTANT: 4, USER: 2},
    USER: {START: 5, SYSTEM: 2, ASSISTANT: 2},
    ASSISTANT: {START: 3, SYSTEM: 0, USER: 2},
}


@lru_cache(None)
def _moves(initial: str, fault: str | None) -> list[tuple[str, str, str, int]]:
    """All ways to take a row: state before, state after, edits and their cost."""
    moves = []
    for before in FILLER:
        state, inserts = before, ""
        while len(inserts) < 3:  # a third insert would only lead back
            cost = len(inserts) * COSTS[INSERT]
            moves.append((before, state, inserts + DELETE, cost + COSTS[DELETE]))
            if fault not in (BLANK, DUPLICATE):
                cost += TRUNCATED_COST * (fault == TRUNCATED)
                moves.append((before, FILLER[state], inserts + REROLE, cost + COSTS[REROLE]))
                if initial in MAY_FOLLOW[state]:
                    moves.append((before, initial, inserts + KEEP, cost + COSTS[KEEP]))
            state, inserts = FILLER[state], inserts + INSERT
    return moves


class _Step:
    """How one row was taken on a path, and how many paths go through it."""

    __slots__ = ("parent", "before", "edits", "row", "number", "uses")

    def __init__(self, parent: _Step | None, before: str, edits: str, row: tuple, number: int):
        self.parent, self.before, self.edits, self.row, self.number, self.uses = parent, before, edits, row, number, 1


class Repair:
    """The cheapest edits of one conversation whose rows come one by one."""

    def __init__(self) -> None:
        self.survivors: dict[str, tuple[int, _Step | None]] = {START: (0, None)}  # by state; those whose edits sort first come first
        self.waiting: deque[set[_Step]] = deque()  # steps that are left of each undecided row
        self.decided = 0

    def add(self, row: tuple, initial: str, fault: str | None) -> Iterator[_Step]:
        """Take the next row; give back the steps that this decides."""
        order = {state: i for i, state in enumerate(self.survivors)}
        best: dict[str, tuple[int, int, str, str]] = {}
        for before, after, edits, cost in _moves(initial, fault):
            if before in order:
                way = (self.survivors[before][0] + cost, order[before], edits, before)
                best[after] = min(best.get(after, way), way)
        best = {
            state: way
            for state, way in best.items()
            if all(other == state or way[0] <= best[other][0] + DETOUR[other][state] for other in best)
        }
        former, self.survivors, steps = self.survivors, {}, set()
        for state, (cost, _, edits, before) in sorted(best.items(), key=lambda item: item[1][1:3]):
            parent = former[before][1]
            step = _Step(parent, before, edits, row, self.decided + len(self.waiting))
            if parent:
                parent.uses += 1
            self.survivors[state] = cost, step
            steps.add(step)
        self.waiting.append(steps)
        for _, step in former.values():
            self._release(step)
        while self.waiting and len(self.waiting[0]) == 1:
            yield self._decide(self.waiting[0].pop())

    def _release(self, step: _Step | None) -> None:
        while step and step.number >= self.decided:
            step.uses -= 1
            if step.uses:
                return
            self.waiting[step.number - self.decided].discard(step)
            step = step.parent

    def _decide(self, step: _Step) -> _Step:
        self.waiting.popleft()
        self.decided += 1
        step.parent = None
        return step

    def finish(self) -> tuple[list[_Step], str, str]:
        """The steps still undecided, the last state and the inserts that close the conversation."""
        ways = [(cost + COSTS[INSERT] * len(CLOSING[state]), i, state) for i, (state, (cost, _)) in enumerate(self.survivors.items())]
        state = min(ways)[2]
        step, steps = self.survivors[state][1], []
        while step and step.number >= self.decided:
            steps.append(step)
            step = step.parent
        return steps[::-1], state, CLOSING[state]


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The edits that repair each conversation, in order, one row each.

    Columns: ``conv_id``, ``turn``, ``edit`` (K kept, R other role, D deleted, I
    inserted), ``role`` and ``text`` after the edit (of a deleted row: before),
    ``fault``, ``misplaced`` (whether the row could not follow the one before
    it) and ``cost``. A fault is the first that applies: blank, duplicate (role
    and text came before) or truncated (doesn't end in ``.``, ``!`` or ``?``).

    Rows go by turn, null first, then by role and text. A null role or text
    counts as one space, so a null text is blank; repeated rows are duplicates.
    An empty table gives no rows, and other columns play no part. Rows of one
    conversation pass through one task, in order and one at a time. Rows leave
    in order within a partition, so a stream that follows may rely on it.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text_col), F.lit(" ")).alias("text"),
    ).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(last == "", BLANK).when(F.col("earlier"), DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED)
    rows = rows.withColumn("earlier", earlier).withColumn("fault", fault).drop("earlier")
    rows = rows.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    conv_type, turn_type = rows.schema["conv_id"].dataType.simpleString(), rows.schema["turn"].dataType.simpleString()

    def repaired(batches):
        conversation, current, previous, out = Repair(), None, None, []

        def leave(step: _Step) -> None:
            state = step.before
            turn, role, text, fault, misplaced = step.row
            for edit in step.edits:
                if edit == INSERT:
                    state = fill(state)
                    continue
                cost = COSTS[edit] + TRUNCATED_COST * (fault == TRUNCATED and edit != DELETE)
                out.append((current[0], turn, edit, ROLES[FILLER[state]] if edit == REROLE else role, text, fault, misplaced, cost))

        def fill(state: str) -> str:
            out.append((current[0], None, INSERT, ROLES[FILLER[state]], "", None, False, COSTS[INSERT]))
            return FILLER[state]

        def close() -> None:
            steps, state, inserts = conversation.finish()
            for step in steps:
                leave(step)
            for _ in inserts:
                state = fill(state)

        for batch in batches:
            kinds = [batch.schema.field(name).type for name in ("conv_id", "turn")]
            for conv_id, turn, role, text, fault in zip(*(batch[name].to_pylist() for name in ("conv_id", "turn", "role", "text", "fault"))):
                if current != (conv_id,):
                    if current:
                        close()
                    conversation, current, previous = Repair(), (conv_id,), None
                misplaced = previous is not None and previous + role[:1] not in ("su", "ua", "au")
                previous = role[:1]
                for step in conversation.add((turn, role, text, fault, misplaced), previous, fault):
                    leave(step)
            yield _edit_rows(out, *kinds)
            out = []
        if current:
            close()
            yield _edit_rows(out, *kinds)

    return rows.mapInArrow(
        repaired,
        f"conv_id {conv_type}, turn {turn_type}, edit string, role string, text string, fault string, misplaced boolean, cost bigint",
    )


def _edit_rows(rows: list[tuple], conv_kind: pa.DataType, turn_kind: pa.DataType) -> pa.RecordBatch:
    kinds = [conv_kind, turn_kind, *[pa.string()] * 4, pa.bool_(), pa.int64()]
    names = ["conv_id", "turn", "edit", "role", "text", "fault", "misplaced", "cost"]
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [[]] * 8, kinds)], names=names)


def summarize(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair`: what was wrong, what the repair cost, and a digest of the result.

    ``gaps`` counts turn numbers that are missing between the first and the
    last; ``audit`` holds all edits in order, and ``repaired_sha256`` is the
    digest of the repaired lines ``role:text``. ``edits`` must come straight
    from :func:`repair`, whose order this reads.
    """
    conv_type = edits.schema["conv_id"].dataType.simpleString()

    def summed(batches):
        current = None
        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for edit in batch.to_pylist():
                if current is None or current.conv_id != edit["conv_id"]:
                    if current:
                        done.append(current.row())
                    current = _Summary(edit["conv_id"])
                current.add(edit)
            yield _summary_rows(done, kind)
        if current:
            yield _summary_rows([current.row()], kind)

    return edits.mapInArrow(
        summed,
        f"conv_id {conv_type}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
        "audit string, repaired_sha256 string",
    )


class _Summary:
    """What the edits of one conversation come to."""

    def __init__(self, conv_id) -> None:
        self.conv_id, self.audit, self.lines, self.digest = conv_id, [], 0, hashlib.sha256()
        self.counts = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"), 0)
        self.first = self.last = None
        self.turns = 0

    def add(self, edit: dict) -> None:
        self.audit.append(edit["edit"])
        self.counts["cost"] += edit["cost"]
        self.counts["illegal"] += edit["misplaced"]
        if edit["fault"]:
            self.counts[edit["fault"]] += 1
        if edit["turn"] is not None:
            self.turns += edit["turn"] != self.last
            self.first, self.last = edit["turn"] if self.first is None else self.first, edit["turn"]
        if edit["edit"] != DELETE:
            line = f"{edit['role']}:{edit['text']}"
            self.digest.update(f"\n{line}".encode() if self.lines else line.encode())
            self.lines += 1

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def _summary_rows(rows: list[dict], conv_kind: pa.DataType) -> pa.RecordBatch:
    numbers = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return pa.RecordBatch.from_pylist(rows, pa.schema([("conv_id", conv_kind), *numbers, ("audit", pa.string()), ("repaired_sha256", pa.string())]))
