"""Repair of conversations against trying every edit; all turns are made up for these tests."""

import hashlib
import random
import re

from edgecast.llm import conversations

SCHEMA = "conv_id long, turn int, role string, text string, case int, earlier string, fault string"


def filled(row):
    turn, role, text = row
    return turn, " " if role is None else role, " " if text is None else text


def every_way(rows, faults, audit="", cost=0, lines=()):
    """Every way to edit the rows that can still end in a legal order and costs no more than deleting all."""
    initials = "".join(role[:1] or "-" for role, _ in lines)
    if cost > 3 * len(faults) or not re.fullmatch("s?(ua)*u?", initials):
        return
    if not rows and re.fullmatch("(s?(ua)+)?", initials):
        yield cost, audit, lines
    for role in ("user", "assistant"):
        yield from every_way(rows, faults, audit + "I", cost + 2, (*lines, (role, "")))
    if rows:
        (_, role, text), fault = rows[0], faults[-len(rows)]
        yield from every_way(rows[1:], faults, audit + "D", cost + 3, lines)
        if fault in (None, "truncated"):
            late = fault == "truncated"
            yield from every_way(rows[1:], faults, audit + "K", cost + late, (*lines, (role, text)))
            for other in ("user", "assistant"):
                yield from every_way(rows[1:], faults, audit + "R", cost + 2 + late, (*lines, (other, text)))


def plain_repair(rows):
    """The summary of (turn, role, text) rows by its definition."""
    rows = sorted(map(filled, rows), key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    cost, audit, lines = min(every_way(rows, faults))
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    turns = {turn for turn, _, _ in rows if turn is not None}
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
        sum(pair not in ("su", "ua", "au") for pair in pairs),
        cost,
        audit,
        hashlib.sha256("\n".join(f"{role}:{text}" for role, text in lines).encode()).hexdigest(),
    )


def test_repair_equals_trying_every_edit(spark):
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why", "  ", "", None, "Tell me?\n", "and", "So."]
    table = {}
    for conv_id in range(120):
        roles = rng.choice((["user", "assistant"], ["user"], ["user", "assistant", "system", "tool", None, ""]))
        length = rng.randint(1, 5)
        table[conv_id] = [(rng.choice((None, i, i, i, 2 * i, 1)), rng.choice(roles), rng.choice(texts)) for i in range(length)]
    rows = [(conv_id, *row, 1, "x", "y") for conv_id, rows in table.items() for row in rows]
    found = conversations.summarize(conversations.repair(spark.createDataFrame(rows, SCHEMA).repartition(5))).collect()
    assert {row["conv_id"]: tuple(row)[1:] for row in found} == {conv_id: plain_repair(rows) for conv_id, rows in table.items()}


def test_edits_name_each_row_once_and_in_order(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Hi."), (1, 3, "user", "There?"), (1, 5, "assistant", "Yes")]
    edits = conversations.repair(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert [(e["edit"], e["role"], e["text"], e["turn"], e["fault"], e["cost"]) for e in edits] == [
        ("K", "system", "Be kind.", 0, None, 0),
        ("K", "user", "Hi.", 1, None, 0),
        ("D", "user", "Hi.", 2, "duplicate", 3),
        ("I", "assistant", "", None, None, 2),
        ("K", "user", "There?", 3, None, 0),
        ("K", "assistant", "Yes", 5, "truncated", 1),
    ]


def test_few_steps_wait_and_long_conversations_take_linear_time():
    rng = random.Random(9)
    conversation, most, left = conversations.Repair(), 0, 0
    for i in range(50_000):
        role = "ua"[i % 2] if rng.random() < 0.9 else "u"
        left += sum(1 for _ in conversation.add((i,), role, rng.choice((None, None, "truncated", "blank"))))
        most = max(most, len(conversation.waiting))
    assert left + len(conversation.finish()[0]) == 50_000
    assert most < 200


def test_no_rows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversations.summarize(conversations.repair(empty)).collect() == []
