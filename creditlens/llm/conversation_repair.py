"""Cheapest repair of conversations whose turns are out of order, cut or doubled.

A repaired conversation has an optional system turn and then pairs of a user and an
assistant turn. Which edit is best depends on the turns that follow, so each
conversation is read twice by the task that has it: from its end, to find for every
turn and every state of the conversation before it which edit leads to the cheapest
end, and then from its start, to apply the edits.

The choices of a turn fit in one byte, which travels on with the turn: Spark's sort
turns the order round and spills to disk what does not fit. The Python side only
carries a few numbers from one batch to the next, so a conversation of any length
can be repaired."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm import text_arrays as ta

WHITE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
FAULTS = ("none", "blank", "duplicate", "truncated")

# States of a conversation: nothing yet, after a system, a user, an assistant turn.
_AFTER = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
#: The role that a new or renamed turn gets in each state, and the state it leads to.
_ROLES, _THEN = ("user", "user", "assistant", "user"), (2, 2, 3, 2)
_ENDS = (True, False, False, True)
#: Cost to a proper end from each state when no turn is left.
_LAST = (0, 2 * INSERT, INSERT, 0)
_EDITS = "DIKR"  # in the order that settles ties


@cache
def _choices(initial: str, fault: int, later: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """The best edit in each state, two bits each, and the cost from each state on (less
    the smallest), for a turn before turns that cost ``later``."""
    extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
    options = []
    for state in range(4):
        found = {"D": DELETE + later[state]}
        if FAULTS[fault] in ("none", "truncated"):
            found["R"] = REROLE + extra + later[_THEN[state]]
            kept = _AFTER.get(initial, (None,) * 4)[state]
            if kept is not None:
                found["K"] = extra + later[kept]
        options.append(found)
    cost = [min(found.values()) for found in options]
    for _ in range(2):  # more than two new turns in a row never pay
        for state in range(4):
            options[state]["I"] = INSERT + cost[_THEN[state]]
        cost = [min(found.values()) for found in options]
    packed = sum(_EDITS.index(min(e for e, c in found.items() if c == cost[state])) << 2 * state
                 for state, found in enumerate(options))
    return packed, tuple(c - min(cost) for c in cost)


def _look_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the choices to turns that arrive from last to first."""
    conversation, later = object(), _LAST
    for batch in batches:
        out = []
        for conv, role, fault, here in zip(*(batch[c].to_pylist() for c in ("conv", "role", "fault", "here"))):
            if conv != conversation:
                conversation, later = conv, _LAST
            packed = 0
            if here:
                packed, later = _choices(role[:1], fault, later)
            out.append(packed)
        at = batch.schema.get_field_index("choices")
        yield batch.set_column(at, batch.schema.field(at), pa.array(out, pa.int32()))


_EDITED = ("conv long, step long, edit string, cost int, turn long, old_role string, fault int, "
           "role string, text string")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order, with their choices, to one row per edit."""
    names = [c.split()[0] for c in _EDITED.split(", ")]
    types = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[c.split()[1]] for c in _EDITED.split(", ")]
    conversation, state, step, begun = None, 0, 0, False
    out: list[tuple] = []

    def add(edit, cost, turn=None, old_role=None, fault=None, role=None, text=None) -> None:
        nonlocal step
        out.append((conversation, step, edit, cost, turn, old_role, fault, role, text))
        step += 1

    def insert() -> None:
        nonlocal state
        add("I", INSERT, role=_ROLES[state], text="")
        state = _THEN[state]

    def finish() -> None:
        while not _ENDS[state]:
            insert()

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * len(types), types)], names)
        out.clear()
        return batch

    for batch in batches:
        rows = zip(*(batch[c].to_pylist() for c in ("conv", "turn", "role", "text", "fault", "here", "choices")))
        for conv, turn, role, text, fault, here, choices in rows:
            if not begun or conv != conversation:
                if begun:
                    finish()
                conversation, state, step, begun = conv, 0, 0, True
            if not here:
                add(None, 0)
                continue
            while (edit := _EDITS[choices >> 2 * state & 3]) == "I":
                insert()
            extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
            if edit == "D":
                add("D", DELETE, turn, role, fault)
            elif edit == "K":
                add("K", extra, turn, role, fault, role, text)
                state = _AFTER[role[:1]][state]
            else:
                add("R", REROLE + extra, turn, role, fault, _ROLES[state], text)
                state = _THEN[state]
        yield flush()
    if begun:
        finish()
        yield flush()


def repair_conversations(spark: SparkSession, turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text", known: DataFrame | None = None) -> DataFrame:
    """The cheapest edits that make every conversation an optional system turn followed
    by pairs of a user and an assistant turn, or empty.

    Turns are taken by number, those without one first, equal numbers by role and text.
    A turn's first letter of the role counts. Its first fault is one of ``FAULTS``: no
    text but white space, role and text seen earlier in the conversation, or a text
    that ends in none of ``.!?``. Blank and duplicate turns are always deleted. To keep
    a turn costs nothing, a new role 3, to delete it 4, a new empty turn 3; truncated
    turns that stay add 3. Among equally cheap repairs the one whose edit letters come
    first in the alphabet is taken.

    Returns one row per edit, in order within a task: ``conv``, ``step``, ``edit`` (K, R,
    D or I), ``cost``, the input's ``turn``, ``old_role`` and ``fault``, and ``role`` and
    ``text`` of the repaired turn (null if deleted). Null roles and texts count as empty;
    rows without an id form one conversation. Conversations of ``known`` (a table with
    ``id_col``) each add a row without an edit, so that those without turns are not
    lost. Other columns are not read."""
    ta.small_batches(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.select(F.col(id_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"), text.alias("text"), F.lit(True).alias("here"))
    if known is not None:
        rows = rows.unionByName(known.select(F.col(id_col).cast("long").alias("conv")).distinct().select(
            "conv", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"),
            F.lit(False).alias("here")))
    end = F.rtrim("text", F.lit(WHITE))
    copies = F.row_number().over(Window.partitionBy("conv", "here", "role", "text").orderBy("turn"))
    rows = rows.repartition("conv").withColumn("copy", copies).withColumn(
        "fault", F.when(end == "", 1).when(F.col("copy") > 1, 2)
        .when(F.right(end, F.lit(1)).isin(".", "!", "?"), 0).otherwise(3)).withColumn("choices", F.lit(0))
    order = ["conv", "here", "turn", "role", "text", "copy"]
    seen = rows.sortWithinPartitions(*[F.col(c).desc() for c in order]).mapInArrow(_look_back, rows.schema)
    return seen.sortWithinPartitions(*order).mapInArrow(_apply, _EDITED)


_REPORT = ("conv long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _REPORT.split(", ")]
    types = [pa.string() if c.endswith("string") else pa.int64() for c in _REPORT.split(", ")]
    now = None

    def row() -> list:
        gaps = 0 if now["least"] is None else now["most"] - now["least"] + 1 - now["turns"]
        return [now["conv"], gaps, *now["faults"][1:], now["illegal"], now["cost"], "".join(now["audit"]), now["sha"].hexdigest()]

    for batch in batches:
        out = []
        columns = ("conv", "edit", "cost", "turn", "old_role", "fault", "role", "text")
        for conv, edit, cost, turn, old_role, fault, role, text in zip(*(batch[c].to_pylist() for c in columns)):
            if now is None or now["conv"] != conv:
                if now is not None:
                    out.append(row())
                now = {"conv": conv, "least": None, "most": None, "turns": 0, "faults": [0] * 4, "illegal": 0, "cost": 0,
                       "audit": [], "sha": hashlib.sha256(), "before": None, "lines": 0}
            if edit is None:
                continue
            now["audit"].append(edit)
            now["cost"] += cost
            if edit != "I":
                now["faults"][fault] += 1
                if turn is not None and turn != now["most"]:
                    now["least"] = turn if now["least"] is None else now["least"]
                    now["most"] = turn
                    now["turns"] += 1
                now["illegal"] += now["before"] is not None and now["before"] + old_role[:1] not in ("su", "ua", "au")
                now["before"] = old_role[:1]
            if edit != "D":
                now["sha"].update(f"{chr(10) if now['lines'] else ''}{role}:{text}".encode())
                now["lines"] += 1
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * len(types), types)], names)
    if now is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(row(), types)], names)


def repair_report(edits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation from the rows that `repair_conversations` returns, in
    their order: missing turn numbers (``gaps``), turns by first fault (``blank``,
    ``duplicate``, ``truncated``), neighbours whose roles cannot follow each other
    (``illegal``), the repair's ``cost``, its edit letters (``audit``) and the SHA-256 of
    the repaired ``role:text`` lines (``repaired_sha256``)."""
    return edits.mapInArrow(_report, _REPORT).withColumnRenamed("conv", id_col)
