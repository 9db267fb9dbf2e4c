"""Conversation repair and prefix trees against plain versions, on made-up turns."""

import hashlib
import itertools
import random
from functools import cache

import pytest

from creditlens.llm import conversation_trie
from creditlens.llm.conversation_repair import repair_conversations, repair_report
from creditlens.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, conv string, step int"


def cheapest(turns: list[tuple]) -> tuple[int, str, str]:
    """Cost, edit letters and lines of the best way to go on from every turn and last role."""
    seen, kinds = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        kinds.append("bad" if not end or (role, text) in seen else "ok" if end[-1] in ".!?" else "cut")
        seen.add((role, text))

    @cache
    def best(at: int, last: str, new: int) -> tuple:
        ways = [(0, "", ())] if at == len(turns) and last in ("", "a") else []

        def add(cost: int, edit: str, line: tuple, then: int, inserted: int) -> None:
            letter = line[0][:1] if line else ""
            if not line or last + letter in ("s", "u", "su", "ua", "au"):
                more = best(then, letter if line else last, inserted)
                ways.append((cost + more[0], edit + more[1], (line, *more[2]) if line else more[2]))

        for role in ("user", "assistant") if new < 3 else ():
            add(3, "I", (role, ""), at, new + 1)
        if at < len(turns):
            _, role, text = turns[at]
            add(4, "D", (), at + 1, 0)
            if kinds[at] != "bad":
                extra = 3 * (kinds[at] == "cut")
                if role[:1] in ("s", "u", "a"):
                    add(extra, "K", (role, text), at + 1, 0)
                for other in ("user", "assistant"):
                    add(extra + 3, "R", (other, text), at + 1, 0)
        return min(ways, default=(10**6, "", ()))

    cost, audit, lines = best(0, "", 0)
    return cost, audit, "\n".join(f"{r}:{t}" for r, t in lines)


@pytest.fixture(scope="module")
def turns() -> list[tuple]:
    """Invented conversations with gaps, repeats, cut and empty texts, odd roles and no numbers."""
    rng, rows = random.Random(4), []
    for conv in range(150):
        for turn in range(rng.randint(1, 6)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Yes.", "No!", "Why? ", "cut off", "", None, f"Text {turn}.", f"Text {conv}."])
            rows.append((conv, rng.choice([turn, turn, turn + 3, None]), role, text, "x", 1))
    return rows + [(None, 1, "user", "Hi.", "x", 1), (None, 2, "assistant", "Hello.", "x", 1)]


def test_repairs_are_the_cheapest(spark, turns):
    table = spark.createDataFrame(turns, SCHEMA).repartition(5)
    extra = spark.createDataFrame([(999,), (3,)], "conv_id long")
    found = {r.conv_id: r for r in repair_report(repair_conversations(spark, table, known=extra)).collect()}
    groups: dict = {}
    for conv, turn, role, text, *_ in turns:
        groups.setdefault(conv, []).append((turn, role or "", text or ""))
    assert set(found) == {*groups, 999} and found[None].audit == "KK"
    assert found[999][1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    for conv, own in groups.items():
        own.sort(key=lambda r: (r[0] is not None, r))
        cost, audit, lines = cheapest(own)
        row = found[conv]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(lines.encode()).hexdigest())
        numbers = {t for t, _, _ in own if t is not None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = itertools.pairwise(r[:1] for _, r, _ in own)
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in pairs)


def test_a_long_conversation_in_many_batches(spark):
    rows = spark.range(30_001).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role",
                                          "concat('Turn ', id, '.') text")
    found = repair_report(repair_conversations(spark, rows)).first()
    assert found.cost == 3 and found.audit == "K" * 30_001 + "I"
    assert repair_report(repair_conversations(spark, rows.limit(0))).count() == 0


def tree(groups: dict) -> set:
    """The prefix tree of conversations, node by node."""
    members: dict = {}
    for conv, turns in groups.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = set()
    for key, held in members.items():
        below = [k for k in members if k[:len(key)] == key]
        children = [k for k in below if len(k) == len(key) + 1]
        leaves = [k for k in below if not any(len(c) == len(k) + 1 and c[:len(k)] == k for c in below)]
        saved = sum((len(members[k]) - 1) * len(k[-1][1].encode()) for k in below if k)
        ends = ",".join(str(c) for c in sorted(held) if len(groups[c]) == len(key))
        out.add((min(held), len(key), min(members[key[:-1]]) if key else None, len(held), len(children), len(leaves), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block,band", [(2048, 256), (7, 2)])
def test_prefix_tree(spark, monkeypatch, block, band):
    monkeypatch.setattr(conversation_trie, "BLOCK", block)
    monkeypatch.setattr(conversation_trie, "BAND", band)
    rng, rows, groups = random.Random(9), [], {999: [], 70_000: []}
    for conv in range(120):  # invented turns, many of them shared
        for turn in range(rng.randint(1, 7)):
            rows.append((conv, turn or None, rng.choice(["user", None]), rng.choice(["é", "b" * turn, None]), "x", 1))
    for conv, _, role, text, *_ in rows:
        groups.setdefault(conv, []).append((role or "", text or ""))
    table = spark.createDataFrame([*rows, (None, 1, "user", "b", "x", 1)], SCHEMA).repartition(6)
    known = spark.createDataFrame([(999,), (70_000,), (3,), (None,)], "conv_id long")
    found = prefix_trie(spark, table, known=known).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == tree(groups)
    assert prefix_trie(spark, table.limit(0)).count() == 0
