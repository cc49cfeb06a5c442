"""Conversation repair against a search that keeps every cheapest edit sequence, on turns made up for the test."""

import hashlib
import random

import pytest

from haulage.llm.conversations import EditCosts, apply_edits, find_edits, repair_report

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"s": "system", "u": "user", "a": "assistant"}


def cheapest(turns, costs):
    """The least ``(cost, audit, lines)`` over all sound results; ``turns`` are ``(role, text, fault)``."""
    def with_inserted(best):
        for _ in range(3):
            for last, (cost, audit, made) in list(best.items()):
                for role in FOLLOWS[last].replace("s", ""):
                    way = (cost + costs.insert, audit + "I", [*made, (NAMES[role], "")])
                    best[role] = min(best.get(role, way), way)
        return best

    best = with_inserted({"": (0, "", [])})
    for role, text, fault in turns:
        ways = {}
        for last, (cost, audit, made) in best.items():
            options = [(last, cost + costs.delete, "D", made)]
            if fault not in ("blank", "duplicate"):
                stays = cost + (costs.truncated if fault == "truncated" else 0)
                options += [(role[:1], stays, "K", [*made, (role, text)])] if role[:1] in FOLLOWS[last] and role[:1] else []
                options += [(r, stays + costs.rerole, "R", [*made, (NAMES[r], text)]) for r in FOLLOWS[last].replace("s", "") if r != role[:1]]
            for after, total, edit, result in options:
                way = (total, audit + edit, result)
                ways[after] = min(ways.get(after, way), way)
        best = with_inserted(ways)
    return min(best[last] for last in ("", "a") if last in best)


@pytest.fixture(scope="module")
def turns():
    draw = random.Random(5)
    # Made-up turns: short texts repeat, some are blank and some lack their last full stop.
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", "é.", None, "A long answer. " * 200]
    rows = [(conv, draw.choice([None, *range(length)]), draw.choice(["user", "assistant", "system", "tool", None]), draw.choice(texts + [f"Text {k}."] * 9))
            for conv, length in [(None, 5), *enumerate([1, 2, 3, 7, 7, 8, 60, 150])] for k in range(length)]
    return [*rows, rows[-1]]


@pytest.mark.parametrize(("costs", "block_size"), [(EditCosts(), 4096), (EditCosts(), 4), (EditCosts(rerole=2, delete=3, insert=1, truncated=1), 7)])
def test_cheapest_edits(spark, turns, costs, block_size):
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, at string")
    edited = find_edits(table, costs=costs, block_size=block_size)
    found = {r.conv_id: r for r in repair_report(edited, table.selectExpr("conv_id").union(spark.sql("select 99L")), block_size).collect()}
    repaired = {}
    for r in apply_edits(edited).orderBy("at", "step").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert len(found) == 10
    for conv in found:
        rows = [(t[1], t[2] or " ", t[3] if t[3] is not None else " ") for t in turns if t[0] == conv]
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).hexdigest()))
        faults, seen = [], set()
        for _, *turn in rows:
            bare = turn[1].strip(" \t\n\x0b\f\r")
            faults.append("blank" if not bare else "duplicate" if tuple(turn) in seen else "truncated" if bare[-1] not in ".!?" else None)
            seen.add(tuple(turn))
        cost, audit, made = cheapest([(*r[1:], f) for r, f in zip(rows, faults, strict=True)], costs)
        r, numbers = found[conv], {t[0] for t in rows} - {None}
        assert (r.cost, r.audit, repaired.get(conv, [])) == (cost, audit, made)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(map(":".join, made)).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))


def test_no_turns(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(find_edits(nothing), nothing).count() == 0
