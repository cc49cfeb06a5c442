"""Repair the turn structure of conversations at the least cost.

A sound conversation is one optional system turn followed by pairs of a user
and an assistant turn.  Blank turns and repetitions must go; any other turn
may be kept, given another role or deleted, and empty turns may be inserted.
Every edit has a cost, and the cheapest edits win; of equally cheap ones, the
first in the order of their letters (D, I, K, R).

What matters of an unfinished conversation is only its last role, so there are
four states.  The edits are found by divide and conquer (Hirschberg): a vector
with the cheapest way into each state comes forward, one with the cheapest way
out comes backward, they meet in the middle, and the best state there splits
the conversation into two smaller ones.  No table of all turns is kept.

The same division spreads a long conversation over the cluster.  Turns are
numbered and cut into blocks; a block tells what it costs to cross it from any
state to any other, those small tables settle the states between blocks, and
each block then finds its own edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulage.llm.text import WHITE_SPACE
from haulage.operators.numbering import with_row_number

#: Roles by initial; a state is the place of the last role in this text plus 1, or 0 if there was none.
ROLES = {"s": "system", "u": "user", "a": "assistant"}
INITIALS = "".join(ROLES)
#: What may be wrong with a turn, by number; 0 is nothing.
FAULTS = ("blank", "duplicate", "truncated")
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
LEGAL_PAIRS = ("su", "ua", "au")
STATES = range(4)


@dataclass(frozen=True)
class EditCosts:
    """What an edit costs.  ``truncated`` is added for a truncated turn that stays.  Inserting must cost something."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def _after(state: int, role: str) -> int | None:
    """The state that a role leads to, or None where it may not follow."""
    allowed = {"s": (0,), "u": (0, 1, 3), "a": (2,)}.get(role, ())
    return INITIALS.index(role) + 1 if state in allowed else None


class Repair:
    """The cheapest edits of a sequence of parts, each a turn, the end of a conversation or a summary of many turns.

    A turn is ``(initial, fault)``.  The end is ``None``; it leads to state 0.
    A summary is a tuple with, for each state before it, the cost and the rank
    of the cheapest way into each state after it.
    """

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self.moves, self.advance, self.retreat = map(lru_cache(1 << 16), (self._moves, self._advance, self._retreat))

    def _moves(self, part) -> tuple[dict, ...]:
        """For each state before a part, the cheapest edits into each state after it: ``{state: (cost, edits)}``."""
        if part and isinstance(part[0], tuple):
            return tuple({q: way for q, way in enumerate(row) if way} for row in part)
        found = tuple({} for _ in STATES)
        for before in STATES:
            state, cost, edits = before, 0, ""
            for _ in range(3):  # Two insertions reach every state that more of them could.
                for after, extra, edit in self._edits(state, part):
                    way = (cost + extra, edits + edit)
                    found[before][after] = min(found[before].get(after, way), way)
                state, cost, edits = _after(state, "a" if state == 2 else "u"), cost + self.costs.insert, edits + "I"
        return found

    def _edits(self, state: int, part) -> Iterator[tuple[int, int, str]]:
        if part is None:
            if state in (0, 3):
                yield 0, 0, ""
            return
        initial, fault = part
        yield state, self.costs.delete, "D"
        if fault not in (BLANK, DUPLICATE):
            stays = self.costs.truncated if fault == TRUNCATED else 0
            if (after := _after(state, initial)) is not None:
                yield after, stays, "K"
            for role in "ua":
                if role != initial and (after := _after(state, role)) is not None:
                    yield after, stays + self.costs.rerole, "R"

    def _advance(self, vector: tuple, part) -> tuple[tuple, int]:
        """The forward vector behind a part: for each state the extra cost of the cheapest way there and its rank.

        Ways into different states differ in their edits, and none is the
        beginning of another, so comparing ranks compares whole edit sequences.
        """
        best = {}
        for before, known in enumerate(vector):
            for after, (cost, edits) in (self.moves(part)[before].items() if known else ()):
                way = (known[0] + cost, known[1], edits)
                best[after] = min(best.get(after, way), way)
        ranks = {state: k for k, state in enumerate(sorted(best, key=lambda s: best[s][1:]))}
        least = min(way[0] for way in best.values())
        return tuple((best[s][0] - least, ranks[s]) if s in best else None for s in STATES), least

    def _retreat(self, vector: tuple, part) -> tuple:
        """The backward vector before a part: for each state the extra cost of the cheapest way out, None if there is none."""
        out = [min((cost + vector[q] for q, (cost, _) in ways.items() if vector[q] is not None), default=None) for ways in self.moves(part)]
        least = min(cost for cost in out if cost is not None)
        return tuple(None if cost is None else cost - least for cost in out)

    def summary(self, parts: list) -> tuple:
        """What it costs to cross the parts from any state to any other."""
        out = []
        for before in STATES:
            vector, total = tuple((0, 0) if s == before else None for s in STATES), 0
            for part in parts:
                vector, more = self.advance(vector, part)
                total += more
            out.append(tuple(way and (way[0] + total, way[1]) for way in vector))
        return tuple(out)

    def crossings(self, parts: list, before: int, after: int) -> list[int]:
        """The state behind each part on the cheapest way from ``before`` to ``after``."""
        if len(parts) == 1:
            return [after]
        middle = len(parts) // 2
        ahead = tuple((0, 0) if s == before else None for s in STATES)
        back = tuple(0 if s == after else None for s in STATES)
        for part in parts[:middle]:
            ahead = self.advance(ahead, part)[0]
        for part in reversed(parts[middle:]):
            back = self.retreat(back, part)
        met = min((ahead[s][0] + back[s], ahead[s][1], s) for s in STATES if ahead[s] and back[s] is not None)[2]
        return self.crossings(parts[:middle], before, met) + self.crossings(parts[middle:], met, after)

    def edits(self, parts: list, before: int, after: int) -> list[tuple[str, str, int]]:
        """Each part's edits on the cheapest way, the roles that they give (``-``: as it was or none) and their cost."""
        out = []
        for part, state in zip(parts, self.crossings(parts, before, after), strict=True):
            cost, letters = self.moves(part)[before][state]
            roles, at = "", before
            for letter in letters:
                role = "-" if letter in "DK" else "a" if at == 2 else "u"
                at, roles = at if role == "-" else _after(at, role), roles + role
            out.append((letters, roles, cost))
            before = state
        return out


@lru_cache(8)
def repair_for(costs: EditCosts) -> Repair:
    """One instance for each set of costs, so that all groups of a worker share what it has worked out."""
    return Repair(costs)


def _runs(names: pd.Series) -> list[tuple[int, int]]:
    """Where each conversation's turns begin and end in a sorted block."""
    starts = [0, *(names.to_numpy()[1:] != names.to_numpy()[:-1]).nonzero()[0] + 1]
    return list(zip(starts, [*starts[1:], len(names)], strict=True))


def _border_summaries(costs: EditCosts):
    def of(block: pd.DataFrame) -> pd.DataFrame:
        """Summaries of a block's first and last conversations, which may go on in other blocks."""
        block, rows = block.sort_values("at"), []
        runs = _runs(block["name"])
        for start, end in dict.fromkeys((runs[0], runs[-1])):
            part = block.iloc[start:end]
            table = repair_for(costs).summary(list(zip(part["initial"], part["fault"], strict=True)))
            flat = [way or (-1, -1) for row in table for way in row]
            rows.append((part["name"].iloc[0], part["block"].iloc[0], [c for c, _ in flat], [r for _, r in flat], part["initial"].iloc[-1]))
        return pd.DataFrame(rows, columns=["name", "block", "costs", "ranks", "last"])

    return of


def _settled_borders(costs: EditCosts):
    def of(pieces: pd.DataFrame) -> pd.DataFrame:
        """The states in which a conversation enters and leaves each block."""
        pieces = pieces.sort_values("block").reset_index(drop=True)
        parts = []
        for flat, ranks in zip(pieces["costs"], pieces["ranks"], strict=True):
            ways = [(int(c), int(r)) if c >= 0 else None for c, r in zip(flat, ranks, strict=True)]
            parts.append(tuple(tuple(ways[4 * p:4 * p + 4]) for p in STATES))
        states = repair_for(costs).crossings([*parts, None], 0, 0)[:-1]
        return pd.DataFrame({"name": pieces["name"], "block": pieces["block"], "enter": [0, *states[:-1]], "leave": states,
                             "ends": pieces.index == len(pieces) - 1, "previous": ["", *pieces["last"][:-1]]})

    return of


def _block_edits(costs: EditCosts):
    def of(block: pd.DataFrame, borders: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        known = {b.name_: b for b in borders.rename(columns={"name": "name_"}).itertuples()}
        rows = []
        for start, end in _runs(block["name"]):
            part = block.iloc[start:end]
            border = known.get(part["name"].iloc[0])
            ends, previous = (border.ends, border.previous) if border else (True, "")
            turns = list(zip(part["initial"], part["fault"], strict=True))
            found = repair_for(costs).edits([*turns, None] if ends else turns, border.enter if border else 0, 0 if ends else border.leave)
            if ends:  # What is inserted at the end belongs to the last turn.
                found[-2:] = [tuple(a + b for a, b in zip(*found[-2:], strict=True))]
            for at, (initial, fault), edit in zip(part["at"], turns, found, strict=True):
                rows.append((at, fault, *edit, previous != "" and previous + initial not in LEGAL_PAIRS))
                previous = initial
        return pd.DataFrame(rows, columns=["at", "fault", "edits", "roles", "cost", "illegal"])

    return of


def find_edits(turns: DataFrame, *, costs: EditCosts = EditCosts(), block_size: int = 4096) -> DataFrame:
    """The cheapest edits of every turn of ``(conv_id, turn, role, text)``; other columns are ignored.

    A conversation's turns are taken by ``turn``, NULL first, then by role and
    text; NULL ids are one conversation.  A NULL role or text counts as one
    blank.  Returns one row a turn: ``conv_id, at`` (its place among all
    turns)``, turn, role, text, fault`` (a number from ``FAULTS``, 0 for
    none)``, edits, roles`` (what each edit makes of the role)``, cost`` and
    ``illegal`` (it may not follow the turn before it).
    """
    blank = lambda c: F.coalesce(F.col(c), F.lit(" "))
    read = turns.select("conv_id", F.to_json(F.struct("conv_id")).alias("name"), F.col("turn").cast("long").alias("turn"),
                        blank("role").alias("role"), blank("text").alias("text"), F.sha2(blank("text"), 256).alias("same"))
    rows = with_row_number(read, ["conv_id", "turn", "role", "same"], "at")
    # A repeated turn is found by the place of its first occurrence, so one that fills a conversation is no hot join key.
    first = rows.groupBy("name", "role", "same").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    bare = F.btrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(bare == "", BLANK).when(F.col("is_first").isNull(), DUPLICATE)
             .when(~F.substring(bare, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(0))
    marked = rows.join(first, "at", "left").select("at", "name", F.floor(F.col("at") / block_size).alias("block"),
                                                   F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"), fault.alias("fault"))
    borders = (marked.groupBy("block").applyInPandas(_border_summaries(costs), "name string, block long, costs array<long>, ranks array<int>, last string")
               .groupBy("name").applyInPandas(_settled_borders(costs), "name string, block long, enter int, leave int, ends boolean, previous string"))
    found = (marked.groupBy("block").cogroup(borders.groupBy("block"))
             .applyInPandas(_block_edits(costs), "at long, fault int, edits string, roles string, cost long, illegal boolean"))
    return rows.join(found, "at").select(
        "conv_id", "at", "turn", "role", "text", "fault", "edits", "roles", "cost", "illegal")


def apply_edits(edited: DataFrame) -> DataFrame:
    """The repaired conversations from what :func:`find_edits` returns: ``conv_id, at, step, edit, role, text``.

    Turns are ordered by ``at`` and ``step``.  Deleted turns are left out.
    """
    return edited.select("conv_id", "at", F.posexplode(_repaired_turns()).alias("step", "_made")).where("_made.edit != 'D'").select(
        "conv_id", "at", "step", "_made.*")


def _repaired_turns() -> Column:
    """What the edits make of a turn: an array of ``(edit, role, text)``."""
    def made(edit: Column, k: Column) -> Column:
        role = F.substring(F.col("roles"), k + 1, F.lit(1))
        return F.struct(edit.alias("edit"), F.when(role == "u", ROLES["u"]).when(role == "a", ROLES["a"]).otherwise(F.col("role")).alias("role"),
                        F.when(edit == "I", "").otherwise(F.col("text")).alias("text"))

    return F.transform(F.split("edits", ""), made)


COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the pieces of each conversation, which come in order; only its audit and a running hash are kept."""
    name = state = fields = None

    def closed() -> pa.RecordBatch:
        gaps = 0 if state["low"] is None else state["high"] - state["low"] + 1 - state["distinct"]
        row = {"conv_id": state["conv_id"], "gaps": gaps, **{c: state[c] for c in COUNTS}, "audit": "".join(state["audit"]),
               "repaired_sha256": state["hash"].hexdigest()}
        return pa.RecordBatch.from_pylist([row], fields)

    for batch in batches:
        fields = fields or pa.schema([batch.schema.field("conv_id"), *((c, pa.int64()) for c in ("gaps", *COUNTS)), ("audit", pa.string()),
                                      ("repaired_sha256", pa.string())])
        for piece in batch.to_pylist():
            if state is None or piece["name"] != name:
                if state is not None:
                    yield closed()
                name = piece["name"]
                state = {"conv_id": piece["conv_id"], "audit": [], "hash": hashlib.sha256(), "begun": False, "low": None, "high": None,
                         "distinct": 0, **dict.fromkeys(COUNTS, 0)}
            for count in COUNTS:
                state[count] += piece[count]
            state["audit"].append(piece["audit"])
            if piece["lines"] is not None:
                state["hash"].update((b"\n" if state["begun"] else b"") + piece["lines"].encode())
                state["begun"] = True
            if piece["low"] is not None:
                # Turns are in order, so only the one at the border can be in both pieces.
                state["distinct"] += piece["n_turns"] - (state["high"] == piece["low"])
                state["low"] = piece["low"] if state["low"] is None else state["low"]
                state["high"] = piece["high"]
    if state is not None:
        yield closed()


def repair_report(edited: DataFrame, conversations: DataFrame, block_size: int = 4096) -> DataFrame:
    """One row for each distinct ``conv_id`` of ``conversations``: its faults, edits and a digest of its repaired form.

    ``edited`` comes from :func:`find_edits`.  ``gaps`` counts the turn numbers
    missing between the smallest and the largest, ``illegal`` the neighbours
    whose roles may not follow each other, ``audit`` holds the edits' initials
    and ``repaired_sha256`` the hash of the repaired ``role:text`` lines.  A
    conversation without turns has zeros, no edits and the hash of nothing.
    """
    counted = edited.withColumns({"block": F.floor(F.col("at") / block_size), "name": F.to_json(F.struct("conv_id"))})
    tally = lambda k: F.count(F.when(F.col("fault") == k, 1))
    kept = F.transform(F.filter(_repaired_turns(), lambda t: t["edit"] != "D"), lambda t: F.concat_ws(":", t["role"], t["text"]))
    lines = F.when(F.size(kept) > 0, F.array_join(kept, "\n"))
    pieces = (counted.groupBy("name", "block").agg(
        F.first("conv_id").alias("conv_id"), *[tally(k + 1).alias(f) for k, f in enumerate(FAULTS)], F.count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("at", "edits", lines.alias("lines")))).alias("turns"))
        .withColumns({"audit": F.array_join(F.col("turns.edits"), ""), "lines": F.filter("turns.lines", lambda x: x.isNotNull())})
        .withColumn("lines", F.when(F.size("lines") > 0, F.array_join("lines", "\n"))).drop("turns"))
    columns = ", ".join(f"{c} long" for c in ("gaps", *COUNTS))
    schema = f"conv_id {edited.schema['conv_id'].dataType.simpleString()}, {columns}, audit string, repaired_sha256 string"
    # A conversation's pieces meet in one task, as a hash needs its text in order, but pass it one by one.
    digests = pieces.repartition("name").sortWithinPartitions("name", "block").mapInArrow(_digests, schema)
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    zero = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("gaps", *COUNTS)}
    return (ids.join(digests, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
            .withColumns({**zero, "conv_id": F.col("_id"), "audit": F.coalesce("audit", F.lit("")),
                          "repaired_sha256": F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))})
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"))
