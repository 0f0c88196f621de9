"""Repair conversations: find broken turns and mend them with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Edits walk a lattice whose nodes say how many rows are used up and which role
is due; every arc is an edit with a whole-number cost. The cheapest way is found by the
auction algorithm for shortest paths: each node has a price, a path grows from a start node to
the neighbour that offers the least cost plus price, and where a node is priced too low, its
price rises and the path shrinks by one. Paths start from the last rows backwards and end at
nodes whose price is final, so the work grows with the length of the conversation. The final
prices are the costs still to come. Arcs that cost just the difference of their nodes' prices
are tight, and every walk along tight arcs is a cheapest repair; the least one in the order of
the edits' initials is taken.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
USER, ASSISTANT = "user", "assistant"
SPACE = " \t\n\v\f\r"
LEGAL = {"su", "ua", "au"}

# What may follow: the first row's role, a user after a system turn, or the reply to a user.
# Each state maps a role's initial to the next state.
FIRST, AFTER_SYSTEM, AFTER_USER, AFTER_REPLY = range(4)
NEXT = [{"s": AFTER_SYSTEM, "u": AFTER_USER}, {"u": AFTER_USER}, {"a": AFTER_REPLY}, {"u": AFTER_USER}]
MAY_END = {FIRST, AFTER_REPLY}
END = -1


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): 'blank', 'duplicate', 'truncated' or none ('')."""
    seen, found = set(), []
    for role, text in turns:
        body = text.rstrip(SPACE)
        found.append("blank" if not body else "duplicate" if (role, text) in seen
                     else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def _arcs(rows: str, node: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next node) from a node; ``rows`` has two characters per row: initial and fault."""
    used, state = divmod(node, 4)
    arcs = [(INSERT, COST[INSERT], used * 4 + then) for role, then in NEXT[state].items() if role != "s"]
    if 2 * used == len(rows):
        return arcs + [("", 0, END)] * (state in MAY_END)
    role, fault = rows[2 * used], rows[2 * used + 1]
    arcs.append((DELETE, COST[DELETE], node + 4))
    if fault not in "bd":
        more = TRUNCATED_COST if fault == "t" else 0
        if role in NEXT[state]:
            arcs.append((KEEP, COST[KEEP] + more, (used + 1) * 4 + NEXT[state][role]))
        arcs += [(REROLE, COST[REROLE] + more, (used + 1) * 4 + then)
                 for to, then in NEXT[state].items() if to not in ("s", role)]
    return arcs


def final_prices(rows: str) -> list[int]:
    """For each node the cost of the cheapest way to the end, by auction. The last entry is the end's."""
    nodes = 2 * len(rows) + 4
    price, final = [0] * (nodes + 1), [False] * nodes + [True]
    for start in range(nodes - 1, -1, -1):
        if start % 4 == 3 and start < nodes - 1:
            # No way on from here is cheaper than the cheapest one from the next row.
            price[start - 3:start + 1] = [min(price[start + 1:start + 5])] * 4
        path = [start]
        while not final[path[-1]]:
            node = path[-1]
            offer, to = min((cost + price[to], to) for _, cost, to in _arcs(rows, node))
            if price[node] < offer:
                price[node] = offer
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)
        for node in path:
            final[node] = True
    return price


@lru_cache(maxsize=1 << 14)
def cheapest_edits(rows: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, the least edits in code point order among equals."""
    price, node, edits = final_prices(rows), 0, []
    while node != END:
        edit, node = min((edit, to) for edit, cost, to in _arcs(rows, node) if cost + price[to] == price[node])
        edits.append(edit)
    return price[0], "".join(edits)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns after the edits; new turns and new roles are those due at their place."""
    out: list[tuple[str, str]] = []
    rows = iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit != DELETE:
            due = ASSISTANT if out and out[-1][0][:1] == "u" else USER
            out.append((role if edit == KEEP else due, text))
    return out


_ROW = pa.struct([("role", pa.string()), ("text", pa.string())])
_COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]


def _repair(batches):
    for batch in batches:
        found: dict[str, list] = {c: [] for c in [*_COUNTS, "audit", "repaired"]}
        for rows in batch.column("turns").to_pylist():
            turns = [(r["role"], r["text"]) for r in rows]
            broken = faults(turns)
            cost, audit = cheapest_edits("".join((role[:1] or " ") + (fault[:1] or " ")
                                                 for (role, _), fault in zip(turns, broken)))
            initials = [role[:1] for role, _ in turns]
            illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
            counts = [*(broken.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost]
            for name, value in zip(found, [*counts, audit, [{"role": r, "text": t} for r, t in apply_edits(turns, audit)]]):
                found[name].append(value)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conversation"), batch.column("gaps"), *[pa.array(found[c], pa.int64()) for c in _COUNTS],
             pa.array(found["audit"], pa.string()), pa.array(found["repaired"], pa.list_(_ROW))],
            ["conversation", "gaps", *_COUNTS, "audit", "repaired"])


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: what is broken, the cheapest repair and the repaired turns.

    ``gaps`` counts missing turn numbers between the least and the greatest. ``blank``,
    ``duplicate`` and ``truncated`` count rows by their first fault, ``illegal`` the neighbours
    whose roles cannot follow each other. ``audit`` has one initial per edit (Keep, Rerole,
    Delete, Insert), ``cost`` is what they cost and ``repaired`` the (role, text) after them.
    Blank and repeated rows are always deleted; a truncated row that stays costs extra.

    Rows are taken by turn number, null numbers first, then by role and text. Null roles and
    texts are empty, so such rows are blank or get a new role. Rows with a null conversation
    are one conversation. Other columns are ignored. A conversation is repaired as a whole in
    one task, which holds its texts.
    """
    rows = turns.select(
        turns[conversation].alias("conversation"), turns[turn].cast("long").alias("turn"),
        F.coalesce(turns[role], F.lit("")).alias("role"), F.coalesce(turns[text], F.lit("")).alias("text"))
    whole = rows.groupBy("conversation").agg(
        F.max("turn").alias("last"), F.min("turn").alias("first"),
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    numbers = F.size(F.array_distinct(F.filter("turns.turn", lambda t: t.isNotNull())))
    whole = whole.select("conversation", F.coalesce(F.col("last") - F.col("first") + 1 - numbers, F.lit(0)).cast(
        "long").alias("gaps"), "turns")
    kind = turns.schema[conversation].dataType.simpleString()
    return whole.mapInArrow(_repair, (
        f"conversation {kind}, gaps long, {', '.join(f'{c} long' for c in _COUNTS)}, audit string, "
        "repaired array<struct<role: string, text: string>>")).withColumnRenamed("conversation", conversation)


def repaired_text(repaired: str = "repaired"):
    """The repaired turns as lines of role and text."""
    return F.array_join(F.transform(repaired, lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
