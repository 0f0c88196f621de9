"""Conversation repair against a search over all edits."""

from __future__ import annotations

import heapq
import random
import re

from auditlake.llm.turn_repair import apply_edits, cheapest_edits, repair_conversations


def cheapest_by_search(rows):
    """Uniform-cost search over all edits; equal costs leave the heap in the order of their edits."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, used, roles = heapq.heappop(heap)
        if used == len(rows) // 2 and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        found = [(3, "I", used, roles + r) for r in "ua"]
        if used < len(rows) // 2:
            role, fault = rows[2 * used:2 * used + 2]
            found.append((4, "D", used + 1, roles))
            if fault not in "bd":
                more = 3 if fault == "t" else 0
                found.append((more, "K", used + 1, roles + role))
                found += [(3 + more, "R", used + 1, roles + r) for r in "ua"]
        for price, edit, to, then in found:
            heapq.heappush(heap, (cost + price, audit + edit, to, then))


def test_edits_equal_a_search_over_all():
    rng = random.Random(1)
    for _ in range(500):
        rows = "".join(rng.choice("suax ") + rng.choice("   tbd") for _ in range(rng.randint(0, 5)))
        assert cheapest_edits(rows) == cheapest_by_search(rows), rows


def test_long_conversations_take_proportional_work():
    rng = random.Random(2)
    rows = "".join(rng.choice("suaa") + rng.choice("   tbd") for _ in range(20_000))
    cost, audit = cheapest_edits(rows)
    assert len(audit.replace("I", "")) == 20_000 and cost > 0


def test_broken_turns_are_counted_and_mended(spark):
    # Made-up turns: repeated, blank, cut off, without a role, a number or a conversation.
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Hello."), (1, 1, "assistant", "Hi."), (1, 5, "assistant", "And"),
            (2, None, "user", " \t"), (3, 4, None, "Who?"), (3, None, "system", "Be kind."), (None, 1, "user", "Yes!\n"),
            (None, 2, "assistant", None), (4, 0, "assistant", "é.  ")]
    turns = spark.createDataFrame([(*r, 9) for r in rows], "conv_id int, turn int, role string, text string, cost int")
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    counts = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in got.items()}
    assert counts == {
        1: (3, 0, 1, 1, 0, 8, "KKDD"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 0, 0, 0, 1, 6, "KIR"),
        None: (0, 1, 0, 0, 0, 7, "KDI"), 4: (0, 0, 0, 1, 0, 4, "D")}
    assert [tuple(t) for t in got[3].repaired] == [("system", "Be kind."), ("user", ""), ("assistant", "Who?")]
    assert repair_conversations(turns.limit(0)).count() == 0


def test_new_roles_are_those_due():
    turns = [("system", "a"), ("user", "b"), ("tool", "c")]
    assert apply_edits(turns, "KKR") == [("system", "a"), ("user", "b"), ("assistant", "c")]
    assert apply_edits(turns, "KIRRI") == [("system", "a"), ("user", ""), ("assistant", "b"), ("user", "c"), ("assistant", "")]
