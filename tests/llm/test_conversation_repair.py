"""Cheapest repairs against a search over all edits. All turns are made up."""

from __future__ import annotations

import heapq
import random

from prospecta.llm.conversation_repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit int"


def search(codes):
    """Best-first search over edits and the grammar's states."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    heap, costs, best = [(0, "", 0, "")], {}, None
    while heap:
        cost, edits, i, state = heapq.heappop(heap)
        if best and cost > best[0]:
            break
        if costs.setdefault((i, state), cost) < cost or len(edits) > 2 * len(codes) + 2:
            continue
        if i == len(codes) and state in ("", "a"):
            best = min(best or (cost, edits), (cost, edits))
        for role in "ua":
            if (state, role) in after:
                heapq.heappush(heap, (cost + 3, edits + "I", i, role))
        if i == len(codes):
            continue
        heapq.heappush(heap, (cost + 4, edits + "D", i + 1, state))
        code = codes[i]
        if code != "x":
            for role in "sua":
                if (state, role) in after and (role != "s" or code.lower() == "s"):
                    same = role == code.lower()
                    heapq.heappush(heap, (cost + 3 * code.isupper() + 3 * (not same), edits + ("K" if same else "R"), i + 1, role))
    return best


def test_edits_equal_a_full_search():
    rnd = random.Random(1)
    assert cheapest_edits("") == (0, "")
    for _ in range(1500):
        codes = "".join(rnd.choice("uuaasxoUAS") for _ in range(rnd.randint(1, 9)))
        assert cheapest_edits(codes) == search(codes), codes


def test_long_conversation_costs_what_its_parts_cost():
    codes = ("ua" * 30 + "aU" + "xuua") * 40
    cost, edits = cheapest_edits(codes)
    assert len(edits.replace("I", "")) == len(codes)
    assert cost == 4 * edits.count("D") + 3 * (edits.count("I") + edits.count("R")) + 3 * sum(
        c == "U" and e != "D" for c, e in zip(codes, edits.replace("I", "")))
    assert (cost, edits) == search(codes)


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "And"),
            (2, None, None, None), (2, None, "user", " \n"), (3, 5, "system", "Rules."), (3, 6, "assistant", "Fine! "),
            (None, 1, "user", "Lost?"), (4, 1, "tool", "x" * 200_000 + "."), (4, 2, "assistant", "Ok.")]
    turns = spark.createDataFrame([(*r, 7) for r in rows], SCHEMA)
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    text = lambda r: [f"{t.role}:{t.text}" for t in r.repaired]
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 1, 1, 8, "KKDD")
    assert text(one) == ["user:Hello.", "assistant:Yes."]
    assert (got[2].gaps, got[2].blank, got[2].illegal, got[2].audit, text(got[2])) == (0, 2, 1, "DD", [])
    assert (got[3].cost, got[3].audit, text(got[3])) == (3, "KIK", ["system:Rules.", "user:", "assistant:Fine! "])
    assert (got[None].audit, text(got[None])) == ("KI", ["user:Lost?", "assistant:"])
    assert got[4].audit == "RK" and text(got[4])[0].startswith("user:xx")
    assert repair_conversations(turns.limit(0)).count() == 0
