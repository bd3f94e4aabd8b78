"""Conversation repair against a search that keeps every cheapest list of edits.  All conversations are made up."""

import hashlib
import random
import re

from wxforge.llm import conversations

TURNS = "conv_id long, turn long, role string, text string"
SOUND = re.compile(r"(s?(ua)+)?")


def _faults(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def _cheapest(turns, faults):
    """(cost, edits, repaired turns), the least of all ways with at most one insertion in each gap but the last."""
    ways = [(0, "", ())]
    for (_, role, text), fault in zip(turns, faults):
        grown = []
        for cost, edits, kept in [*ways, *((c + 2, e + "I", (*k, (r, ""))) for c, e, k in ways for r in ("user", "assistant"))]:
            grown.append((cost + 3, edits + "D", kept))
            if fault not in ("blank", "duplicate"):
                late = fault == "truncated"
                grown.append((cost + late, edits + "K", (*kept, (role, text))))
                grown += [(cost + 2 + late, edits + "R", (*kept, (r, text))) for r in ("user", "assistant")]
        # What follows depends only on the last roles; ways that cannot become sound any more go.
        best = {}
        for way in grown:
            initials = "".join(r[:1] or " " for r, _ in way[2])
            if re.fullmatch(r"(s?(ua)*u?)", initials):
                state = (initials[-1:], initials == "s")
                best[state] = min(best.get(state, way), way)
        ways = list(best.values())
    ends = []
    for cost, edits, kept in ways:
        for extra in ((), (("assistant", ""),), (("user", ""), ("assistant", ""))):
            if SOUND.fullmatch("".join(r[:1] for r, _ in (*kept, *extra))):
                ends.append((cost + 2 * len(extra), edits + "I" * len(extra), (*kept, *extra)))
    return min(ends)


def _expected(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults = _faults(turns)
    cost, edits, kept = _cheapest(turns, faults)
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, edits,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest())


def test_report_matches_a_search_of_all_edits(spark):
    rng = random.Random(11)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", " "], ["Yes.", "No!", "So", "", " \n", "Why?\t", "Then é.", "And 中"]
    talks = {i: [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts) + rng.choice(["", "", str(rng.random()) + "."]))
                 for _ in range(rng.randint(1, 9))] for i in range(150)}
    table = spark.createDataFrame([(i, *t) for i, turns in talks.items() for t in turns], TURNS).repartition(7)
    want = {i: _expected(turns) for i, turns in talks.items()}
    for segment_turns in (1000, 3):
        got = {r[0]: tuple(r[1:]) for r in conversations.repair_report(table, segment_turns).collect()}
        assert got == want


def test_repaired_turns_and_odd_rows(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Still there?"), (2, 0, None, None), (None, 0, "user", "Lost."), (3, 0, "system", "Be kind.")]
    table = spark.createDataFrame(rows, TURNS)
    got = {r.conv_id: (r.edits, [tuple(t) for t in r.repaired], r.cost) for r in conversations.repair_segments(table).collect()}
    assert got == {1: ("KR", [("user", "Hello."), ("assistant", "Still there?")], 2), 2: ("D", [], 3), 3: ("D", [], 3)}
    assert conversations.repair_report(table.limit(0)).count() == 0


def test_a_long_conversation():
    kinds = "".join(random.Random(1).choice("uaUAxs?") for _ in range(20_000))
    whole = conversations.conversation_route([conversations.segment_costs(kinds)])
    split = conversations.conversation_route([conversations.segment_costs(kinds[i:i + 1000]) for i in range(0, len(kinds), 1000)])
    assert whole[2] == split[2]
