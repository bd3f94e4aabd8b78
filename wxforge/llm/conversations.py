"""Repair of damaged conversations with the fewest edits.

A sound conversation may open with a system turn and then alternates between user and assistant,
ending with the assistant; an empty one is sound too.  Turns are kept, given another role or
deleted, and empty turns are inserted.  Four states tell what may follow: the start, after the
system, after the user, after the assistant.

The cheapest edits are found by halving: from the left, the cheapest way into each state at the
middle turn, from the right, the cheapest way out of it.  The best crossing splits the
conversation into two smaller ones.  This needs memory only in proportion to the turns.

The same halving works on a whole conversation in segments.  Each segment is first reduced to the
costs between its states, a few numbers, so one endless conversation is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENT_TURNS = 1000
START, SYSTEM, USER, ASSISTANT = range(4)
SOUND_ENDS = (START, ASSISTANT)
# Roles that may come next, with the state they lead to.
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# A step is a dict from (state before, state after) to (cost, edits).  Edits compare in ASCII order.
Step = dict[tuple[int, int], tuple[int, object]]


def _spoken(state: int) -> int:
    """The state after the user or assistant turn that may follow ``state``."""
    return ASSISTANT if state == USER else USER


def _with_inserts(state: int) -> Iterator[tuple[int, str, int]]:
    """(state, edits, cost) after none, one or two inserted turns; more are never cheapest."""
    edits = ""
    for _ in range(3):
        yield state, edits, INSERT * len(edits)
        state, edits = _spoken(state), edits + "I"


@lru_cache(maxsize=None)
def turn_step(kind: str) -> Step:
    """Edits of one turn and the turns inserted before it.

    ``kind`` is the role's initial (``?`` if no sound turn has it), upper-case for a truncated text, or ``x``
    for a turn that must go.
    """
    step: Step = {}
    for before in NEXT:
        for state, edits, cost in _with_inserts(before):
            found = [(state, cost + DELETE, edits + "D")]
            if kind != "x":
                cost += TRUNCATED * (kind.isupper() or kind == "!")
                found.append((_spoken(state), cost + REROLE, edits + "R"))
                if kind.lower() in NEXT[state]:
                    found.append((NEXT[state][kind.lower()], cost, edits + "K"))
            for after, total, text in found:
                step[before, after] = min(step.get((before, after), (total, text)), (total, text))
    return step


# Turns inserted after the last one, where the conversation would else end unsoundly.
CLOSING: Step = {(START, START): (0, ""), (ASSISTANT, ASSISTANT): (0, ""), (USER, ASSISTANT): (INSERT, "I"), (SYSTEM, ASSISTANT): (2 * INSERT, "II")}


def costs_forward(steps: list[Step], start: int) -> dict[int, tuple[int, int]]:
    """For each state that can be reached from ``start``: its least cost, and its place among the states by edits."""
    reached = {start: (0, 0)}
    for step in steps:
        best: dict[int, tuple] = {}
        for (before, after), (cost, edits) in step.items():
            if before in reached:
                way = (reached[before][0] + cost, reached[before][1], edits)
                best[after] = min(best.get(after, way), way)
        # No list of edits begins another one over the same turns, so their order is settled for good.
        ranked = sorted(best, key=lambda state: best[state][1:])
        reached = {state: (best[state][0], place) for place, state in enumerate(ranked)}
    return reached


def costs_backward(steps: list[Step], end: int) -> dict[int, int]:
    """For each state that leads to ``end``: the least cost from there."""
    left = {end: 0}
    for step in reversed(steps):
        best: dict[int, int] = {}
        for (before, after), (cost, _) in step.items():
            if after in left:
                best[before] = min(best.get(before, cost + left[after]), cost + left[after])
        left = best
    return left


def crossings(steps: list[Step], start: int, end: int) -> list[int]:
    """The states after each step on the cheapest way from ``start`` to ``end``; of equals, the first in ASCII order."""
    if len(steps) < 2:
        return [end] * len(steps)
    middle = len(steps) // 2
    into, out = costs_forward(steps[:middle], start), costs_backward(steps[middle:], end)
    cross = min((into[s][0] + out[s], into[s][1], s) for s in into if s in out)[2]
    return crossings(steps[:middle], start, cross) + crossings(steps[middle:], cross, end)


@lru_cache(maxsize=100_000)
def segment_edits(kinds: str, start: int, end: int, closing: str = "") -> tuple[str, list[tuple[str | None, int | None]]]:
    """(edits in order, the turns that remain): each with its new role, if any, and its place, if it was there before."""
    edits, remaining, state, place = "", [], start, 0
    ways = [turn_step(k) for k in kinds]
    states = [start, *crossings(ways, start, end)]
    for edit in "".join(way[ends][1] for way, ends in zip(ways, zip(states, states[1:]))) + closing:
        if edit == "K":
            state = NEXT[state][kinds[place].lower()]
            remaining.append((None, place))
        elif edit != "D":
            state = _spoken(state)
            remaining.append((ROLE_NAMES[state], place if edit == "R" else None))
        edits += edit
        place += edit != "I"
    return edits, remaining


@lru_cache(maxsize=100_000)
def segment_costs(kinds: str) -> list[tuple[int, int, int, int]]:
    """(state before, state after, cost, place by edits) for a segment as a whole."""
    steps = [turn_step(k) for k in kinds]
    return [(start, end, cost, place) for start in NEXT for end, (cost, place) in costs_forward(steps, start).items()]


def conversation_route(segments: list[list[tuple[int, int, int, int]]]) -> tuple[list[tuple[int, int]], str, int]:
    """((state before, after) of each segment, turns inserted at the end, total cost)."""
    steps: list[Step] = [{(s, e): (cost, place) for s, e, cost, place in segment} for segment in segments] + [CLOSING]
    ends = costs_forward(steps, START)
    end = min((ends[s], s) for s in SOUND_ENDS if s in ends)[1]
    states = [START, *crossings(steps, START, end)]
    return list(zip(states, states[1:-1])), steps[-1][states[-2], end][1], ends[end][0]


# ---- Spark jobs ---------------------------------------------------------------------------------

_COSTS = "array<struct<start int, end int, cost long, place int>>"
_EDITS = "struct<edits string, remaining array<struct<role string, place int>>>"
_ROUTE = "struct<states array<struct<start int, end int>>, closing string, cost long>"


def _segment_costs(kinds: pd.Series) -> pd.Series:
    return kinds.map(lambda k: [dict(zip(("start", "end", "cost", "place"), c)) for c in segment_costs(k)])


def _routes(conversations: pd.Series) -> pd.DataFrame:
    routes = [conversation_route([[(c["start"], c["end"], c["cost"], c["place"]) for c in s["costs"]] for s in segments])
              for segments in conversations]
    return pd.DataFrame({"states": [[{"start": s, "end": e} for s, e in states] for states, _, _ in routes],
                         "closing": [closing for _, closing, _ in routes], "cost": [cost for _, _, cost in routes]})


def _segment_edits(kinds: pd.Series, start: pd.Series, end: pd.Series, closing: pd.Series) -> pd.DataFrame:
    found = [segment_edits(*way) for way in zip(kinds, start, end, closing)]
    return pd.DataFrame({"edits": [edits for edits, _ in found],
                         "remaining": [[{"role": role, "place": place} for role, place in turns] for _, turns in found]})


def _digest(role: Column, text: Column) -> Column:
    return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))


def turn_segments(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """One row per conversation and ``segment_turns`` turn numbers: its turns in order, each with its fault.

    Order is by turn (nulls first), then role and text.  A turn's fault is the first that applies:
    ``blank`` (no visible character), ``duplicate`` (same role and text earlier in the conversation),
    ``truncated`` (the last visible character does not end a sentence).  Null roles and texts count as one space.
    """
    said = turns.where(F.col("conv_id").isNotNull()).select("conv_id", F.floor(F.col("turn") / segment_turns).alias("segment"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    segments = said.groupBy("conv_id", "segment").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    # Messages that an earlier segment has already.  Conversations of one segment have none.
    seen = (said.groupBy("conv_id", _digest(F.col("role"), F.col("text")).alias("message"))
            .agg(F.sort_array(F.collect_set(F.coalesce("segment", F.lit(-1 << 62)))).alias("segments")).where(F.size("segments") > 1)
            .select("conv_id", "message", F.explode(F.slice("segments", 2, F.size("segments") - 1)).alias("_segment"))
            .groupBy("conv_id", "_segment").agg(F.collect_list("message").alias("seen")))
    segments = segments.withColumn("_segment", F.coalesce("segment", F.lit(-1 << 62))).join(seen, ["conv_id", "_segment"], "left")
    message = lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))
    listed = segments.withColumn("_messages", F.transform("turns", message))

    def with_fault(turn: Column, place: Column) -> Column:
        last = F.regexp_extract(turn["text"], r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
        repeated = ((F.array_position("_messages", message(turn)) <= place)
                    | F.coalesce(F.array_contains("seen", _digest(turn["role"], turn["text"])), F.lit(False)))
        fault = F.when(last == "", "blank").when(repeated, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
        return F.struct(turn["turn"].alias("turn"), turn["role"].alias("role"), turn["text"].alias("text"), fault.alias("fault"))

    return listed.select("conv_id", F.col("_segment").alias("segment"), F.transform("turns", with_fault).alias("turns"))


def _kind(turn: Column) -> Column:
    """A turn as the letter that ``turn_step`` reads."""
    initial = F.left(turn["role"], F.lit(1))
    known = initial.isin("s", "u", "a")
    return (F.when(turn["fault"].isin("blank", "duplicate"), "x")
            .when(turn["fault"] == "truncated", F.when(known, F.upper(initial)).otherwise("!"))
            .otherwise(F.when(known, initial).otherwise("?")))


def repair_segments(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """The cheapest repair of every conversation, one row per segment.

    Input: ``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored.  Output: ``conv_id``, ``segment``,
    ``turns`` (as in ``turn_segments``), ``edits`` (K keep, R rerole, D delete, I insert), ``repaired``
    (array of role and text) and ``cost`` of the whole conversation.  Blank and repeated turns are always deleted.
    Conversations with null ids form one conversation.  An empty table gives an empty result.
    """
    segments = turn_segments(turns, segment_turns).withColumn("kinds", F.array_join(F.transform("turns", _kind), ""))
    # One short row for each thousand turn numbers.
    routes = (segments.select("conv_id", "segment", F.pandas_udf(_segment_costs, _COSTS)("kinds").alias("costs"))
              .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("segment", "costs"))).alias("segments"))
              .select("conv_id", "segments.segment", F.pandas_udf(_routes, _ROUTE)("segments").alias("route")))
    ways = routes.select("conv_id", F.col("route.cost").alias("cost"), F.col("route.closing").alias("closing"), F.size("segment").alias("_n"),
                         F.posexplode(F.arrays_zip("segment", "route.states")).alias("_at", "way"))
    ways = ways.select("conv_id", "way.segment", "cost", "way.states.start", "way.states.end",
                       F.when(F.col("_at") == F.col("_n") - 1, F.col("closing")).otherwise("").alias("closing"))
    edited = segments.join(ways, ["conv_id", "segment"]).withColumn("way", F.pandas_udf(_segment_edits, _EDITS)("kinds", "start", "end", "closing"))
    repaired = F.transform("way.remaining", lambda t: F.struct(
        F.coalesce(t["role"], F.get("turns", t["place"])["role"]).alias("role"),
        F.coalesce(F.get("turns", t["place"])["text"], F.lit("")).alias("text")))
    return edited.select("conv_id", "segment", "turns", "way.edits", repaired.alias("repaired"), "cost")


SOUND_PAIRS = ("su", "ua", "au")
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_report(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """One row per conversation: faults found, cost, edits (``audit``) and the SHA-256 of the repaired ``role:text`` lines.

    ``gaps`` counts the turn numbers missing between the first and the last; ``illegal`` the neighbouring turns
    whose roles may not follow each other.  A digest needs the text in order, so the segments of a conversation
    pass through one task one after the other; none is kept.
    """
    segments = repair_segments(turns, segment_turns)
    count = lambda fault: F.size(F.filter("turns", lambda t: t["fault"] == fault)).alias(fault)
    numbers = F.array_compact("turns.turn")
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    initials = F.array_join(F.transform("turns", lambda t: F.left(F.concat(t["role"], F.lit(" ")), F.lit(1))), "")
    parts = segments.select("conv_id", "segment", "edits", "cost", *map(count, ("blank", "duplicate", "truncated")), initials.alias("initials"),
                            F.array_min(numbers).alias("first"), F.array_max(numbers).alias("last"),
                            F.size(F.array_distinct(numbers)).alias("n_numbers"), lines.alias("lines"))
    in_order = parts.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    return in_order.mapInPandas(_fold_segments, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT}")


def _fold_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    done, report = [], None
    for batch in batches:
        for part in batch.itertuples():
            if report is None or report.conv_id != part.conv_id:
                if report is not None:
                    done.append(report.row())
                report = _Report(part.conv_id)
            report.add(part)
        if done:
            yield pd.DataFrame(done)
            done = []
    if report is not None:
        yield pd.DataFrame([report.row()])


class _Report:
    """Running totals of one conversation."""

    def __init__(self, conv_id: int):
        self.conv_id, self.digest, self.empty = conv_id, hashlib.sha256(), True
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = None
        self.n_numbers = self.illegal = self.cost = 0
        self.role, self.audit = "", []

    def add(self, part) -> None:
        for fault in self.counts:
            self.counts[fault] += getattr(part, fault)
        if part.n_numbers:
            self.first = int(part.first) if self.first is None else self.first
            self.last = int(part.last)
            self.n_numbers += part.n_numbers
        roles = self.role + part.initials
        self.illegal += sum(a + b not in SOUND_PAIRS for a, b in zip(roles, roles[1:]))
        self.role, self.cost = roles[-1], part.cost
        self.audit.append(part.edits)
        if part.lines:
            self.digest.update(("" if self.empty else "\n").encode() + part.lines.encode())
            self.empty = False

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.n_numbers if self.n_numbers else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "illegal": self.illegal, "cost": self.cost,
                "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}
