"""Repair of conversations so that roles follow the pattern a chat model is trained on.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. The cheapest edits come from a dynamic programme over
four states: what the last kept turn was.
"""

from __future__ import annotations

from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import arrow_function
from touchline.operators.ordering import number_rows

#: States: no turn yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)

#: State after an inserted or relabelled turn: a user turn, or an assistant turn if a user spoke last.
SPEAKS_NEXT = (USER, USER, ASSISTANT, USER)

#: States in which a turn of each role may be kept, and the state after it.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}

#: Cost of deleting a turn, of inserting or relabelling one, and of leaving a cut-off turn in.
DELETE, CHANGE, CUT_OFF = 3, 2, 1

#: Cost from each state at the end of a conversation, where missing turns can still be inserted.
AT_THE_END = (0, 2 * CHANGE, CHANGE, 0)

#: Turns that are handled together; a longer conversation is split.
BLOCK = 4096

#: Characters that count as blank.
SPACE = r"\x20\x09-\x0D"

UNREACHABLE = 1 << 40


def repair_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Each turn with its fault and the edits that repair its conversation most cheaply.

    Returns ``conv_id``, ``position`` (ascending in the order of a conversation's turns:
    by turn number, NULL first, then role and text), ``turn``, ``role``, ``text``, ``fault`` (``blank``,
    ``duplicate`` of an earlier turn, ``truncated``, or NULL), ``illegal`` (whether its role
    cannot follow the role before it), ``edits``, ``cost`` and ``repaired``, the turns that
    take its place. Edits are letters: K keeps the turn, R relabels it, D
    deletes it, I inserts an empty turn before it or, after the last turn's
    own letter, behind it. Blank and duplicate turns are always deleted. Of equally
    cheap repairs, the first in alphabetical order is taken. A NULL role or text counts as one space; a NULL
    ``conv_id`` is a conversation of its own. Other columns are left out.

    A conversation of any length spreads over tasks: costs are first worked out
    per block of turns, joined up per conversation, and each block is then
    repaired from its own state and the costs behind it.
    """
    rows = number_rows(
        turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                     F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text")),
        [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")], "position")
    judged = _judge(rows).checkpoint()
    edits = _edits(judged)
    repaired = rows.select("position", "turn", "role", "text").join(judged.drop("code"), "position").join(edits, "position")
    own = F.filter("steps", lambda s: ~s.startswith("I"))[0]
    kept_cut_off = (F.col("fault") == "truncated") & (own != "D")
    return repaired.select(
        "conv_id", "position", "turn", "role", "text", "fault", "illegal",
        F.array_join(F.transform("steps", lambda s: s.substr(1, 1)), "").alias("edits"),
        (F.aggregate("steps", F.lit(0), lambda n, s: n + F.when(s == "D", DELETE).when(s == "K", 0).otherwise(CHANGE))
         + F.when(kept_cut_off, CUT_OFF).otherwise(0)).cast("bigint").alias("cost"),
        F.transform(F.filter("steps", lambda s: s != "D"), lambda s: F.struct(
            F.when(s == "K", F.col("role")).when(s.endswith("u"), "user").otherwise("assistant").alias("role"),
            F.when(s.startswith("I"), "").otherwise(F.col("text")).alias("text"))).alias("repaired"))


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_turns``: its faults, cost, edits and repaired text.

    ``gaps`` counts the turn numbers missing between the smallest and the largest.
    ``text`` has a line ``role:text`` for each turn left. The text of a whole
    conversation becomes one value here, so it has to fit into a row.
    """
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    in_order = F.array_sort(F.collect_list(F.struct("position", "edits", lines.alias("lines"))))

    def faults(name: str) -> F.Column:
        return F.count_if(F.col("fault") == name).alias(name)

    turns = repaired.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("bigint").alias("gaps"))
    found = repaired.groupBy("conv_id").agg(
        faults("blank"), faults("duplicate"), faults("truncated"), F.count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"), in_order.alias("all"))
    return found.join(turns, found["conv_id"].eqNullSafe(turns["conv_id"])).select(
        found["conv_id"], "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
        F.array_join("all.edits", "").alias("audit"), F.array_join(F.flatten("all.lines"), "\n").alias("text"))


def _judge(rows: DataFrame) -> DataFrame:
    """Fault of each turn, whether its role is out of place, and its code for the dynamic programme."""
    first = F.substring("role", 1, 1)
    light = rows.select(
        "conv_id", "position", first.alias("initial"), (~F.col("text").rlike(f"[^{SPACE}]")).alias("blank"),
        (~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")).alias("open"),
        F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)).alias("same"))
    # Positions are unique, so no join below meets a frequent key.
    new = light.groupBy("conv_id", "same").agg(F.min("position").alias("position")).select("position", F.lit(True).alias("new"))
    before = light.select((F.col("position") + 1).alias("position"), F.struct("conv_id", "initial").alias("before"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate").when(F.col("open"), "truncated"))
    pair = F.concat("before.initial", "initial")
    code = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    return light.join(new, "position", "left").join(before, "position", "left").select(
        "conv_id", "position", fault.alias("fault"),
        (F.col("before").isNotNull() & F.col("before.conv_id").eqNullSafe(F.col("conv_id"))
         & ~pair.isin("su", "ua", "au")).alias("illegal"),
        F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", F.upper(code)).otherwise(code).alias("code"))


def _edits(judged: DataFrame) -> DataFrame:
    """``position`` and ``steps``, the edits at each turn."""
    blocks = judged.groupBy("conv_id", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.min("position").alias("start"), F.array_sort(F.collect_list(F.struct("position", "code"))).alias("all")).select(
        "conv_id", "start", F.array_join("all.code", "").alias("codes"))
    crossing = arrow_function("array<bigint>", lambda: _each(crossing_costs))
    behind = arrow_function("array<array<bigint>>", lambda: _each(costs_behind))
    leaving = arrow_function("array<bigint>", lambda: _each(leaving_states))
    entering = arrow_function("array<bigint>", lambda: _each(entering_states))
    steps = arrow_function("array<string>", lambda: _each(cheapest_steps))

    def per_conversation(df: DataFrame, value: F.Column, function, name: str) -> DataFrame:
        """Give each block of a conversation its element of what ``function`` makes of all of them."""
        lists = df.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", value.alias("v")))).alias("all"))
        return df.join(lists.select(F.explode(F.arrays_zip(
            F.col("all.start").alias("start"), function("all.v").alias("v"))).alias("e")).select("e.start", F.col("e.v").alias(name)), "start")

    blocks = per_conversation(blocks, crossing("codes"), behind, "behind").checkpoint()
    blocks = per_conversation(blocks, leaving("codes", "behind"), entering, "state")
    return blocks.select("start", F.posexplode(steps("codes", "behind", "state"))).select(
        (F.col("start") + F.col("pos")).alias("position"), F.split("col", " ").alias("steps"))


def _each(function):
    """Apply a function of plain values to every row of Arrow batches; equal rows are worked out once."""
    remembered = lru_cache(1 << 14)(function)

    def plain(value):
        return tuple(plain(v) for v in value) if isinstance(value, list) else value

    def evaluate(batch: pa.Array | tuple[pa.Array, ...]) -> pa.Array:
        columns = batch if isinstance(batch, tuple) else (batch,)
        return pa.array([remembered(*map(plain, row)) for row in zip(*(c.to_pylist() for c in columns), strict=True)])

    return evaluate


def _keep(code: str, state: int) -> int | None:
    return KEPT.get(code.lower(), {}).get(state)


def _before(code: str, after: tuple) -> tuple:
    """Least cost from each state before a turn, given the costs after it."""
    extra = CUT_OFF if code.isupper() else 0
    costs = []
    for state in range(4):
        cost = DELETE + after[state]
        if code != "x":
            cost = min(cost, CHANGE + extra + after[SPEAKS_NEXT[state]])
            if (kept := _keep(code, state)) is not None:
                cost = min(cost, extra + after[kept])
        costs.append(cost)
    # Three insertions lead from any state through all that insertions can reach.
    for _ in range(3):
        costs = [min(c, CHANGE + costs[SPEAKS_NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


def crossing_costs(codes: str) -> list[int]:
    """Least cost of getting through a block from each state (rows) to each state (columns)."""
    ends = []
    for end in range(4):
        costs = tuple(0 if s == end else UNREACHABLE for s in range(4))
        for code in reversed(codes):
            costs = _before(code, costs)
        ends.append(costs)
    return [ends[end][state] for state in range(4) for end in range(4)]


def costs_behind(blocks: tuple) -> list[list[int]]:
    """Least cost behind each block of a conversation by state; the last block's has a fifth element."""
    behind = [[*AT_THE_END, 1]]
    for crossing in reversed(blocks[1:]):
        behind.append([min(crossing[4 * s + e] + behind[-1][e] for e in range(4)) for s in range(4)])
    return behind[::-1]


def entering_states(blocks: tuple) -> list[int]:
    """State in which each block of a conversation begins."""
    states = [START]
    for leaving in blocks[:-1]:
        states.append(leaving[states[-1]])
    return states


def leaving_states(codes: str, behind: tuple) -> list[int]:
    """State after the cheapest edits of a block, for each state before it."""
    return [_walk(codes, behind, state)[0] for state in range(4)]


def cheapest_steps(codes: str, behind: tuple, state: int) -> list[str]:
    """Edits at each turn, such as ``Iu K``: insert a user turn, then keep this one."""
    return _walk(codes, behind, state)[1]


def _walk(codes: str, behind: tuple, state: int) -> tuple[int, list[str]]:
    """Follow the cheapest edits forwards, the alphabetically first of equal ones.

    Costs are stored at every n-th turn only, n being the square root of the
    block's length, and worked out again for the n turns ahead.
    """
    n = isqrt(len(codes)) + 1
    stored, costs = {}, tuple(behind[:4])
    for i in range(len(codes) - 1, -1, -1):
        if (i + 1) % n == 0 or i == len(codes) - 1:
            stored[i // n] = costs
        costs = _before(codes[i], costs)
    steps = []
    for part in range(0, len(codes), n):
        ahead = [stored[part // n]]
        for code in reversed(codes[part:part + n]):
            ahead.append(_before(code, ahead[-1]))
        for code in codes[part:part + n]:
            before, after = ahead.pop(), ahead[-1]
            state, edits = _step(code, state, before, after)
            steps.append(edits)
    if len(behind) > 4:
        while state in (SYSTEM, USER):
            state = SPEAKS_NEXT[state]
            steps[-1] += " Iu" if state == USER else " Ia"
    return state, steps


def _step(code: str, state: int, before: tuple, after: tuple) -> tuple[int, str]:
    """State after a turn and the edits at it."""
    inserted = ""
    while before[state] != DELETE + after[state]:
        follows = SPEAKS_NEXT[state]
        role = "u" if follows == USER else "a"
        if before[state] == CHANGE + before[follows]:
            inserted += f"I{role} "
            state = follows
            continue
        kept = _keep(code, state)
        if kept is not None and before[state] == (CUT_OFF if code.isupper() else 0) + after[kept]:
            return kept, inserted + "K"
        return follows, f"{inserted}R{role}"
    return state, inserted + "D"
