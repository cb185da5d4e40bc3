"""Repair the structure of chat conversations at the lowest cost.

A repaired conversation is empty or holds an optional system turn and then
turns of user and assistant by turns, ending with the assistant.  The edits of
one conversation form a lattice: one node per place between turns and per role
that came last, one arc per edit with a whole-number cost.  An auction finds
the shortest path: a path grows from its origin along arcs that its nodes'
prices allow, and where none does, the last node's price rises and the path
draws back.  The final prices show which arcs lie on shortest paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import settled, whole_groups

# The role that came last: none yet, system, user, assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The role that an assistant or user turn takes after each of them.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# Turns whose prices one auction settles; a long conversation is taken from its end, piece by piece.
PIECE = 16
REMEMBERED = 64  # turns of a conversation whose repair is kept for others of the same shape
LEGAL = {"su", "ua", "au"}

EDITS = (
    "conv string, place long, edit string, role string, text_id string, turn string, fault string, cost long, "
    "illegal boolean, new_turn boolean"
)


def arcs(turns: str, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """(edit, cost, next place, next state) from a node, by the edit's initial.

    A turn's sign is the initial of its role, in upper case if it is cut off;
    ``x`` is a turn that must go.
    """
    if at < len(turns):
        yield "D", DELETE, at + 1, state
    yield "I", INSERT, at, NEXT[state]
    if at < len(turns) and turns[at] != "x":
        extra = CUT_OFF if turns[at].isupper() else 0
        role = INITIALS.get(turns[at].lower())
        if role == NEXT[state] or role == SYSTEM and state == NOTHING:
            yield "K", extra, at + 1, role
        yield "R", REROLE + extra, at + 1, NEXT[state]


def settle(turns: str, first: int, last: int, prices: list[list[int]]) -> None:
    """Set the price of every node at place ``first`` to its distance from the goal.

    Prices at place ``last`` are exact already.  In between they start at the
    least of those, which no distance falls below, and only rise.
    """
    floor = min(prices[last])
    for at in range(first, last):
        prices[at] = [floor] * 4
    for origin in range(4):
        path = [(first, origin)]
        while path[-1][0] < last:
            at, state = path[-1]
            best, *step = min((cost + prices[a][s], a, s) for _, cost, a, s in arcs(turns, at, state))
            if best > prices[at][state]:
                prices[at][state] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(tuple(step))


def cheapest(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; of equally cheap ones the first in ASCII order."""
    n = len(turns)
    prices = [[0] * 4 for _ in range(n + 1)]
    prices[n] = [0, 2 * INSERT, INSERT, 0]
    for last in range(n, 0, -PIECE):
        settle(turns, max(0, last - PIECE), last, prices)
    # Only arcs without slack lie on shortest paths.  Some lead to nodes whose price is still too low: dead ends.
    path, labels, dead = [(0, NOTHING)], [], set()
    while path[-1][0] < n or path[-1][1] not in (NOTHING, ASSISTANT):
        at, state = path[-1]
        for edit, cost, *step in arcs(turns, at, state):
            step = tuple(step)
            if step not in dead and prices[at][state] == cost + prices[step[0]][step[1]]:
                path.append(step)
                labels.append(edit)
                break
        else:
            dead.add(path.pop())
            labels.pop()
    return prices[0][NOTHING], "".join(labels)


_remembered = lru_cache(maxsize=1 << 16)(cheapest)


def repair(roles: list[str], faults: list[str]) -> Iterator[tuple[str, str, int, int | None]]:
    """(edit, role, cost, index of the turn or None if inserted) of each edit of one conversation."""
    signs = []
    for role, fault in zip(roles, faults):
        sign = role[:1] if role[:1] in INITIALS else "o"
        signs.append("x" if fault in ("blank", "duplicate") else sign.upper() if fault == "truncated" else sign)
    _, audit = (_remembered if len(signs) <= REMEMBERED else cheapest)("".join(signs))
    at, state = 0, NOTHING
    for edit in audit:
        if edit == "I":
            state = NEXT[state]
            yield edit, ROLES[state], INSERT, None
            continue
        role, extra = roles[at], CUT_OFF if faults[at] == "truncated" else 0
        if edit == "D":
            yield edit, role, DELETE, at
        elif edit == "K":
            state = INITIALS[role[0]]
            yield edit, role, extra, at
        else:
            state = NEXT[state]
            yield edit, ROLES[state], REROLE + extra, at
        at += 1


def _repairs(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [f.split()[0] for f in EDITS.split(", ")]
    for rows, starts in whole_groups(frames, ["conv"]):
        out = []
        convs, turns, roles, texts, faults = (rows[c].tolist() for c in ("conv", "turn", "role", "text_id", "fault"))
        for a, b in zip(starts, [*starts[1:], len(rows)]):
            for place, (edit, role, cost, at) in enumerate(repair(roles[a:b], faults[a:b])):
                if at is None:
                    out.append((convs[a], place, edit, role, None, None, None, cost, False, False))
                    continue
                i = a + at
                illegal = at > 0 and roles[i - 1][:1] + roles[i][:1] not in LEGAL
                new_turn = turns[i] is not None and (at == 0 or turns[i] != turns[i - 1])
                out.append((convs[a], place, edit, role, texts[i], turns[i], faults[i] or None, cost, illegal, new_turn))
        for at in range(0, len(out), 1 << 15):
            yield pd.DataFrame(out[at : at + (1 << 15)], columns=names)


def _with_ids(turns: DataFrame) -> DataFrame:
    """Turns as texts: conversation, role and text without nulls, and a digest that names role and text together."""
    known = turns.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"), "turn",
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")),
    )
    return known.withColumn("text_id", F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")))


def edits(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, one row per edit.

    Input columns: conv_id, turn, role, text; others are ignored.  Turns stand
    in order of ``turn`` (null first), then role and text.  A turn that is blank
    or repeats an earlier role and text must go; one whose last sign isn't
    ``.``, ``!`` or ``?`` is cut off and costs more to keep.  Returns conv (the
    id as text), place, edit (Keep, Rerole, Delete or Insert by its initial),
    role (after the edit), text_id, turn, fault, cost, illegal (the turn's role
    may not follow the one before) and new_turn.  A null role or text is empty;
    rows without conv_id are one conversation.
    """
    within = Window.partitionBy("conv", "turn").orderBy("role", "text")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    placed = _with_ids(turns).withColumns({"tie": F.row_number().over(within), "last": last}).drop("text")
    again = F.row_number().over(Window.partitionBy("conv", "text_id").orderBy(F.col("turn").asc_nulls_first(), "tie")) > 1
    fault = F.when(F.col("last") == "", "blank").when(again, "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    # From here on a turn is a few dozen bytes, so a task holds the longest conversation as easily as its list of edits.
    order = ["conv", F.col("turn").asc_nulls_first(), "tie"]
    ready = placed.withColumn("fault", F.coalesce(fault, F.lit(""))).repartition("conv").sortWithinPartitions(*order)
    return ready.select("conv", F.col("turn").cast("string").alias("turn"), "role", "text_id", "fault").mapInPandas(_repairs, EDITS)


def repaired(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns left after the edits ``plan``: conv, place, role, text; inserted ones have an empty text."""
    texts = _with_ids(turns).select("conv", "text_id", "text").dropDuplicates(["conv", "text_id"])
    left = plan.where("edit <> 'D'").select("conv", "place", "role", "text_id")
    return left.join(texts, ["conv", "text_id"], "left").select("conv", "place", "role", F.coalesce("text", F.lit("")).alias("text"))


def _digests(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conv, digest = None, None
    for frame in frames:
        done = []
        for name, role, text in zip(frame["conv"], frame["role"], frame["text"]):
            if digest is None or name != conv:
                if digest is not None:
                    done.append((conv, digest.hexdigest()))
                conv, digest = name, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pd.DataFrame(done, columns=["conv", "repaired_sha256"])
    if digest is not None:
        yield pd.DataFrame([(conv, digest.hexdigest())], columns=["conv", "repaired_sha256"])


def report(turns: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired turns for every conversation of ``turns``.

    Returns conv_id, gaps (turn numbers missing between the first and the last),
    blank, duplicate, truncated and illegal turns, cost, audit (the edits'
    initials in order) and repaired_sha256 (of ``role:text`` lines).  An empty
    table gives no rows.
    """
    plan = settled(edits(turns))
    turn = F.col("turn").cast("long")
    found = plan.groupBy("conv").agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_sort(F.collect_list(F.struct("place", "edit"))).alias("edits"),
    )
    # A digest reads its conversation's text in order, a batch at a time.
    ordered = repaired(turns, plan).repartition("conv").sortWithinPartitions("conv", "place")
    digests = ordered.select("conv", "role", "text").mapInPandas(_digests, "conv string, repaired_sha256 string")
    kind = turns.schema["conv_id"].dataType
    return found.join(digests, "conv", "left").select(
        F.when(F.col("conv") != "", F.col("conv")).cast(kind).alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
        F.array_join("edits.edit", "").alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
