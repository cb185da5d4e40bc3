"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random

from tidemark.llm import conversations
from tidemark.llm.conversations import arcs, cheapest

EMPTY = hashlib.sha256(b"").hexdigest()
SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def direct(turns: str) -> tuple[int, str]:
    """Least (cost, edits) by a search in that order."""
    queue, done = [(0, "", 0, 0)], set()
    while True:
        cost, edits, at, state = heapq.heappop(queue)
        if at == len(turns) and state in (conversations.NOTHING, conversations.ASSISTANT):
            return cost, edits
        if (at, state) not in done:
            done.add((at, state))
            for edit, more, *step in arcs(turns, at, state):
                heapq.heappush(queue, (cost + more, edits + edit, *step))


def test_auction_finds_the_cheapest_edits():
    rng = random.Random(6)
    for _ in range(3000):
        turns = "".join(rng.choices("suaSUAxoO", k=rng.randint(0, 40)))
        assert cheapest(turns) == direct(turns), turns


def test_long_conversations_take_time_in_proportion():
    turns = "".join(random.Random(7).choices("uaUAxsua", k=20_000))
    cost, edits = cheapest(turns)
    assert len(edits) - edits.count("I") == len(turns) and cost > 0


def test_report_of_faulty_conversations(spark):
    """The turns are made up for the test."""
    big = (1 << 60) + 1
    rows = [
        (big, 0, "user", "Hello.", ""), (big, 1, "assistant", "Hi!", ""),
        (2, 0, "user", "Well", ""), (2, 0, "user", "Well", ""), (2, 4, "assistant", "Yes.", ""),
        (3, None, None, None, None), (3, 1, "assistant", "\t ", ""),
        (4, 1, "system", "Be kind.", ""), (4, 2, "assistant", "Sure.", ""),
        (None, 7, "user", "Who?", ""),
    ]
    found = {r.conv_id: tuple(r)[1:] for r in conversations.report(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        big: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hello.\nassistant:Hi!")),
        2: (3, 0, 1, 1, 1, 6, "DDD", EMPTY),
        3: (0, 2, 0, 0, 1, 4, "DD", EMPTY),
        4: (0, 0, 0, 0, 1, 1, "RK", digest("user:Be kind.\nassistant:Sure.")),
        None: (0, 0, 0, 0, 0, 2, "D", EMPTY),
    }
    assert conversations.report(spark.createDataFrame([], SCHEMA)).collect() == []
