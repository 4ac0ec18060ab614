"""Conversation repair against an exhaustive search. All turns are made up and damaged on purpose."""

from __future__ import annotations

import hashlib
import itertools
import re

import pytest
from pyspark.sql import functions as F

from kinoscope.llm import chat_repair
from kinoscope.llm.chat_repair import SOUND_ENDS, START, cheapest_edits

SOUND = re.compile(r"(s?(ua)+)?")


def exhaustive(turns: str) -> tuple[int, str]:
    """The cheapest edits among all that cost no more than deleting every turn."""
    best = (3 * len(turns) // 2, "D" * (len(turns) // 2))
    stack = [(0, "", turns, "")]
    while stack:
        cost, edits, rest, roles = stack.pop()
        if cost > best[0]:
            continue
        if not rest and SOUND.fullmatch(roles):
            best = min(best, (cost, edits))
        stack += [(cost + 2, edits + "I", rest, roles + r) for r in "ua"]
        if rest:
            role, fault, rest = rest[0], rest[1], rest[2:]
            stack.append((cost + 3, edits + "D", rest, roles))
            if fault not in "bd":
                more = fault == "t"
                stack += [(cost + 2 + more, edits + "R", rest, roles + r) for r in "ua"]
                stack.append((cost + more, edits + "K", rest, roles + role))
    return best


def test_edits_equal_an_exhaustive_search():
    kinds = ["s ", "u ", "ut", "a ", "ad", "x "]
    for size in range(4):
        for turns in map("".join, itertools.product(kinds, repeat=size)):
            assert cheapest_edits(turns, START, SOUND_ENDS)[:2] == exhaustive(turns), turns


def report(spark, rows: list) -> dict:
    chats = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    chats = chats.select("*", *[F.lit(1).alias(c) for c in ("block", "order", "marks", "state", "edits", "read")])
    return {r["conv_id"]: tuple(r)[1:] for r in chat_repair.reported(chats, chats).collect()}


def digest(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_small_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 5, "user", "Hi."), (2, 9, "user", "Hi."), (2, None, "system", "Be brief."),
        (3, 0, "assistant", " \t"), (4, 0, None, None), (5, 2, "user", "cut o"), (5, 3, "assistant", "Yes."),
        (None, 0, "user", "Hi."),
    ]
    got = report(spark, rows)
    assert got[1] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.", "assistant:Hello!"))
    assert got[2] == (3, 0, 1, 0, 1, 5, "KKDI", digest("system:Be brief.", "user:Hi.", "assistant:"))
    assert got[3] == (0, 1, 0, 0, 0, 3, "D", digest()) and got[4] == (0, 1, 0, 0, 0, 3, "D", digest())
    assert got[5] == (0, 0, 0, 1, 0, 1, "KK", digest("user:cut o", "assistant:Yes."))
    assert set(got) == {1, 2, 3, 4, 5}


@pytest.mark.parametrize("size", [2, 5])
def test_a_long_conversation_is_the_same_in_blocks(spark, monkeypatch, size):
    texts = ["Fine.", "cut", "", "Yes!", "Go on?", "So."]
    rows = [(c, n, ["user", "assistant", "system"][(n * n + c) % 3 if n % 4 == 0 else n % 2], f"{texts[(n * 7 + c) % 6]}{'' if n % 5 else n}")
            for c in range(6) for n in range(25)]
    whole = report(spark, rows)
    monkeypatch.setattr(chat_repair, "BLOCK_TURNS", size)
    assert report(spark, rows) == whole


def test_lost_conversations_and_empty_tables(spark):
    chats = spark.createDataFrame([(1, 0, "user", "Hi."), (2, 0, "user", "Hi.")], "conv_id int, turn int, role string, text string")
    got = {r["conv_id"]: tuple(r)[1:] for r in chat_repair.reported(chats.where("conv_id = 1"), chats).collect()}
    assert got[2] == (0, 0, 0, 0, 0, 0, "", digest()) and got[1][5:7] == (2, "KI")
    assert chat_repair.reported(chats.limit(0), chats.limit(0)).isEmpty()
