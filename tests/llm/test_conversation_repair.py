"""Conversation repair against trying out all edits. All chat turns are made up for the test."""

import hashlib
import random
import re

import pytest

from codeloom.llm.conversation_repair import cheapest_edits, repair_conversations, repair_report

COLUMNS = "conv_id bigint, turn bigint, role string, text string, edit string"


def brute_force(turns, most_inserted=3):
    """The cheapest edits by trying all with up to so many insertions."""
    found = []

    def go(k, roles, cost, audit, inserted):
        if not re.fullmatch("s?(ua)*u?", roles):
            return
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        if inserted < most_inserted:
            for role in "ua":
                go(k, roles + role, cost + 2, audit + "I", inserted + 1)
        if k < len(turns):
            initial, fault = turns[k]
            go(k + 1, roles, cost + 3, audit + "D", inserted)
            if fault not in ("blank", "duplicate"):
                stays = fault == "truncated"
                go(k + 1, roles + (initial or "?"), cost + stays, audit + "K", inserted)
                for role in "ua":
                    go(k + 1, roles + role, cost + stays + 2, audit + "R", inserted)

    go(0, "", 0, "", 0)
    return min(found)


def test_edits_equal_brute_force():
    rng = random.Random(4)
    for _ in range(400):
        turns = [(rng.choice("uuaasx") if rng.random() < 0.95 else "", rng.choice([None] * 4 + ["blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 6))]
        assert cheapest_edits(turns) == brute_force(turns), turns


def test_long_conversations_take_time_in_proportion():
    cost, audit = cheapest_edits([("u", None), ("u", None), ("a", "truncated")] * 30_000)
    assert len(audit) >= 90_000 and cost == 30_000 * 3


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello! "), (1, 4, "user", "Hi."), (1, 5, "user", " \n"), (1, 6, "user", "So"),
        (2, None, None, None), (2, 3, "system", "Be kind."), (3, 1, "user", "x" * 40_000 + "."), (3, 1, "user", "x" * 40_000 + "."),
    ]
    turns = spark.createDataFrame([(*row, "Q") for row in rows], COLUMNS).repartition(4)
    edits = repair_conversations(turns, spark.createDataFrame([(1,), (2,), (3,), (9,), (9,)], "conv_id bigint"))
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(edits).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (2, 1, 1, 1, 2, 9, "KKDDD", sha("user:Hi.", "assistant:Hello! ")),
        2: (0, 1, 0, 0, 1, 6, "DD", sha()),
        3: (0, 0, 1, 0, 1, 5, "KDI", sha(f"user:{'x' * 40_000}.", "assistant:")),
        9: (0, 0, 0, 0, 0, 0, "", sha()),
    }
    assert edits.filter("conv_id = 3 AND edit = 'I'").collect()[0].role == "assistant"


def test_no_conversations(spark):
    assert repair_report(repair_conversations(spark.createDataFrame([], COLUMNS))).count() == 0
