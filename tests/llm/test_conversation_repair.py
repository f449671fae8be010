"""Conversation repair against all edit lists, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from ridelake.llm import conversation_repair as R

SCHEMA = "conv_id long, turn long, role string, text string"


def least_by_trying(turns):
    """The least cost and first edits among all lists with up to ``len(turns) + 2`` insertions."""
    best = None
    for size in range(len(turns), 2 * len(turns) + 3):
        for edits in itertools.product("DIKR", repeat=size):
            if sum(e != "I" for e in edits) != len(turns):
                continue
            cost, written, rest = 0, "", iter(turns)
            for edit in edits:
                initial, fault = (None, "") if edit == "I" else next(rest)
                due = "a" if written.endswith("u") else "u"
                cost += {"K": 0, "R": 3, "D": 4, "I": 3}[edit]
                if edit == "D":
                    continue
                if fault in ("blank", "duplicate"):
                    break
                cost += 3 * (fault == "truncated")
                written += initial if edit == "K" else due
            else:
                if re.fullmatch("(s?(ua)+)?", written):
                    best = min(best or (cost, "".join(edits)), (cost, "".join(edits)))
    return best


def test_edits_are_the_cheapest_and_first():
    pick = random.Random(3)
    for _ in range(60):
        turns = tuple((pick.choice("uuaasx"), pick.choice(["", "", "", "truncated", "blank"])) for _ in range(pick.randint(1, 3)))
        assert R.cheapest_repair(turns) == least_by_trying(turns), turns


def test_long_conversations_cost_the_same_in_blocks(monkeypatch):
    pick = random.Random(5)
    for _ in range(80):
        turns = [(pick.choice("uuaasx"), pick.choice(["", "", "truncated", "duplicate"])) for _ in range(pick.randint(5, 24))]
        whole = R.cheapest_edits(tuple(turns), "", R.ENDS)
        with monkeypatch.context() as patch:
            patch.setattr(R, "BLOCK_TURNS", 3)
            assert R.cheapest_repair(turns) == whole


def repaired(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = R.plan_repairs(turns)
    fixed = R.apply_repairs(turns, plans)
    lines = {}
    for row in fixed.collect():
        lines.setdefault(row.conv_id, {})[row.place] = f"{row.role}:{row.text}"
    lines = {key: "\n".join(text for _, text in sorted(found.items())) for key, found in lines.items()}
    digests = {row.conv_id: row.repaired_sha256 for row in R.conversation_digests(fixed).collect()}
    assert digests == {key: hashlib.sha256(text.encode()).hexdigest() for key, text in lines.items()}
    return {row.conv_id: row for row in plans.collect()}, lines


def test_faults_are_counted_and_mended(spark):
    plans, lines = repaired(spark, [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 4, "assistant", "Cut off"), (2, 5, "user", " \t"),
        (3, None, None, None), (3, None, "user", "Yes?"),
        (4, 7, "user", "Anyone there?"),
    ])
    assert tuple(plans[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK")
    assert tuple(plans[2])[1:] == (2, 1, 1, 1, 1, 11, "KDKD")
    assert tuple(plans[3])[1:] == (0, 1, 0, 0, 1, 7, "DKI")
    assert lines[2] == "user:One.\nassistant:Cut off" and lines[4] == "user:Anyone there?\nassistant:"


def test_empty_tables_and_conversations_without_turns_left(spark):
    assert repaired(spark, []) == ({}, {})
    plans, lines = repaired(spark, [(5, 0, "user", ""), (5, 1, "user", "\n")])
    assert (plans[5].cost, plans[5].audit, lines) == (8, "DD", {})


def test_a_long_conversation_with_one_missing_answer(spark):
    rows = [(9, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(900) if i != 501]
    plans, lines = repaired(spark, rows)
    assert (plans[9].gaps, plans[9].cost, plans[9].audit.count("I") + plans[9].audit.count("D")) == (1, 3, 1)
    assert lines[9].count("\n") == 899
