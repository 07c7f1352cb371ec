"""Conversation repair against a search of all repairs and a plain reading of the faults, on turns made up for the test."""

import itertools
import random
import re

import pytest

from switchboard.llm.turn_repair import STRETCH, cheapest_repair, repair_conversations, repaired_roles

ORDER = {"": "us", "s": "u", "u": "a", "a": "u"}


def by_search(rows):
    """Least (cost, letters) over all repairs, from the last row to the first, for every role before a row."""
    best = {"": (0, ""), "a": (0, "")}
    best |= {"u": (2, "I"), "s": (4, "II")}
    for row in reversed(rows):
        role, late, best_here = row.lower(), row.isupper(), {}
        for before in ORDER:
            ways = [(3 + best[before][0], "D" + best[before][1])]
            if row != "x":
                for to in ORDER[before]:
                    if role == to:
                        ways.append((late + best[to][0], "K" + best[to][1]))
                    if to != "s":
                        ways.append((2 + late + best[to][0], "R" + best[to][1]))
            best_here[before] = min(ways)
        for _ in range(3):
            for before in ORDER:
                to = ORDER[before][0]
                best_here[before] = min(best_here[before], (2 + best_here[to][0], "I" + best_here[to][1]))
        best = best_here
    return best[""]


def test_cheapest_repair_matches_a_search_of_all_short_patterns():
    for length in range(4):
        for rows in itertools.product("suaoSUAOx", repeat=length):
            assert cheapest_repair("".join(rows)) == by_search(rows), rows


def test_cheapest_repair_of_long_patterns():
    draw = random.Random(3)
    for length in (STRETCH - 1, STRETCH, 100, 3000):
        rows = "".join(draw.choice("suauauauaUAox") for _ in range(length))
        cost, letters = cheapest_repair(rows)
        assert (cost, letters) == by_search(rows)
        roles = "".join((role or rows[row].lower())[0] for row, role in repaired_roles(rows, letters))
        assert re.fullmatch("(s?(ua)+)?", roles)


TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "Two"), (2, 4, "assistant", " \n"),
    (3, None, "user", None), (3, None, None, "Who?"), (3, 5, "tool", "Done! \t"),
    (None, 1, "assistant", "Alone."),
]


def test_faults_and_repaired_turns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    turns = turns.selectExpr("*", "1 AS cost", "2 AS rows", "'x' AS audit").repartition(3)
    found = {row.conv_id: row for row in repair_conversations(turns).collect()}
    counts = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()}
    assert counts == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 2, 7, "KDKD"),
        3: (0, 1, 0, 0, 2, 7, "RDR"),
        None: (0, 0, 0, 0, 0, 2, "IK"),
    }
    assert [tuple(turn) for turn in found[2].repaired] == [("user", "One."), ("assistant", "Two")]
    assert [tuple(turn) for turn in found[3].repaired] == [("user", "Who?"), ("assistant", "Done! \t")]
    assert [tuple(turn) for turn in found[None].repaired] == [("user", ""), ("assistant", "Alone.")]


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


@pytest.mark.parametrize("rows", ["", "x" * 60, "s"])
def test_nothing_left_to_keep(rows):
    assert cheapest_repair(rows) == (3 * len(rows), "D" * len(rows))
