"""Conversations are made up for the tests."""

import random
import re
from functools import lru_cache

import pytest

from voltline.llm.conversations import cheapest_edits, digests, find_edits, repair

PATTERN = re.compile("(s?(ua)+)?")
INITIALS = "suax"


def by_hand(codes):
    """Cheapest edits by trying all edits of all turns, two inserts in a row at most."""
    @lru_cache(maxsize=None)
    def rest(at, built):
        """(cost, audit) of the best completion; ``built`` holds the roles so far."""
        found = []
        if at == len(codes) and PATTERN.fullmatch(built):
            found.append((0, ""))
        if not re.fullmatch("(s?(ua)*u?)?", built):
            return None
        steps = []
        if len(built) < 2 * len(codes) + 3 and built[-6:].count("+") < 3:
            steps += [(3, "I", at, built + r) for r in "ua"]
        if at < len(codes):
            initial, fault = INITIALS[codes[at] // 4], codes[at] % 4
            steps.append((4, "D", at + 1, built))
            if fault < 2:
                steps += [(3 * fault, "K", at + 1, built + initial)]
                steps += [(3 + 3 * fault, "R", at + 1, built + r) for r in "ua"]
        for cost, letter, i, new in steps:
            if (later := rest(i, new)) is not None:
                found.append((cost + later[0], letter + later[1]))
        return min(found, default=None)
    return rest(0, "")


@pytest.mark.parametrize("seed", range(5))
def test_edits_are_the_cheapest_and_first_in_order(seed):
    rng = random.Random(seed)
    for size in (0, 1, 2, 3, 4, 5):
        for _ in range(25):
            codes = bytes(rng.choice([0, 4, 8, 4, 8, rng.randrange(16)]) for _ in range(size))
            assert cheapest_edits(codes) == by_hand(codes), list(codes)


def test_long_conversations_take_time_in_proportion():
    rng = random.Random(1)
    codes = bytes(rng.randrange(16) for _ in range(50_000))
    cost, audit = cheapest_edits(codes)
    assert len(audit.replace("I", "")) == len(codes) and cost <= 4 * len(codes)


SCHEMA = "conv_id long, turn long, role string, text string, id string, audit int"


def test_repaired_turns_and_faults(spark):
    rows = [
        (1, 0, "system", "Be brief.", "clash", 1), (1, 1, "user", "Hi!", "", 1),
        (1, 3, "user", "Hi!", "", 1), (1, 4, "assistant", "Hello", "", 1),
        (2, 5, "assistant", "Only me.", "", 1),
        (3, None, None, None, "", 1), (3, 2, "user", " \n", "", 1),
        (4, 0, "", "Whose?", "", 1), (4, 1, "assistant", "Mine.", "", 1),
        (None, 0, "user", "No id.", "", 1)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    edits = find_edits(df)
    got = {r.id: tuple(r)[1:] for r in edits.collect()}
    assert got == {1: (1, 0, 1, 1, 1, 7, "KKDK"), 2: (0, 0, 0, 0, 0, 3, "IK"),
                   3: (0, 2, 0, 0, 1, 8, "DD"), 4: (0, 0, 0, 0, 1, 3, "RK")}
    fixed = {}
    for r in sorted(repair(df, edits).collect(), key=lambda r: (r.id, r.place)):
        fixed.setdefault(r.id, []).append((r.role, r.text))
    assert fixed == {1: [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello")],
                     2: [("user", ""), ("assistant", "Only me.")],
                     4: [("user", "Whose?"), ("assistant", "Mine.")]}
    assert {r.id for r in digests(repair(df, edits)).collect()} == fixed.keys()


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert find_edits(empty).count() == repair(empty, find_edits(empty)).count() == 0
    twice = spark.createDataFrame([(7, 0, "user", "Yes?", "", 0)] * 3 + [(7, 1, "assistant", "No.", "", 0)],
                                  SCHEMA)
    assert find_edits(twice).first().audit == "KDDK"
