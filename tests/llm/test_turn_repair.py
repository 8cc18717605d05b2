"""Repairs of conversations against all possible edits.  All conversations here are made up."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from wattline.llm import turn_repair as T

SOUND = re.compile(r"(s?(ua)+)?")


def tried(codes: str) -> tuple[int, str, str]:
    """The least (cost, audit) of all edits, and the roles it gives."""
    gaps = [(5 * len(x), "I" * len(x), x) for x in ("", "u", "a", "ua", "au")]
    steps = [gaps]
    for code in codes:
        turn = [(2, "D", "")]
        if code != "x":
            extra = 5 * code.isupper()
            turn += [(extra, "K", code.lower()), (1 + extra, "R", "u"), (1 + extra, "R", "a")]
        steps += [turn, gaps]
    found = []
    for way in itertools.product(*steps):
        roles = "".join(x[2] for x in way)
        if SOUND.fullmatch(roles):
            found.append((sum(x[0] for x in way), "".join(x[1] for x in way), roles))
    return min(found)


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_repairs_are_the_cheapest_of_all(length):
    words = ["".join(x) for x in itertools.product("suaoSUAx", repeat=length)]
    for codes in random.Random(3).sample(words, min(len(words), 40)):
        cost, audit, roles = tried(codes)
        assert T.cheapest_repair(codes) == (cost, audit, roles.startswith("s")), codes


def plain_repair(codes: str) -> tuple[int, str]:
    """One pass from left to right over the four states."""
    best = {0: (0, "")}

    def insert():
        for _ in range(3):
            for (p, role), q in T.ORDER.items():
                if role != "s" and p in best:
                    best[q] = min(best.get(q, (1 << 60, "")), (best[p][0] + 5, best[p][1] + "I"))

    insert()
    for code in codes:
        new = {p: (cost + 2, audit + "D") for p, (cost, audit) in best.items()}
        for (p, role), q in T.ORDER.items():
            if code != "x" and p in best and (role == code.lower() or role != "s"):
                keeps = role == code.lower()
                step = (best[p][0] + (not keeps) + 5 * code.isupper(), best[p][1] + ("K" if keeps else "R"))
                new[q] = min(new.get(q, (1 << 60, "")), step)
        best = new
        insert()
    return min(best[q] for q in T.FINAL if q in best)


def test_long_conversations_equal_one_pass():
    rng = random.Random(8)
    for length in (5, 17, 40, 333, 5000):
        codes = "".join(rng.choices("suaoSUAx", [1, 9, 9, 1, 1, 1, 1, 2], k=length))
        assert T.cheapest_repair(codes)[:2] == plain_repair(codes)


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 2, "user", "Hello!"), (1, 2, "user", "Hello!"), (1, 3, "user", "So?"), (1, 5, "assistant", "Well.  \n"),
            (2, None, None, None), (2, 1, "user", "And"), (3, 7, "assistant", "Fine."), (None, 1, "user", "Who?"), (None, 2, "assistant", "I.")]
    turns = T.marked_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    counts = {r[0]: tuple(r)[1:] for r in T.fault_counts(turns).collect()}
    assert counts == {1: (2, 0, 1, 0, 2), 2: (0, 1, 0, 1, 1), 3: (0, 0, 0, 0, 0), None: (0, 0, 0, 0, 0)}
    found = T.repairs(turns)
    assert {r.conv_id: (r.cost, r.audit) for r in found.collect()} == {
        1: (4, "KDDKK"), 2: (4, "DD"), 3: (2, "D"), None: (0, "KK")}
    read = {}
    for r in sorted(T.repaired_turns(turns, found).collect(), key=lambda r: r.place):
        read.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    assert read[None] == [("K", "user", "Who?"), ("K", "assistant", "I.")] and 2 not in read
    assert [x[1] for x in read[1]] == ["system", "user", "assistant"] and read[1][0][2] == "Be kind."
    assert T.repairs(turns.limit(0)).count() == 0
