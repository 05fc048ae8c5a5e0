"""Repairs equal a search over all change sequences. All conversations are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import time

from rollstats.llm.conversation_repair import Costs, cheapest_repair, repair_report, repaired_turns, repairs, numbered_turns


def _by_all_changes(turns, costs=Costs(), most_inserted=2):
    """Every way to keep, delete or change each turn, with a few inserted turns anywhere."""
    found = []
    for changes in itertools.product("DKR", repeat=len(turns)):
        places = [p for k in range(most_inserted + 1) for p in itertools.combinations_with_replacement(range(len(turns) + 1), k)]
        for place in places:
            audit, options, cost = "", [""], costs.insert * len(place)
            for at in range(len(turns) + 1):
                for _ in range(place.count(at)):
                    audit, options = audit + "I", [o + r for o in options for r in "ua"]
                if at == len(turns):
                    break
                (role, fault), change = turns[at], changes[at]
                audit += change
                if change == "D":
                    cost += costs.delete
                    continue
                if fault in "BD":
                    options = []
                cost += costs.truncated * (fault == "T") + costs.rerole * (change == "R")
                options = [o + r for o in options for r in (role if change == "K" else "ua")]
            if any(re.fullmatch("(s?(ua)+)?", o) for o in options):
                found.append((cost, audit))
    return min(found)


def test_equal_to_all_changes():
    rng = random.Random(2)
    cases = [[rng.choice("suauaua-") + rng.choice("....TBD") for _ in range(rng.randint(0, 5))] for _ in range(120)]
    for turns in cases:
        assert cheapest_repair(turns) == _by_all_changes(turns), turns
    cheap_turns = Costs(rerole=4, delete=3, insert=1, truncated=1)
    for turns in [turns[:3] for turns in cases]:
        assert cheapest_repair(turns, cheap_turns) == _by_all_changes(turns, cheap_turns, most_inserted=4), turns


def test_time_grows_with_the_turns():
    rng = random.Random(3)
    turns = [rng.choice("suaua") + rng.choice("......TBD") for _ in range(20_000)]
    start = time.process_time()
    cost, audit = cheapest_repair(turns)
    assert len(audit) >= len(turns) and cost <= 2 * len(turns)
    assert time.process_time() - start < 20


ROWS = [
    (1, None, "system", "Be kind.", 0), (1, 1, "user", "Hello?", 0), (1, 4, "assistant", "Hi!", 0), (1, 4, "assistant", "Hi!", 0),
    (2, 0, "assistant", "cut of", 0), (2, 1, "user", " \t", 0), (2, 2, None, None, 0),
    (None, 0, "assistant", "So?", 0), (None, 1, "assistant", "Yes.", 0),
]
SCHEMA = "conv_id long, turn long, role string, text string, at int"


def test_report(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    ids = spark.createDataFrame([(1,), (3,)], "conv_id long")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {tuple(r) for r in repair_report(rows, ids).collect()} == {
        (1, 2, 0, 1, 0, 1, 2, "KKKD", sha("system:Be kind.\nuser:Hello?\nassistant:Hi!")),
        (2, 0, 2, 0, 1, 1, 6, "DDD", sha("")),
        (3, 0, 0, 0, 0, 0, 0, "", sha("")),
        (None, 0, 0, 0, 0, 1, 1, "RK", sha("user:So?\nassistant:Yes.")),
    }
    assert repair_report(rows.limit(0)).count() == 0


def test_inserted_turns(spark):
    turns = numbered_turns(spark.createDataFrame([(1, 0, "user", "Well?", 0)], SCHEMA))
    found = repairs(turns, Costs(insert=1))
    assert sorted(map(tuple, repaired_turns(turns, found).collect())) == [(1, 1, "user", "Well?"), (1, 2, "assistant", "")]
