"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

import itertools
import re
from functools import cache

from tidelake.llm.turn_repair import INITIALS, cheapest_edits, repair, repaired

FAULTS = {"ok": 0, "blank": 1, "duplicate": 2, "cut": 3}


def coded(initial, fault):
    return chr(65 + 4 * INITIALS.index(initial) + FAULTS[fault])


def best_edits(turns):
    """Lowest cost and least audit, by trying every edit; at most two inserts stand together."""
    @cache
    def rest(i, roles, inserted):
        found = [(0, "")] if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles) else []

        def edit(letter, cost, role, i, inserted=0):
            grown = (roles + role)
            if role and not re.fullmatch("s?(ua)*u?", grown):
                return
            # Only the last role and whether there was one matter for what may follow.
            grown = grown if len(grown) < 4 else grown[-2:] if grown[-1] == "a" else "ua" + grown[-1:]
            tail = rest(i, grown, inserted)
            if tail:
                found.append((cost + tail[0], letter + tail[1]))

        if inserted < 2:
            for role in "ua":
                edit("I", 3, role, i, inserted + 1)
        if i < len(turns):
            initial, fault = turns[i]
            edit("D", 4, "", i + 1)
            if fault not in ("blank", "duplicate"):
                late = 3 if fault == "cut" else 0
                edit("K", late, initial, i + 1)
                for role in "ua":
                    edit("R", 3 + late, role, i + 1)
        return min(found, default=None)

    return rest(0, "", 0)


def test_cheapest_edits_equal_an_exhaustive_search():
    kinds = [("s", "ok"), ("u", "ok"), ("a", "ok"), ("-", "ok"), ("u", "blank"), ("a", "cut"), ("u", "cut")]
    for n in range(5):
        for turns in itertools.product(kinds, repeat=n):
            codes = "".join(itertools.starmap(coded, turns))
            got = repaired(1, [{"start": 0, "codes": codes}])
            assert (got["cost"], got["audit"]) == best_edits(turns), turns


def test_long_conversations_are_repaired_block_by_block():
    sound = coded("u", "ok") + coded("a", "ok")
    edits = [letter for letter, *_ in cheapest_edits(sound * 20_000 + coded("u", "cut"))]
    assert edits == ["K"] * 40_000 + ["D"]


ROWS = [
    (1, 1, "user", "What is Spark?"), (1, 2, "assistant", "An engine."), (1, 2, "assistant", "An engine."), (1, 5, "user", "Tha"),
    (2, None, None, None), (2, 1, "user", " \n"), (3, 1, "system", "Be kind."), (3, 2, "assistant", "Hello!\n"),
    (4, 3, "user", "Hi."), (4, 4, "Assistant", "Long. " * 50_000),
]


def test_faults_and_repaired_turns(spark):
    turns = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string")
    turns = turns.selectExpr("*", "'x' AS position", "'x' AS content", "'x' AS place")
    audits, kept = repair(turns)
    found = {r["conv_id"]: r for r in audits.collect()}
    facts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert {c: tuple(r[f] for f in facts) for c, r in found.items()} == {
        1: (2, 0, 1, 1, 1, 8, "KKDD"), 2: (0, 2, 0, 0, 1, 8, "DD"), 3: (0, 0, 0, 0, 1, 3, "KIK"), 4: (0, 0, 0, 0, 1, 3, "KR"),
    }
    assert sorted((r["conv_id"], r["place"], r["role"], r["text"][:12]) for r in kept.collect()) == [
        (1, 0, "user", "What is Spar"), (1, 1, "assistant", "An engine."),
        (3, 0, "system", "Be kind."), (3, 1, "user", ""), (3, 2, "assistant", "Hello!\n"),
        (4, 0, "user", "Hi."), (4, 1, "assistant", "Long. Long. "),
    ]
    assert all(part.isEmpty() for part in repair(turns.limit(0)))


def test_one_conversation_over_several_tasks(spark):
    """A conversation far larger than the others, whose every second answer repeats the first."""
    turns = spark.range(20_000).selectExpr(
        "1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
        "if(id % 4 = 3, 'As I said.', concat('Number ', id, '.')) AS text")
    audits, kept = repair(turns.repartition(8))
    audit = audits.first()
    assert (audit["gaps"], audit["duplicate"], audit["cost"]) == (0, 4999, 4999 * 7)
    assert kept.where("edit <> 'I'").count() == 15_001 and kept.count() == audit["audit"].count("K") + audit["audit"].count("I")
