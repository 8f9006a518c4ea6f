"""The conversations here are made up for the tests."""

import hashlib
import random

from quarry.llm import conversations


def brute_repair(codes):
    """Least (cost, letters) over all edits, by growing complete repairs from the last turn to the first."""
    never = (10**9, "")
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    rest = {said: (0, "") if said in ("", "a") else never for said in follows}
    for code in [*reversed(codes), None]:
        for _ in range(3):  # inserted turns
            rest = {said: min([rest[said], *((rest[r][0] + 5, "I" + rest[r][1]) for r in follows[said] if r != "s")]) for said in rest}
        if code is None:
            return rest[""]
        new = {}
        for said in rest:
            choices = [(rest[said][0] + 2, "D" + rest[said][1])]
            if code not in conversations.GONE:
                role, broken = code.lower(), 5 * (code in conversations.BROKEN)
                choices += [(rest[r][0] + broken, "K" + rest[r][1]) for r in follows[said] if r == role]
                choices += [(rest[r][0] + broken + 1, "R" + rest[r][1]) for r in follows[said] if r != "s"]
            new[said] = min(choices)
        rest = new


def test_repairs_are_the_cheapest_and_first_in_order():
    pick = random.Random(7)
    cases = ["", "s", "su", "a", "uu"] + ["".join(pick.choice("suauauaoUA12") for _ in range(pick.randrange(1, 40))) for _ in range(600)]
    for codes, repair in zip(cases, conversations.repair_all(cases)):
        assert (repair.cost, repair.audit) == brute_repair(codes), codes
        assert len(repair.fates) == len(codes)


def repaired(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plans = conversations.plan_repairs(turns)
    after = conversations.repaired_turns(turns, plans)
    lines = {}
    for row in after.orderBy("conv", "place").collect():
        lines.setdefault(row.conv.id, []).append(f"{row.role}:{row.text}")
    digests = {row.conv.id: row.sha256 for row in conversations.conversation_digests(after).collect()}
    assert digests == {i: hashlib.sha256("\n".join(said).encode()).hexdigest() for i, said in lines.items()}
    return {row.conv.id: row for row in plans.collect()}, lines


def test_faults_are_counted_and_texts_follow_their_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 3, "user", "Who?"), (1, 5, "assistant", "Me."), (1, 5, "assistant", "Me.")]
    rows += [(2, 0, "assistant", "Only an answer.")] + [(3, None, None, None), (3, 1, "user", " \n")]
    rows += [(None, 9000, "user", "Far apart?"), (None, 1, "user", "First?"), (None, 2, "assistant", "Yes"), (None, 9001, "assistant", "Yes.")]
    plans, lines = repaired(spark, rows)
    one = plans[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 0, 2, 4, "KDKKD")
    assert lines[1] == ["system:Be kind.", "user:Who?", "assistant:Me."]
    assert (plans[2].cost, plans[2].audit, 2 in lines) == (2, "D", False)
    assert (plans[3].blank, plans[3].audit, 3 in lines) == (2, "DD", False)
    assert (plans[None].gaps, plans[None].truncated, plans[None].audit) == (8997, 1, "DDKK")
    assert lines[None] == ["user:Far apart?", "assistant:Yes."]


def test_a_long_conversation_has_parts_that_fit_together(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(20_000) if i != 7001]
    plans, lines = repaired(spark, rows)
    assert len(plans[1].parts) == 5 and plans[1].cost == 2 and len(plans[1].audit) == len(rows)
    kept = [i for i, letter in zip((r[1] for r in rows), plans[1].audit) if letter == "K"]
    assert [line.split(" ")[1] for line in lines[1]] == [f"{i}." for i in kept]


def test_no_turns(spark):
    assert repaired(spark, []) == ({}, {})
