"""Cheapest edits against all possible edits. The conversations are made up for the test."""

import hashlib
import random
import re

from roadflow.llm.conversation_repair import BLANK, CUT_OFF, DUPLICATE, NONE, cheapest_edits, repair_digests, repair_report, repaired


def all_edits(roles, faults):
    """The least (cost, initials) of all edits with up to two insertions in a row."""
    best = 4 * len(roles), "D" * len(roles)

    def extend(i, made, cost, initials, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(roles) and re.fullmatch("(s?(ua)+)?", made):
            best = min(best, (cost, initials))
        if inserted < 2:
            for role in "ua":
                extend(i, made + role, cost + 3, initials + "I", inserted + 1)
        if i < len(roles):
            extend(i + 1, made, cost + 4, initials + "D", 0)
            if faults[i] in (NONE, CUT_OFF):
                cost += 3 * (faults[i] == CUT_OFF)
                extend(i + 1, made + roles[i], cost, initials + "K", 0)
                for role in "ua":
                    extend(i + 1, made + role, cost + 3, initials + "R", 0)

    extend(0, "", 0, "", 0)
    return best


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    draw = random.Random(5)
    for _ in range(400):
        size = draw.randint(0, 4)
        roles = "".join(draw.choices("suuaax ", k=size))
        faults = bytes(draw.choices([NONE, BLANK, DUPLICATE, CUT_OFF], [6, 1, 1, 1], k=size))
        assert cheapest_edits(roles, faults) == all_edits(roles, faults)


def test_a_very_long_conversation_takes_little_time():
    cost, edits = cheapest_edits("suaau" * 20_000, bytes(100_000))
    assert len(edits) >= 100_000 and cost > 0


ROWS = [
    (1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hello.", "x"),
    (2, 0, "user", "What is", "x"), (2, 2, "user", "What is it?", "x"), (2, 5, "assistant", "A test.", "x"),
    (3, 1, "system", " \t", "x"), (3, None, None, None, "x"),
    (None, 0, "user", "Alone.", "x"),
    (4, 0, "user", "Again.", "x"), (4, 0, "user", "Again.", "x"), (4, 1, "assistant", "Yes!", "x"),
]


def test_report_repaired_messages_and_digests(spark):
    rows = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string, cost string")
    report = {r.conv_id: r for r in repair_report(rows).collect()}
    assert tuple(report[1])[1:] == (0, 0, 0, 0, 0, 0, "KK")
    # Deleting the message that breaks off costs 4, keeping it 3 and an answer in between 3.
    assert tuple(report[2])[1:] == (3, 0, 0, 1, 1, 4, "DKK")
    assert tuple(report[3])[1:] == (0, 2, 0, 0, 1, 8, "DD")
    assert tuple(report[4])[1:] == (0, 0, 1, 0, 1, 4, "KDK")
    assert tuple(report[None])[1:] == (0, 0, 0, 0, 0, 3, "KI")

    kept = {(r.conv_id, r.place): (r.role, r.text) for r in repaired(rows, repair_report(rows)).collect()}
    assert kept == {(1, 0): ("user", "Hi."), (1, 1): ("assistant", "Hello."), (2, 0): ("user", "What is it?"),
                    (2, 1): ("assistant", "A test."), (4, 0): ("user", "Again."), (4, 1): ("assistant", "Yes!"),
                    (None, 0): ("user", "Alone."), (None, 1): ("assistant", "")}

    ids = rows.select("conv_id").union(spark.createDataFrame([(9,)], "conv_id long"))
    digests = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in repair_digests(rows, ids).collect()}
    assert digests.keys() == {1, 2, 3, 4, 9, None}
    assert digests[9] == (0, "", hashlib.sha256(b"").hexdigest())
    assert digests[1][2] == hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest()
    assert digests[3][2] == hashlib.sha256(b"").hexdigest()


def test_no_messages(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_digests(none, none).count() == 0
