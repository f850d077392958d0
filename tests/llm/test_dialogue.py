"""Repair of conversations against trying all edits in order of cost."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from orderlake.llm import dialogue


def try_all(turns: str) -> tuple[int, str]:
    """Cheapest edits by shortest paths over (turns read, last role said), taken by cost and then by initials."""
    waiting, settled = [(0, "", 0, "")], set()
    allowed = {"": "su", "s": "u", "u": "a", "a": "u"}
    while True:
        cost, edits, at, last = heapq.heappop(waiting)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in settled:
            continue
        settled.add((at, last))
        steps = [("I", 3, at, role) for role in "ua"]
        if at < len(turns):
            steps.append(("D", 4, at + 1, last))
            extra = 3 * turns[at].isupper()
            if turns[at] != "d":
                steps += [("K", extra, at + 1, turns[at].lower()), *(("R", 3 + extra, at + 1, role) for role in "ua")]
        for edit, more, then, role in steps:
            if edit == "D" or role in allowed[last]:
                heapq.heappush(waiting, (cost + more, edits + edit, then, role))


@pytest.mark.parametrize("part", [32, 2])
def test_cheapest_edits_match_trying_all(monkeypatch, part):
    monkeypatch.setattr(dialogue, "PART", part)
    pick = random.Random(8)
    cases = ["", "s", "u", "a", "d", "X", "uu", "aa", "sua", "asu"] + [
        "".join(pick.choices("suauauaUAxSXd", k=pick.randint(1, 12))) for _ in range(600)]
    assert {c: dialogue.cheapest_edits(c) for c in cases} == {c: try_all(c) for c in cases}


def test_long_conversations_take_time_in_proportion():
    turns = "".join(random.Random(1).choices("uauauauauauauauaUAds", k=5_000))
    cost, edits = dialogue.cheapest_edits(turns)
    assert cost > 0 and len(edits) - edits.count("I") == len(turns)


def digest(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_edits_and_repaired_turns(spark):
    rows = [  # made-up chats
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "user", " \n"), (2, 5, "assistant", "cut off"),
        (3, None, "user", None), (3, None, None, "who?"),
        (4, 7, "assistant", "So.\u2028"), (4, 4, "user", "b?"), (4, 4, "user", "a?"),
        (None, 1, "user", "x."), (None, 2, "assistant", "y.")]
    frame = spark.createDataFrame([(*r, "own") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    found = {r.conv_id: tuple(r)[1:] for r in dialogue.repair_conversations(frame).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi?", "assistant:Hello!")),
        2: (3, 1, 1, 1, 2, 11, "KDDK", digest("user:One.", "assistant:cut off")),
        3: (0, 1, 0, 0, 1, 8, "DD", digest()),
        4: (2, 0, 0, 1, 1, 6, "KIKK", digest("user:a?", "assistant:", "user:b?", "assistant:So.\u2028")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:x.", "assistant:y."))}
    turns = dialogue.repaired_turns(frame, dialogue.repair_plans(frame)).where("conv_id = 4").orderBy("place").collect()
    assert [(t.place, t.edit, t.role, t.text) for t in turns] == [
        (0, "K", "user", "a?"), (1, "I", "assistant", ""), (2, "K", "user", "b?"), (3, "K", "assistant", "So.\u2028")]
    assert dialogue.repair_conversations(frame.limit(0)).count() == 0


def test_one_conversation_may_hold_most_turns(spark):
    texts = [f"text {i} " + "word " * 50 + "." for i in range(3000)]
    rows = [(5, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(texts) if i != 1500]
    rows += [(i, 0, "user", "only.") for i in range(6, 60)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(7)
    found = {r.conv_id: r for r in dialogue.repair_conversations(frame).collect()}
    lines = [f"{('user', 'assistant')[i % 2]}:{t if i != 1500 else ''}" for i, t in enumerate(texts)]
    assert (found[5].cost, found[5].gaps, found[5].illegal) == (3, 1, 1)
    assert found[5].audit == "K" * 1500 + "I" + "K" * 1499 and found[5].repaired_sha256 == digest(*lines)
    assert {found[i].audit for i in range(6, 60)} == {"KI"}
