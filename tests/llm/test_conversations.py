"""Conversation repair beside a search through every edit sequence, on made-up turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from ledgerlens.llm import conversations

LEGAL = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """(cost, letters, repaired turns) of the best of all edit sequences with at most two insertions in a place."""
    seen, options = set(), []
    for role, text in turns:
        body = text.rstrip(" \t\n\r\x0b\x0c")
        gone = not body or (role, text) in seen
        seen.add((role, text))
        late = 3 * (not gone and body[-1] not in ".!?")
        options.append([(4, "D", [])] + ([] if gone else [
            (late, "K", [(role, text)]), (3 + late, "R", [("user", text)]), (3 + late, "R", [("assistant", text)])]))
    places = [[(0, "", []), *((3, "I", [(r, "")]) for r in ("user", "assistant")),
               (6, "II", [("user", ""), ("assistant", "")]), (6, "II", [("assistant", ""), ("user", "")])]] * (len(turns) + 1)
    steps = [x for pair in itertools.zip_longest(places, options, fillvalue=[(0, "", [])]) for x in pair]
    found = {"": {(0, "", ())}}
    for step in steps:
        after = {}
        for way in found.values():
            for cost, letters, left in way:
                for c, letter, new in step:
                    kept = (*left, *new)
                    state = "".join(r[:1] for r, _ in kept)[-2:] + str("s" in "".join(r[:1] for r, _ in kept[1:]))
                    roles = "".join(r[:1] or "?" for r, _ in kept)
                    if LEGAL.fullmatch(roles) or LEGAL.fullmatch(roles + "a") or LEGAL.fullmatch(roles + "ua"):
                        after.setdefault(state, set()).add((cost + c, letters + letter, kept))
        # Of each state the cheapest are enough, with all their ties.
        found = {s: {w for w in ways if w[0] == min(x[0] for x in ways)} for s, ways in after.items()}
    ends = [w for ways in found.values() for w in ways if LEGAL.fullmatch("".join(r[:1] for r, _ in w[2]))]
    return min(ends, key=lambda w: w[:2])


def made_up(rng, length):
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
             rng.choice(["Yes.", "No!", "and then", " ", "", "Why? ", f"Text {rng.random()}."])) for _ in range(length)]


@pytest.mark.parametrize("held", [2, 256])
def test_beside_every_edit_sequence(monkeypatch, held):
    monkeypatch.setattr(conversations, "_HELD", held)
    rng = random.Random(held)
    for _ in range(1500):
        turns = made_up(rng, rng.randint(0, 7))
        left = []
        repair = conversations.Repair(lambda place, edit, role, text, left=left: left.append((role, text.decode())))
        for i, (role, text) in enumerate(turns):
            repair.add(i, role, text.encode())
        found = repair.finish()
        assert (found["cost"], found["audit"], tuple(left)) == cheapest(turns), turns


def test_long_conversations_are_written_as_they_are_read():
    repair = conversations.Repair(lambda *_: None)
    for i in range(20_000):
        repair.add(i, "user" if i % 2 == 0 else "assistant", b"%d." % i)
        assert len(repair.waiting) < 600
    assert repair.finish()["cost"] == 0


def test_equal_hashes_are_verified(monkeypatch):
    monkeypatch.setattr(conversations, "_PRIME", 1)
    rng = random.Random(4)
    for _ in range(300):
        turns = made_up(rng, rng.randint(0, 6))
        repair = conversations.Repair(lambda *_: None)
        for role, text in turns:
            repair.add(None, role, text.encode())
        assert repair.finish()["audit"] == cheapest(turns)[1]


def test_tables(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 4, "assistant", "Hello."), (1, 5, "user", "cut"),
            (2, None, None, None), (3, 7, "user", "Only?"), (None, 0, "system", "Be kind."), (None, 1, "user", "Ok."), (None, 2, "assistant", "é!")]
    turns = spark.createDataFrame([(*r, "clash", 1) for r in rows],
                                  "conv_id bigint, turn int, role string, text string, audit string, place int")
    found = {r.conv_id: r for r in conversations.conversation_audits(turns).collect()}
    assert (found[1].gaps, found[1].duplicate, found[1].truncated, found[1].illegal) == (2, 1, 1, 1)
    assert (found[1].cost, found[1].audit) == (8, "KKDD")
    assert (found[2].blank, found[2].audit, found[2].repaired_sha256) == (1, "D", hashlib.sha256(b"").hexdigest())
    assert (found[3].cost, found[3].audit) == (3, "KI")
    assert (found[None].cost, found[None].illegal) == (0, 0)
    left = conversations.repaired_turns(turns).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.place, r.edit, r.role, r.text) for r in left][3:] == [
        (1, 0, "K", "user", "Hi."), (1, 1, "K", "assistant", "Hello."), (3, 0, "K", "user", "Only?"), (3, 1, "I", "assistant", "")]
    assert found[3].repaired_sha256 == hashlib.sha256(b"user:Only?\nassistant:").hexdigest()
    assert conversations.conversation_audits(turns.limit(0)).count() == conversations.repaired_turns(turns.limit(0)).count() == 0
