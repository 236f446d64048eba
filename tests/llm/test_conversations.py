"""Conversation repair and the conversation trie against brute force, on made-up chat turns."""

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import pytest

from vetsift.llm import conversation_trie
from vetsift.llm.conversation_repair import RestAutomaton, checked_conversations, conversation_digests, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string"
EMPTY = hashlib.sha256(b"").hexdigest()


def frame(spark, rows):
    """Turns with one more column, whose name the operators use themselves."""
    return spark.createDataFrame([(*r, "made up") for r in rows], SCHEMA)


# --- repair

GRAMMAR = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def repairs(signature, state=""):
    """Every sensible repair as (cost, edits): at most two turns inserted in a row."""
    found = []
    for inserted in range(3):
        own = state
        for _ in range(inserted):
            own = GRAMMAR[own].get("u") or GRAMMAR[own].get("a")
        cost, edits = 5 * inserted, "I" * inserted
        if not signature:
            if own in ("", "a"):
                found.append((cost, edits))
            continue
        symbol, rest = signature[0], signature[1:]
        steps = [(2, "D", own)]
        if symbol != "x":
            fault = 5 * symbol.isupper()
            if symbol.lower() in GRAMMAR[own]:
                steps.append((fault, "K", GRAMMAR[own][symbol.lower()]))
            steps += [(fault + 1, "R", GRAMMAR[own][r]) for r in "ua" if r in GRAMMAR[own]]
        found += [(cost + c + more, edits + e + further) for c, e, then in steps for more, further in repairs(rest, then)]
    return found


def test_cheapest_repair_of_every_short_signature():
    automaton = RestAutomaton()
    for length in range(4):
        for symbols in itertools.product("suaoUAx", repeat=length):
            cost, edits, roles = automaton.plan("".join(symbols))
            assert (cost, edits) == min(repairs("".join(symbols)))
            assert len(roles) == len(edits) and all((r == "-") == (e in "DK") for e, r in zip(edits, roles))
    assert len(automaton.nodes) == sum(7**n for n in range(4))  # one node for each distinct rest


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "Is it?"), (2, 0, "user", "Is it?"), (2, 3, "assistant", "Yes \n\t"), (2, 4, "user", " "),
        (3, None, None, None), (3, None, "user", "Why?"),
        (4, 5, "assistant", "No \x1f."), (4, 7, "tool", "42."),
        (None, 1, "user", "Nobody's."),
    ]
    checked = checked_conversations(frame(spark, rows))
    repaired = repaired_turns(frame(spark, rows), checked)
    found = {r.conv_id: tuple(r)[1:8] for r in checked.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 1, 8, "DDDD"),
        3: (0, 1, 0, 0, 1, 4, "DD"),
        4: (1, 0, 0, 0, 1, 2, "RR"),
    }
    turns = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.place)):
        turns[r.conv_id].append((r.edit, r.role, r.text))
    assert turns == {
        1: [("K", "system", "Be kind."), ("K", "user", "Hello."), ("K", "assistant", "Hi!")],
        4: [("R", "user", "No \x1f."), ("R", "assistant", "42.")],
    }
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    lines = {c: "\n".join(f"{role}:{text}" for _, role, text in own) for c, own in turns.items()}
    assert digests == {c: hashlib.sha256(own.encode()).hexdigest() for c, own in lines.items()}


def test_turns_are_inserted_where_that_is_cheapest(spark):
    pairs = [(1, i, "user" if i % 2 else "assistant", f"Text {i}.") for i in range(1, 9) if i != 4]
    rows = pairs + [(2, 1, "assistant", "Alone."), (2, 2, "user", "Still."), (2, 3, "assistant", "Yes.")]
    checked = checked_conversations(frame(spark, rows))
    assert {r.conv_id: (r.cost, r.audit) for r in checked.collect()} == {1: (2, "KKDKKKK"), 2: (2, "DKK")}
    one = frame(spark, [(1, 1, "user", "A " * 5000 + ".")])
    assert [(r.cost, r.audit) for r in checked_conversations(one).collect()] == [(2, "D")]


def test_no_conversations(spark):
    none = frame(spark, [])
    checked = checked_conversations(none)
    assert checked.collect() == [] == repaired_turns(none, checked).collect()
    assert conversation_trie.conversation_trie(none).collect() == []


# --- trie


def brute_trie(rows, turnless=()):
    own = {c: [] for c in turnless}
    for conv, turn, role, text in rows:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members = defaultdict(list)
    for conv, turns in own.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, leaves, saved = Counter(k[:-1] for k in members if k), Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:depth]] += not children[node]
    return Counter(
        (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(own[c]) == len(node)).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


@pytest.mark.parametrize("width", [2, 32])
def test_nodes_equal_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(conversation_trie, "WIDTH", width)
    monkeypatch.setattr(conversation_trie, "LISTED", 3)
    rng = random.Random(width)
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice("äb")) for c in range(150) for t in range(rng.randint(1, 7))]
    rows += [(c, t, "user", "very common") for c in range(150, 230) for t in range(3)]  # spans many shards
    rows += [(230, t, "user", str(t)) for t in range(300)] + [(231, t, "user", str(t)) for t in range(299)]
    rows += [(232, None, None, None), (233, None, "", ""), (234, None, None, None), (234, 1, "user", "ä"), (None, 1, "user", "b")]
    turnless = spark.createDataFrame([(c,) for c in (5, 300, 301, 301)], "conv_id long")
    found = conversation_trie.conversation_trie(frame(spark, rows), turnless)
    assert Counter(map(tuple, found.collect())) == brute_trie(rows, (5, 300, 301))


def test_only_conversations_without_turns(spark):
    turnless = spark.createDataFrame([(7,), (3,)], "conv_id long")
    found = conversation_trie.conversation_trie(frame(spark, []), turnless).collect()
    assert [tuple(r) for r in found] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,7").hexdigest())]
