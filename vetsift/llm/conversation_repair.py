"""Repairing the structure of conversations at the least cost.

A repaired conversation has an optional system turn, then pairs of a user's and an assistant's turn. What a turn may cost
depends only on its role and its fault, so a conversation is a short string of symbols, its signature. All signatures
are kept in one automaton that shares their ends: a node stands for a rest of a signature, however many
conversations end in it. The cheapest way to go on is worked out once for each node and state of the grammar.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetsift.llm.skew import join_spread
from vetsift.llm.turns import content_ids

WHITE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = [".", "!", "?"]
LEGAL_PAIRS = ["su", "ua", "au"]
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; keeping a turn is free
ROLES = {"u": "user", "a": "assistant"}
# States of the grammar: at the start, after a system, a user's and an assistant's turn. Each has one role that can be
# made to follow; a system turn can only be kept.
START, SYSTEM, USER, ASSISTANT = range(4)
WANTED = ["u", "u", "a", "u"]
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
MUST_GO = "x"
# Nodes that a task keeps; it starts anew when there are more. Signatures come in the order of their ends, so little
# is worked out twice.
KNOWN_NODES = 500_000


def checked_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with its faults and its
    cheapest repair.

    ``gaps``: turn numbers missing between the least and the greatest. ``blank``, ``duplicate`` and ``truncated``: turns with
    no character but white space, with the role and text of an earlier one, and whose last such character ends no
    sentence; a turn counts for the first of these. ``illegal``: neighbours whose roles may not follow each other. ``cost``
    and ``audit``: the cheapest edits (D delete, I insert, K keep, R give another role), the first in ASCII order if
    several cost the same. ``roles``: for each edit the first letter of the role it gives, or ``-``.

    Turns stand in the order of ``turn``, nulls first, and those with equal ``turn`` by role, then in a fixed
    order by their text. A null role or text is empty. Rows without ``conv_id`` belong to no conversation and are left out. Other columns
    are ignored. One task reads a conversation's turns as hashes and keeps one symbol of each.
    """
    found = _signatures(turns)
    distinct = found.select("signature").distinct().repartitionByRange(F.reverse("signature"))
    plans = distinct.sortWithinPartitions(F.reverse("signature")).mapInArrow(
        _plans, "signature string, cost long, audit string, roles string"
    )
    return join_spread(found, plans, ["signature"], F.col("conv_id"), "inner").drop("signature")


def _signatures(turns: DataFrame) -> DataFrame:
    a, b = content_ids()
    trimmed = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE))
    fault = F.when(trimmed == "", "blank").when(~F.substring(trimmed, -1, 1).isin(SENTENCE_ENDS), "truncated")
    role = F.coalesce("role", F.lit(""))
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), a.alias("a"), b.alias("b"), fault.alias("fault"), F.substring(role, 1, 1).alias("initial")
    )
    order = F.asc_nulls_first("turn"), F.col("role"), F.col("a"), F.col("b")
    whole = Window.partitionBy("conv_id").orderBy(*order)
    placed = rows.select(
        "*", F.row_number().over(whole).alias("place"), F.lag("turn").over(whole).alias("turn_before"),
        F.lag("initial").over(whole).alias("initial_before"),
    )
    repeated = F.row_number().over(Window.partitionBy("conv_id", "a", "b").orderBy("place")) > 1
    fault = F.when(repeated & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault"))
    known = F.when(F.col("initial").isin(*AFTER), F.col("initial")).otherwise("o")
    symbol = (
        F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(known))
        .otherwise(known)
    )
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))
    illegal = F.col("initial_before").isNotNull() & ~F.concat("initial_before", "initial").isin(LEGAL_PAIRS)
    counts = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    return placed.withColumn("fault", fault).withColumn("symbol", symbol).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(new_turn), F.lit(0)).cast("long").alias("gaps"),
        *counts, F.count_if(illegal).alias("illegal"),
        F.expr("listagg(symbol) within group (order by place)").alias("signature"),
    )


class RestAutomaton:
    """Signatures from their ends: a node is a symbol and the node of the rest after it, so equal rests are one node. Each
    has, for every state of the grammar, the cost of the cheapest repair from there on and its first edit.

    The edits open to a node in one state have different letters, so the first in ASCII order among the cheapest is
    found by its first letter alone.
    """

    def __init__(self) -> None:
        self.known: dict[tuple[str, int], int] = {}
        self.nodes = [("", -1, self._with_insertions([(0, ""), (99, ""), (99, ""), (0, "")]))]

    @staticmethod
    def _with_insertions(best: list[tuple[int, str]]) -> list[tuple[int, str]]:
        for _ in range(3):  # no cheapest repair inserts more turns in a row
            best = [min(own, (INSERT + best[AFTER[role]][0], "I")) for own, role in zip(best, WANTED)]
        return best

    def _node(self, symbol: str, rest: int) -> int:
        key = symbol, rest
        if key not in self.known:
            further = self.nodes[rest][2]
            best = [(DELETE + cost, "D") for cost, _ in further]
            if symbol != MUST_GO:
                fault, role = TRUNCATED * symbol.isupper(), symbol.lower()
                for state, wanted in enumerate(WANTED):
                    best[state] = min(best[state], (fault + REROLE + further[AFTER[wanted]][0], "R"))
                    if role == wanted or role == "s" and state == START:
                        best[state] = min(best[state], (fault + further[AFTER[role]][0], "K"))
            self.known[key] = len(self.nodes)
            self.nodes.append((symbol, rest, self._with_insertions(best)))
        return self.known[key]

    def plan(self, signature: str) -> tuple[int, str, str]:
        """Cost, edits and given roles of the cheapest repair."""
        node = 0
        for symbol in reversed(signature):
            node = self._node(symbol, node)
        cost, state, edits, roles = self.nodes[node][2][START][0], START, [], []
        while True:
            symbol, rest, best = self.nodes[node]
            edit = best[state][1]
            if not edit:
                return cost, "".join(edits), "".join(roles)
            edits.append(edit)
            roles.append(WANTED[state] if edit in "IR" else "-")
            if edit != "D":
                state = AFTER[symbol.lower() if edit == "K" else WANTED[state]]
            if edit != "I":
                node = rest


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = RestAutomaton()
    for batch in batches:
        found = []
        for signature in batch.column(0).to_pylist():
            if len(automaton.nodes) > KNOWN_NODES:
                automaton = RestAutomaton()
            found.append(automaton.plan(signature))
        columns = [batch.column(0), *map(pa.array, zip(*found))] if found else [pa.array([], t) for t in _PLAN_TYPES]
        yield pa.RecordBatch.from_arrays(columns, ["signature", "cost", "audit", "roles"])


_PLAN_TYPES = [pa.string(), pa.int64(), pa.string(), pa.string()]


def repaired_turns(turns: DataFrame, checked: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` (from 0), ``edit`` (I, K or R), ``role`` and ``text``.
    ``checked`` is what :func:`checked_conversations` found for ``turns``.

    Texts are shuffled once. A partition holds whole conversations, each in order, and no more than some turns of
    them are in memory at a time.
    """
    a, b = content_ids()
    plans = checked.select(
        "conv_id", F.lit(0).alias("kind"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.col("audit").alias("role"), F.col("roles").alias("text"),
    )
    role = F.coalesce("role", F.lit(""))
    rows = turns.filter("conv_id is not null").select("conv_id", F.lit(1), "turn", a, b, role, "text")
    together = plans.union(rows).repartition("conv_id")
    ordered = together.sortWithinPartitions("conv_id", "kind", F.asc_nulls_first("turn"), "role", "a", "b")
    return ordered.select("conv_id", "kind", "role", "text").mapInArrow(
        _edited, "conv_id long, place long, edit string, role string, text string"
    )


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, edits, at, place, found = None, [], 0, 0, []

    def add(edit: str, role: str, text: str) -> None:
        nonlocal place
        found.append((conv, place, edit, role, text))
        place += 1

    def insertions() -> None:
        nonlocal at
        while at < len(edits[0]) and edits[0][at] == "I":
            add("I", ROLES[edits[1][at]], "")
            at += 1

    for batch in batches:
        for row_conv, kind, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if kind == 0:
                conv, edits, at, place = row_conv, (role, text), 0, 0
            else:
                edit = edits[0][at]
                if edit != "D":
                    add(edit, ROLES[edits[1][at]] if edit == "R" else role, text or "")
                at += 1
            insertions()
        if found:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], ["conv_id", "place", "edit", "role", "text"])
            found.clear()


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation's ``role:text`` lines, for what :func:`repaired_turns` returns. Turns are
    hashed as they come, so a conversation need not fit in memory. One without turns has no row."""
    return repaired.select("conv_id", "role", "text").mapInArrow(_digests, "conv_id long, sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest, found = None, None, []
    for batch in batches:
        for row_conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if row_conv != conv:
                if digest is not None:
                    found.append((conv, digest.hexdigest()))
                conv, digest = row_conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if found:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], ["conv_id", "sha256"])
            found.clear()
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([conv]), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])
