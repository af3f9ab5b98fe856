"""Repair of the turn structure of conversations at the least cost, with an audit of every edit.

A conversation is well formed if a system turn may come first and user and assistant
turns alternate after it, the user first and the assistant last. Turns are kept, given
another role, deleted or inserted. The cheapest way is a shortest path through a graph of
(turns done, role before), whose weights are single integers: their high digits carry the
cost, and below it every letter of the audit has a place of fixed width, the first letter
highest and zeros after the last. The smaller integer is thus the cheaper repair, and of
equally cheap ones that whose audit comes first in ASCII order; the audit is read off the
low digits of the result.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import ship_package

# Letters of the audit in ASCII order, so that their numbers compare as they do, and what each edit costs.
EDITS = " DIKR"
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
_WIDTH = 3
# What may follow: nothing yet (0), a system turn (1), a user's (2) and an assistant's (3).
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_TURN = {state: letter for (state, letter) in _NEXT if letter != "s"}
_ROLES = {"u": "user", "a": "assistant"}
_PAIRS = {"su", "ua", "au"}
# Texts of one conversation beyond so many bytes wait on the worker's disk, not in its memory.
_IN_MEMORY = 1 << 26
_WHITE = " \t\n\v\f\r"


def fault_of(role: str, text: str, seen: set[bytes]) -> str:
    """The first fault of a turn: ``blank``, ``duplicate`` of one in ``seen``, ``truncated``, or none."""
    last = text.rstrip(_WHITE)[-1:]
    key = hashlib.blake2b(f"{len(role)} {role}{text}".encode("utf-8", "replace"), digest_size=16).digest()
    known = key in seen
    seen.add(key)
    return "blank" if not last else "duplicate" if known else "" if last in ".!?" else "truncated"


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """(cost, audit) of the cheapest repair of turns given as (initial of the role, fault).

    The audit has one letter for each edit in order: Delete, Insert, Keep and Rerole.
    """
    top = _WIDTH * (2 * len(turns) + 1)
    low = (1 << top) - 1

    def put(letter: str, cost: int, rest: int | None) -> int | None:
        """The weight of an edit followed by ``rest``: costs add up, letters of the rest move one place on."""
        if rest is None:
            return None
        return ((rest >> top) + cost << top) + (EDITS.index(letter) << top - _WIDTH) + ((rest & low) >> _WIDTH)

    def least(*weights: int | None) -> int | None:
        return min((weight for weight in weights if weight is not None), default=None)

    def inserted(best: list[int | None]) -> list[int | None]:
        # Two inserted turns in a row never pay, so one step is enough.
        return [least(best[state], put("I", INSERT, best[_NEXT[state, _TURN[state]]])) for state in range(4)]

    best = inserted([0, None, None, 0])
    for initial, fault in reversed(turns):
        before = []
        for state in range(4):
            ways = [put("D", DELETE, best[state])]
            if fault in ("", "truncated"):
                extra = TRUNCATED if fault else 0
                ways.append(put("R", REROLE + extra, best[_NEXT[state, _TURN[state]]]))
                if (state, initial) in _NEXT:
                    ways.append(put("K", extra, best[_NEXT[state, initial]]))
            before.append(least(*ways))
        best = inserted(before)
    letters = best[0] & low
    audit = (EDITS[letters >> shift & 7] for shift in range(top - _WIDTH, -1, -_WIDTH))
    return best[0] >> top, "".join(audit).rstrip()


def repaired(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn after the edits of ``audit``; inserted turns have no text."""
    state = 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        letter = role[:1] if edit == "K" else _TURN[state]
        state = _NEXT[state, letter]
        yield role if edit == "K" else _ROLES[letter], text


class _Conversation:
    """Turns of one conversation as they come; only their roles, faults and keys stay in memory."""

    def __init__(self):
        self.turns: list[tuple[str, str]] = []
        self.seen: set[bytes] = set()
        self.texts = tempfile.SpooledTemporaryFile(_IN_MEMORY)
        self.first = self.last = self.before = None
        self.numbers = 0

    def add(self, turn: int | None, role: str, text: str) -> None:
        self.turns.append((role[:1], fault_of(role, text, self.seen)))
        pickle.dump((role, text), self.texts)
        if turn is not None and turn != self.before:  # turns come in order
            self.first = turn if self.first is None else self.first
            self.last = self.before = turn
            self.numbers += 1

    def report(self) -> dict:
        cost, audit = cheapest_edits(self.turns)
        self.texts.seek(0)
        whole, between = hashlib.sha256(), ""
        for role, text in repaired((pickle.load(self.texts) for _ in self.turns), audit):
            whole.update(f"{between}{role}:{text}".encode("utf-8", "replace"))
            between = "\n"
        self.texts.close()
        faults = [fault for _, fault in self.turns]
        initials = [initial for initial, _ in self.turns]
        return {"gaps": self.last - self.first + 1 - self.numbers if self.numbers else 0,
                **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
                "illegal": sum(a + b not in _PAIRS for a, b in zip(initials, initials[1:])),
                "cost": cost, "audit": audit, "repaired_sha256": whole.hexdigest()}


_SCHEMA = pa.schema([(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string()), ("repaired_sha256", pa.string())])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: what is wrong with it, and its cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` turns
    count once, by their first fault; ``illegal`` counts neighbours whose roles may not
    follow each other. Blank and duplicate turns are always deleted. ``audit`` has a letter
    for each edit, and ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.

    Turns go by number, those without one first; turns with the same number by role and
    text. NULL roles and texts count as empty. ``conversations`` may list ids (also
    repeated ones); those without a turn get a row of zeros with an empty audit. Rows
    without an id form one conversation. Other columns are left out.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"), F.lit(True).alias("there"))
    if conversations is not None:
        none = F.lit(None)
        rows = rows.union(conversations.select(F.col(conv_id), none.cast("long"), none.cast("string"), none.cast("string"), F.lit(False)).distinct())
    kind = rows.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "turn", "role", "text", "there"]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, made, now = [], [], None
        for batch in source:
            for key, number, who, said, there in zip(*(batch.column(batch.schema.names.index(name)).to_pylist() for name in names)):
                if now is None or key != ids[-1]:
                    if now is not None:
                        made.append(now.report())
                    if len(made) >= 1000:
                        yield _batch(ids, made, batch.schema.field("conv_id").type)
                        ids, made = [], []
                    ids.append(key)
                    now = _Conversation()
                if there:
                    now.add(number, who, said)
        if now is not None:
            made.append(now.report())
            yield _batch(ids, made, batch.schema.field("conv_id").type)

    schema = f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return rows.repartition("conv_id").sortWithinPartitions(*names[:4]).mapInArrow(batches, schema)


def _batch(ids: list, made: list[dict], kind: pa.DataType) -> pa.RecordBatch:
    columns = pa.RecordBatch.from_pylist(made, schema=_SCHEMA).columns
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), *columns], names=["conv_id", *_SCHEMA.names])
