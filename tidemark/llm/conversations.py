"""Repair of conversations whose turns are missing, doubled, cut short or out of order.

A sound conversation may open with a system turn, and then user and assistant
take turns, the assistant last.  The repair is the cheapest series of edits that
gives this order; of equally cheap ones it is the first in ASCII order of the
edits' initials.  Iterative deepening A* finds it: a depth-first search tries
edits in that order and gives up a path once its cost, with a lower bound for
the rest, exceeds a limit.  The limit rises to the least cost that broke it, so
the first path that ends well is the answer.  States that failed are remembered
with the budget they had.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

DELETE, INSERT, REROLE, CUT = 3, 2, 2, 1
_LEGAL = {"su", "ua", "au"}
# The role that an inserted or changed turn gets, by the initial of the turn before it.
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
_INK = re.compile(r"[^\x20\x09-\x0D]")
_LAST = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")
RESULT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role:string,text:string>>"
)


def _rest(initials: str, faults: str) -> list[int]:
    """A lower bound for the cost of repairing the turns from each one on.

    Every turn has its own cost, and one edit of cost 2 or more mends at most two wrong successions.
    """
    rest, following = [0], ""
    for initial, fault in zip(reversed(initials), reversed(faults)):
        if fault == "D":
            rest.append(rest[-1] + DELETE)
            continue
        rest.append(rest[-1] + CUT * (fault == "T") + (following != "" and initial + following not in _LEGAL))
        following = initial
    return rest[::-1]


@lru_cache(maxsize=20_000)
def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and initials of the edits (Delete, Insert, Keep, Rerole) that repair a conversation.

    ``initials`` has the first letter of each turn's role.  ``faults`` has
    ``D`` for a turn that must go, ``T`` for one cut short, and a space for others.
    """
    n, rest = len(initials), _rest(initials, faults)

    def edits(i: int, last: str) -> Iterator[tuple[str, int, int, str]]:
        if i < n:
            yield "D", DELETE, i + 1, last
        yield "I", INSERT, i, _NEXT[last]
        if i < n and faults[i] != "D":
            cut = CUT * (faults[i] == "T")
            if initials[i] == _NEXT[last] or (initials[i] == "s" and last == ""):
                yield "K", cut, i + 1, initials[i]
            yield "R", REROLE + cut, i + 1, _NEXT[last]

    limit = rest[0]
    while True:
        failed: dict[tuple[int, str], int] = {}
        path, beyond = [(0, "", 0, "", edits(0, ""))], None
        if n == 0:
            return 0, ""
        while path:
            i, last, spent, _, open_ = path[-1]
            for edit, cost, j, role in open_:
                total = spent + cost
                # After the last turn only an assistant's reply, or nothing at all, may stand.
                least = total + rest[j] + (INSERT * (2 if role == "s" else 1) if j == n and role in ("s", "u") else 0)
                if least > limit:
                    beyond = least if beyond is None else min(beyond, least)
                elif j == n and role in ("", "a"):
                    return total, "".join(step[3] for step in path) + edit
                elif failed.get((j, role), -1) < limit - total:
                    path.append((j, role, total, edit, edits(j, role)))
                    break
            else:
                failed[i, last] = max(failed.get((i, last), -1), limit - spent)
                path.pop()
        limit = beyond


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """``turns`` (role, text) after the edits of ``audit``."""
    repaired, last, i = [], "", 0
    for edit in audit:
        if edit == "I":
            repaired.append((ROLES[_NEXT[last]], ""))
        elif edit == "K":
            repaired.append(turns[i])
        elif edit == "R":
            repaired.append((ROLES[_NEXT[last]], turns[i][1]))
        i += edit != "I"
        last = repaired[-1][0][:1] if repaired else ""
    return repaired


def _judge(turns: list[tuple[str, str]]) -> str:
    """The first fault of each turn: ``B`` blank, ``D`` duplicate, ``T`` truncated, or a space."""
    seen, faults = set(), []
    for turn in turns:
        end = _LAST.search(turn[1]) if _INK.search(turn[1]) else None
        faults.append("B" if end is None else "D" if turn in seen else " " if end[1] in ".!?" else "T")
        seen.add(turn)
    return "".join(faults)


def _repaired(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    known = {x for x in numbers if x is not None}
    initials, faults = "".join(role[:1] or " " for role, _ in turns), _judge(turns)
    cost, audit = cheapest_edits(initials, faults.replace("B", "D"))
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        "blank": faults.count("B"),
        "duplicate": faults.count("D"),
        "truncated": faults.count("T"),
        "illegal": sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)],
    }


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``rows`` (``conv_id, turn, role, text``) with its faults and its repair.

    Turns stand in order of ``turn``, NULL first; equal ones in order of role
    and text.  A NULL role or text counts as one space.  A turn's first fault
    counts: ``blank``, ``duplicate`` (role and text seen before), ``truncated``
    (no full stop, question or exclamation mark at the end).  ``gaps`` counts
    missing turn numbers and ``illegal`` wrong successions of roles.  ``audit``
    has the initials of the edits, which cost ``cost`` together, and
    ``repaired`` the turns after them.  A row with NULL in ``turn``, ``role`` and
    ``text`` only names a conversation.  NULL is one ``conv_id``.

    Rows are sorted by conversation, which Spark can do on disk, and go
    through each task as a stream; one conversation at a time is in memory.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    result = T.StructType.fromDDL(f"conv_id {kind}, {RESULT}")
    out = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stream() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text")))

        found, size = [], 0
        for conv_id, members in groupby(stream(), key=lambda r: r[0]):
            members = [m for m in members if m[1:] != (None, None, None)]
            turns = [(" " if role is None else role, " " if text is None else text) for _, _, role, text in members]
            found.append({"conv_id": conv_id} | _repaired([m[1] for m in members], turns))
            size += 100 + sum(len(text) for _, text in turns)
            if size > 1_000_000:
                yield pa.RecordBatch.from_pylist(found, out)
                found, size = [], 0
        if found:
            yield pa.RecordBatch.from_pylist(found, out)

    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    one = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    return one.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, result)
