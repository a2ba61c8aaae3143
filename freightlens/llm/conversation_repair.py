"""Mending the structure of conversations with as few changes as possible.

A whole conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn. Turns that are blank, repeated or cut off are faults. The
cheapest repair is the lightest derivation of the goal "a whole conversation of all
turns". Items say that the first turns can be repaired so that the text ends in a
certain state; a deduction takes such an item and an edit of the next turn, adds
their costs and appends the edit to the audit. Neither ever makes an item lighter,
so the lightest item on the agenda is final, and the search ends with the goal. For
a sound conversation it walks straight there.

Long conversations are derived in blocks of turns. What is final at the end of a
block starts the next one, so a task holds one block and not the conversation.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Where the initials of the roles lead: nothing yet, after the system turn, after a user, after an assistant.
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
WHOLE = ("", "a")
SPOKEN = {"u": "user", "a": "assistant"}
ORDERLY = ("su", "ua", "au")
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
BLOCK = 256

COLUMNS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def fault(text: Column, nth: Column) -> Column:
    """The first fault of a turn, or null; ``nth`` counts the turns of the same role and text up to it."""
    last = F.right(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), F.lit(1))
    return (F.when(last == "", "blank").when(nth > 1, "duplicate")
            .when(~last.isin(".", "!", "?"), "truncated"))


@dataclass
class Reading:
    """A way to repair the turns so far that ends in a certain state."""

    cost: int = 0
    audit: str = ""
    """The edits since the readings went apart."""
    digest: hashlib._Hash = field(default_factory=hashlib.sha256)
    """Checksum of the repaired turns."""
    empty: bool = True


def short_keys(audits: list[str]) -> list[str]:
    """Short texts that compare like the audits, whatever follows them.

    Only the places where two of them first differ matter, and what the longer ones have more.
    """
    least = min(map(len, audits))
    apart = {next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), least) for a in audits for b in audits if a is not b}
    return ["".join(a[i] for i in sorted(apart) if i < least) + a[least:] for a in audits]


def lightest(turns: list[tuple[str, str | None]], entries: dict[str, tuple[int, str]],
             last: bool) -> dict[str, tuple[int, str, str]]:
    """Cost, edits and first state of the lightest derivation of each state after all turns.

    ``turns`` are roles and faults, ``entries`` the cost and audit of each state
    before them. The ``last`` block ends with the first whole conversation that is final.
    """
    agenda = [(cost, audit, 0, state, state) for state, (cost, audit) in entries.items()]
    heapq.heapify(agenda)
    final: set[tuple[int, str]] = set()
    ends: dict[str, tuple[int, str, str]] = {}
    while agenda:
        cost, audit, at, state, origin = heapq.heappop(agenda)
        if (at, state) in final:
            continue
        final.add((at, state))
        if at == len(turns):
            ends[state] = cost, audit[len(entries[origin][1]):], origin
            if last and state in WHOLE:
                return {state: ends[state]}
        else:
            role, flaw = turns[at]
            heapq.heappush(agenda, (cost + DELETE, audit + "D", at + 1, state, origin))
            if flaw not in ("blank", "duplicate"):
                extra = CUT_OFF if flaw else 0
                if to := NEXT.get((state, role[:1])):
                    heapq.heappush(agenda, (cost + KEEP + extra, audit + "K", at + 1, to, origin))
                for initial in SPOKEN:
                    if to := NEXT.get((state, initial)):
                        heapq.heappush(agenda, (cost + REROLE + extra, audit + "R", at + 1, to, origin))
        for initial in SPOKEN:
            if to := NEXT.get((state, initial)):
                heapq.heappush(agenda, (cost + INSERT, audit + "I", at, to, origin))
    return ends


class Repair:
    """Repairs one conversation, given turn by turn."""

    def __init__(self):
        self.entries = {"": Reading()}
        self.audit: list[str] = []
        self.held: list[tuple[str, str, str | None]] = []

    def add(self, role: str, text: str, flaw: str | None) -> None:
        if len(self.held) == BLOCK:
            self._settle(False)
        self.held.append((role, text, flaw))

    def result(self) -> tuple[int, str, str]:
        """Cost, audit and checksum of the cheapest repair."""
        self._settle(True)
        (reading,) = self.entries.values()
        return reading.cost, "".join([*self.audit, reading.audit]), reading.digest.hexdigest()

    def _settle(self, last: bool) -> None:
        keys = short_keys([r.audit for r in self.entries.values()])
        entries = {state: (r.cost, key) for (state, r), key in zip(self.entries.items(), keys)}
        found = lightest([(role, flaw) for role, _, flaw in self.held], entries, last)
        self.entries = {state: self._followed(self.entries[origin], origin, cost, edits)
                        for state, (cost, edits, origin) in found.items()}
        self.held = []
        # What all readings have in common is settled, and the rest stays short.
        audits = [r.audit for r in self.entries.values()]
        common = next((i for i, edits in enumerate(zip(*audits)) if len(set(edits)) > 1), min(map(len, audits)))
        self.audit.append(audits[0][:common])
        for reading in self.entries.values():
            reading.audit = reading.audit[common:]

    def _followed(self, before: Reading, state: str, cost: int, edits: str) -> Reading:
        """The reading that continues another one by the edits of a block."""
        digest, empty, turns = before.digest.copy(), before.empty, iter(self.held)
        for edit in edits:
            role, text = ("", "") if edit == "I" else next(turns)[:2]
            if edit == "D":
                continue
            if edit == "K":
                state = NEXT[state, role[:1]]
            else:
                state = "a" if state == "u" else "u"
                role = SPOKEN[state]
            digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
            empty = False
        return Reading(cost, before.audit + edits, digest, empty)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with every conversation, and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are
    ignored. Turns follow by ``turn`` (null first), ties by role and text. A null
    role or text is one space. Each turn counts under its first fault: ``blank``,
    ``duplicate`` (role and text seen earlier) or ``truncated`` (the text does not
    end in ``.``, ``!`` or ``?``). ``gaps`` are numbers missing between the first
    and the last turn, ``illegal`` neighbours whose roles may not follow each other.
    The ``audit`` has one letter for each edit: K for a turn that is kept, R for one
    given to the user or the assistant, D for one deleted (blank and repeated turns
    have to be), I for an empty turn inserted. Of equally cheap repairs, that with the
    smallest audit is taken. A turn with an empty role has no initial and is never kept.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, work, done = None, None, []
        counts: dict[str, int] = {}
        first = number = before = None
        distinct = 0

        def finish() -> None:
            cost, audit, digest = work.result()
            gaps = number - first + 1 - distinct if distinct else 0
            done.append({"conv_id": current, "gaps": gaps, **counts, "cost": cost, "audit": audit, "repaired_sha256": digest})

        schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in (
            "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")]
            for conv_id, turn, role, text, flaw in zip(*columns):
                if work is None or conv_id != current:
                    if work:
                        finish()
                    current, work = conv_id, Repair()
                    counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
                    first = number = before = None
                    distinct = 0
                if flaw:
                    counts[flaw] += 1
                if before is not None and before + role[:1] not in ORDERLY:
                    counts["illegal"] += 1
                before = role[:1]
                if turn is not None and turn != number:
                    first, number, distinct = turn if first is None else first, turn, distinct + 1
                work.add(role, text, flaw)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=schema)
                done.clear()
        if work:
            finish()
            yield pa.RecordBatch.from_pylist(done, schema=schema)

    said = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))).repartition("conv_id")
    # A conversation's rows are in one partition already, so this only sorts them.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    numbered = said.withColumn("nth", F.row_number().over(same))
    return (numbered.withColumn("fault", fault(F.col("text"), F.col("nth")))
            .sortWithinPartitions("conv_id", "turn", "role", "text", "nth")
            .select("conv_id", "turn", "role", "text", "fault").mapInArrow(repair, COLUMNS))
