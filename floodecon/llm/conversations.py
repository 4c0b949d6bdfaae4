"""Repair the turn structure of conversations at least cost, by branch and bound.

Roles of a repaired conversation alternate from user to assistant, after one system turn at
most. Each row is kept, given the role that is due (cost 1) or deleted (2); rows without text
or that repeat an earlier one must go. Turns without text can be inserted anywhere (5), and a
truncated text that stays costs 5. Of the cheapest repairs, the one whose edits have the
least initials in ASCII order counts.

The search goes depth first with a stack of its own. A branch ends when its cost and a lower
bound for the rows ahead exceed the best repair known, or when the same place was reached at
no higher cost before. Edits are tried in ASCII order, so that earlier branches win ties.

Conversations of any length stream through a task in segments of ``SEGMENT`` rows. For each
role that a segment can end with, only the best repair so far is carried on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = 64
INSERT, CUT_SHORT, DELETE, REROLE = 5, 5, 2, 1
DETOUR = 2 * INSERT  # the most it costs to go on from one role as if from another

NAMES = {"u": "user", "a": "assistant"}
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}  # the role due after each, "" at the start
WHITE = " \t\n\x0b\x0c\r"
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Row(NamedTuple):
    """What the search needs of a turn: its role's initial, whether it must go, whether its text is cut short."""

    initial: str
    bad: bool
    truncated: bool


class Repair(NamedTuple):
    """Edits so far, their cost, and a digest of the turns they leave."""

    cost: int
    audit: str
    digest: Any


def lower_bounds(rows: list[Row]) -> list[int]:
    """What the rows from each one on cost at least, whatever precedes them.

    A row that cannot stay as it is costs its cheapest edit. Of two neighbours with the same
    role that both could, one has to change.
    """
    bounds = [0] * (len(rows) + 1)
    for i in range(len(rows) - 1, -1, -1):
        row = rows[i]
        own = DELETE if row.bad or row.truncated else 0 if row.initial in ("s", "u", "a") else REROLE
        bounds[i] = own + bounds[i + 1]
        if not own and i + 1 < len(rows) and rows[i + 1] == row:
            bounds[i] = max(bounds[i], REROLE + bounds[i + 2])
    return bounds


def first_guess(rows: list[Row], role: str) -> int:
    """Cost of a plain repair: a row that does not fit gets the due role if the next one then fits, else goes."""
    cost = 0
    for row, following in zip(rows, [*rows[1:], None], strict=True):
        if row.bad or row.truncated:
            cost += DELETE
        elif row.initial == DUE[role] or (row.initial == "s" and not role):
            role = row.initial
        elif following is None or following.initial == DUE[DUE[role]]:
            cost, role = cost + REROLE, DUE[role]
        else:
            cost += DELETE
    return cost + {"": 0, "s": 2 * INSERT, "u": INSERT, "a": 0}[role]


def search(rows: list[Row], role: str, final: bool) -> dict[str, tuple[int, str]]:
    """Least (cost, audit) of repairing ``rows`` after ``role``, for each role that the repair can end with.

    With ``final`` only complete exchanges count; else ends that cost over ``DETOUR`` more than
    the cheapest may be missing.
    """
    bounds = lower_bounds(rows)
    most = first_guess(rows, role) + (0 if final else DETOUR)
    ends: dict[str, tuple[int, str]] = {}
    reached: dict[tuple[int, str], int] = {}
    stack = [(0, role, 0, "")]
    while stack:
        i, role, cost, audit = stack.pop()
        if cost + bounds[i] > most or reached.get((i, role), cost + 1) <= cost:
            continue
        reached[i, role] = cost
        due = DUE[role]
        if i == len(rows):
            if not final or role in ("", "a"):
                ends[role] = (cost, audit)  # cheaper than before, as the place was reached anew
                most = min(most, cost + (0 if final else DETOUR))
            stack.append((i, due, cost + INSERT, audit + "I"))
            continue
        row = rows[i]
        stay = cost + CUT_SHORT * row.truncated
        if not row.bad and row.initial != due:
            stack.append((i + 1, due, stay + REROLE, audit + "R"))
        if not row.bad and (row.initial == due or (row.initial == "s" and not role)):
            stack.append((i + 1, row.initial, stay, audit + "K"))
        stack.append((i, due, cost + INSERT, audit + "I"))
        stack.append((i + 1, role, cost + DELETE, audit + "D"))
    return ends


@dataclass
class Conversation:
    """State of a conversation whose rows arrive in order; memory holds one segment and the edits' initials."""

    conv_id: int | None

    def __post_init__(self) -> None:
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first_turn = self.last_turn = self.before = None
        self.rows: list[Row] = []
        self.texts: list[tuple[str, str]] = []
        self.repairs = {"": Repair(0, "", hashlib.sha256())}

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if len(self.rows) == SEGMENT:
            self.settle(final=False)
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.last_turn = turn
            self.first_turn = turn if self.first_turn is None else self.first_turn
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = role[:1]
        said = text.rstrip(WHITE)
        bad = not said or repeated
        short = not bad and said[-1] not in ".!?"
        self.blank += not said
        self.duplicate += bool(said) and repeated
        self.truncated += short
        self.rows.append(Row(role[:1], bad, short))
        self.texts.append((role, text))

    def settle(self, final: bool) -> None:
        """Extend the repairs by the rows held and keep the best for each role they end with."""
        best: dict[str, tuple[int, str, str, str]] = {}
        for after, repair in self.repairs.items():
            for role, (cost, audit) in search(self.rows, after, final).items():
                found = (repair.cost + cost, repair.audit + audit, audit, after)
                best[role] = min(best.get(role, found), found)
        if final:
            role = min(best, key=lambda r: best[r][:2])
            best = {role: best[role]}
        self.repairs = {role: Repair(cost, whole, self.write(after, audit)) for role, (cost, whole, audit, after) in best.items()}
        self.rows, self.texts = [], []

    def write(self, role: str, audit: str) -> Any:
        """Digest after the turns that ``audit`` makes of the rows held."""
        digest = self.repairs[role].digest.copy()
        texts = iter(self.texts)
        for edit in audit:
            name, text = ("", "") if edit == "I" else next(texts)
            if edit == "D":
                continue
            name = name if edit == "K" else NAMES[DUE[role]]
            digest.update(f"{chr(10) if role else ''}{name}:{text}".encode())
            role = name[:1]
        return digest

    def report(self) -> dict[str, Any]:
        self.settle(final=True)
        ((cost, audit, digest),) = self.repairs.values()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        counts = {name: getattr(self, name) for name in ("conv_id", "blank", "duplicate", "truncated", "illegal")}
        return counts | {"gaps": gaps, "cost": cost, "audit": audit, "repaired_sha256": digest.hexdigest()}


def _repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in REPORT.split(", ")])
    current: Conversation | None = None
    for batch in batches:
        done = []
        for conv_id, turn, role, text, repeated in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if current is None or current.conv_id != conv_id:
                done += [current.report()] if current else []
                current = Conversation(conv_id)
            current.add(turn, role, text, repeated)
        yield pa.RecordBatch.from_pylist(done, schema)
    if current:
        yield pa.RecordBatch.from_pylist([current.report()], schema)


def repair(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation, its cheapest repair and a digest of the repaired turns.

    Takes conv_id, turn, role and text; a null role or text is one space. Rows are read by
    turn, nulls first, then by role and text. Each row has one fault at most: ``blank``,
    ``duplicate`` (role and text seen earlier) or ``truncated`` (no end mark). ``gaps``
    counts missing turns, and ``illegal`` neighbours whose roles may not follow each other.
    Rows without an id are one conversation. Each ``conv_id`` of ``expected`` gets a row even
    without turns.
    """
    space = [F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]
    rows = turns.select("conv_id", "turn", *space).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))  # within the partitions made above
    marked = rows.withColumn("repeated", F.row_number().over(same) > 1)
    ordered = marked.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "repeated")
    found = ordered.mapInArrow(_repair_all, REPORT)
    if expected is None:
        return found
    ids = expected.select(F.col("conv_id").alias("id")).distinct()
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    filled = [F.coalesce(name, F.lit(nothing.get(name, 0))).alias(name) for name in found.columns[1:]]
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(F.col("id").alias("conv_id"), *filled)
