"""Repairs conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation has an optional system turn, then user and assistant in turn.
The cheapest edits are found by depth-first branch and bound over the turns, of which
only two facts matter: whose turn it is and what is wrong with it.  Texts therefore
stay with Spark: a first pass finds the edits from one byte a turn, a second one
applies them to the turns as they stream by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltline.llm.common import on_executors, record_batch

WHITE = " \t\n\x0b\x0c\r"

#: What is wrong with a turn; the first fault that applies counts.
FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
#: Whose turn it is, by the first letter of its role.
INITIALS = "sua"
OTHER = len(INITIALS)
#: Roles that may follow each other.
LEGAL = np.zeros((4, 4), bool)
for _pair in ("su", "ua", "au"):
    LEGAL[INITIALS.index(_pair[0]), INITIALS.index(_pair[1])] = True

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3

#: A repair's states: nothing yet, after the system's turn, the user's, the assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that comes next in each state, other than the system's.
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60

EDITS = pa.schema([(c, pa.int64()) for c in (
    "id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())])
REPAIRED = pa.schema([("id", pa.int64()), ("place", pa.int64()), ("role", pa.string()),
                      ("text", pa.string())])
DIGEST = pa.schema([("id", pa.int64()), ("sha256", pa.string())])


def _choices(code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in a state, with their costs and the states they lead to."""
    initial, fault = divmod(code, 4)
    yield DELETE, DELETE_COST, state
    if fault <= TRUNCATED:
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if initial + 1 == FOLLOWING[state] or initial + 1 == SYSTEM and state == NOTHING:
            yield KEEP, extra, initial + 1
        yield REROLE, REROLE_COST + extra, FOLLOWING[state]


CHOICES = [[list(_choices(code, state)) for state in range(4)] for code in range(16)]


def _with_inserts(least: list[int]) -> list[int]:
    """Least costs per state if turns may be inserted first."""
    for _ in range(2):
        least = [min(cost, INSERT_COST + least[FOLLOWING[s]]) for s, cost in enumerate(least)]
    return least


def _bounds(codes: bytes) -> list[list[int]]:
    """For each place and state, a lower bound of what the turns from there on cost."""
    bounds = [_with_inserts([0, NEVER, NEVER, 0])]
    for code in reversed(codes):
        after = bounds[-1]
        bounds.append(_with_inserts([min(cost + after[to] for _, cost, to in choices)
                                     for choices in CHOICES[code]]))
    return bounds[::-1]


@lru_cache(maxsize=1 << 14)
def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost of a repair and its edits' initials in order, the first in ASCII
    order among equally cheap ones.  A code is four times the role's number plus the fault.

    Starts from deleting all turns and goes on until no open prefix can be better.
    """
    bounds = _bounds(codes)
    best = (DELETE_COST * len(codes), DELETE * len(codes))
    reached: dict[tuple[int, int], int] = {}
    stack: list[tuple] = [(0, 0, NOTHING, None)]
    while stack:
        cost, at, state, trail = stack.pop()
        # Of two prefixes that lead to one place, the cheaper is better whatever follows;
        # equally cheap ones come in ASCII order.
        if cost + bounds[at][state] > best[0] or cost >= reached.get((at, state), NEVER):
            continue
        reached[at, state] = cost
        if at == len(codes) and state in (NOTHING, ASSISTANT):
            letters, link = [], trail
            while link:
                letters.append(link[0])
                link = link[1]
            best = min(best, (cost, "".join(reversed(letters))))
        steps = [(INSERT, INSERT_COST, at, FOLLOWING[state])]
        if at < len(codes):
            steps += [(edit, c, at + 1, to) for edit, c, to in CHOICES[codes[at]][state]]
        order = sorted((cost + c + bounds[i][to], edit, cost + c, i, to) for edit, c, i, to in steps)
        stack += [(c, i, to, (edit, trail)) for total, edit, c, i, to in reversed(order)
                  if total <= best[0]]
    return best


def _turns(df: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``id, turn, role, text, same``, nulls in role and text as one space; equal turns
    have equal values of ``same``."""
    rows = df.select(df[id_col].cast("long").alias("id"), df[turn_col].cast("long").alias("turn"),
                     F.coalesce(df[role_col].cast("string"), F.lit(" ")).alias("role"),
                     F.coalesce(df[text_col].cast("string"), F.lit(" ")).alias("text"))
    same = F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text").cast("binary"))
    return rows.where("id IS NOT NULL").withColumn("same", same)


def _found_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one conversation after the other, each in order; batches may cut them."""
    held: list[np.ndarray] = []
    open_id = None

    def finished() -> dict:
        code, turn, known = np.concatenate(held, axis=1)
        fault, initial = code % 4, code // 4
        legal = LEGAL[initial[:-1], initial[1:]]
        cost, audit = cheapest_edits(code.astype(np.uint8).tobytes())
        turn = turn[known == 1]
        gaps = int(turn[-1] - turn[0] - (turn[1:] != turn[:-1]).sum()) if len(turn) else 0
        return {"id": open_id, "gaps": gaps, "blank": int((fault == BLANK).sum()),
                "duplicate": int((fault == DUPLICATE).sum()),
                "truncated": int((fault == TRUNCATED).sum()), "illegal": int((~legal).sum()),
                "cost": cost, "audit": audit}

    for batch in batches:
        ids = np.asarray(batch.column("id"))
        if not len(ids):
            continue
        rows = np.stack([np.asarray(batch.column("code")).astype(np.int64),
                         np.asarray(batch.column("turn").fill_null(0)),
                         np.asarray(batch.column("turn").is_valid()).astype(np.int64)])
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1), len(ids)]
        out = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and ids[a] != open_id:
                out.append(finished())
                held = []
            open_id = int(ids[a])
            held.append(rows[:, a:b])
        yield pa.RecordBatch.from_pylist(out, EDITS)
    if held:
        yield pa.RecordBatch.from_pylist([finished()], EDITS)


def find_edits(df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
               role_col: str = "role", text_col: str = "text") -> DataFrame:
    """What is wrong with every conversation and the cheapest edits that repair it.

    Turns are taken by number (null first), then role, then text's digest.  A turn's
    first fault counts: ``blank`` (nothing but white space), ``duplicate`` (role and text
    stood earlier), ``truncated`` (doesn't end in ``.``, ``!`` or ``?``).  ``gaps`` counts
    missing turn numbers and ``illegal`` neighbours whose roles don't alternate.

    ``audit`` has a letter for each edit in order: keep (free), rerole to user or assistant
    (3), delete (4, a must for blank and duplicate turns), insert an empty user or assistant
    turn (3); a truncated turn that stays adds 3 to ``cost``.  Null roles and texts
    count as one space, and rows without an id are left out.  A conversation takes a task some
    hundred bytes a turn, whatever its texts.
    """
    on_executors(df.sparkSession)
    end, initial = F.rtrim("text", F.lit(WHITE)), F.left("role", F.lit(1))
    facts = _turns(df, id_col, turn_col, role_col, text_col).select(
        "id", "turn", "role", "same",
        F.when(end == "", BLANK).when(F.right(end, F.lit(1)).isin(".", "!", "?"), FINE)
        .otherwise(TRUNCATED).alias("fault"),
        F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2)
        .otherwise(OTHER).alias("initial"))
    again = F.row_number().over(Window.partitionBy("id", "same").orderBy("turn")) > 1
    facts = (facts.repartition("id").withColumn("again", again)
             .withColumn("fault", F.when(F.col("again") & (F.col("fault") != BLANK), DUPLICATE)
                         .otherwise(F.col("fault")))
             .sortWithinPartitions("id", "turn", "role", "same")
             .select("id", "turn", (F.col("initial") * 4 + F.col("fault")).alias("code")))
    return facts.mapInArrow(_found_edits, "id long, gaps long, blank long, duplicate long, "
                                          "truncated long, illegal long, cost long, audit string")


class Editor:
    """Applies a conversation's edits to its turns as they come."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state, self.place = audit, 0, NOTHING, 0

    def turn(self, role: str) -> str | None:
        """The role that a turn gets, none if it goes."""
        edit, self.at = self.audit[self.at], self.at + 1
        if edit == DELETE:
            return None
        self.state = FOLLOWING[self.state] if edit == REROLE else INITIALS.index(role[0]) + 1
        return ROLES[self.state] if edit == REROLE else role

    def inserted(self) -> Iterator[str]:
        """Roles of the turns to insert before the next one."""
        while self.audit[self.at:self.at + 1] == INSERT:
            self.at, self.state = self.at + 1, FOLLOWING[self.state]
            yield ROLES[self.state]


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A conversation's audit comes first, then its turns in order."""
    editor = Editor("")
    for batch in batches:
        out: dict[str, list] = {c: [] for c in REPAIRED.names}
        for doc, audit, role, text in zip(*(batch.column(c).to_pylist() for c in (
                "id", "audit", "role", "text")), strict=True):
            if audit is not None:
                editor = Editor(audit)
                turns = []
            else:
                new = editor.turn(role)
                turns = [] if new is None else [(new, text)]
            for new, said in [*turns, *((r, "") for r in editor.inserted())]:
                editor.place += 1
                for name, value in zip(REPAIRED.names, (doc, editor.place, new, said), strict=True):
                    out[name].append(value)
        yield record_batch(REPAIRED, **out)


def repair(df: DataFrame, edits: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
           role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``id, place, role, text``: the conversations after the edits of :func:`find_edits`.

    A conversation's rows lie in one partition, in order.  One that loses all its
    turns has none.
    """
    on_executors(df.sparkSession)
    turns = _turns(df, id_col, turn_col, role_col, text_col)
    return (edits.select("id", "audit").unionByName(turns, allowMissingColumns=True)
            .repartition("id").sortWithinPartitions("id", F.col("audit").desc_nulls_last(),
                                                    "turn", "role", "same")
            .select("id", "audit", "role", "text")
            .mapInArrow(_applied, "id long, place long, role string, text string"))


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_id, digest = None, None
    for batch in batches:
        out = []
        for doc, role, text in zip(*(batch.column(c).to_pylist() for c in ("id", "role", "text")),
                                   strict=True):
            if doc != open_id:
                if digest:
                    out.append({"id": open_id, "sha256": digest.hexdigest()})
                open_id, digest = doc, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_pylist(out, DIGEST)
    if digest:
        yield pa.RecordBatch.from_pylist([{"id": open_id, "sha256": digest.hexdigest()}], DIGEST)


def digests(repaired: DataFrame) -> DataFrame:
    """``id, sha256`` of each conversation's lines ``role:text``, taken straight from
    :func:`repair`, whose order within partitions it needs."""
    return repaired.mapInArrow(_digested, "id long, sha256 string")
