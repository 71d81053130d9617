"""Conversations brought into order with the fewest changes.

A well-formed conversation is empty, or a user and an assistant take turns
after at most one system message. As a grammar over the first letters of
roles::

    talk -> pair | system pair | talk pair        pair -> user assistant

Turns are read by a generalised LR parser. Each turn may be kept, given
another role or deleted, and turns may be inserted before it; every way that
the grammar allows leads to a parser stack. Stacks share what lies below
their top, and equal ones merge into the cheapest: at equal cost, the one
whose edits come first in the alphabet. So a few stacks are enough for a
conversation of any length.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The parser's tables; talk may end in the states ENDS.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (4, "u"): 2, (2, "a"): 6}
REDUCE = {6: ("pair", 2), 3: ("talk", 1), 5: ("talk", 2), 7: ("talk", 2)}
GOTO = {(0, "pair"): 3, (1, "pair"): 5, (4, "pair"): 7, (0, "talk"): 4}
ENDS = (0, 4)
START = (0, None)

ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
#: Two inserted turns lead from any stack to any other that inserting can reach.
MOST_INSERTS = 2
#: Turns of a conversation beyond this size wait on disk until all are read.
HELD_BYTES = 32 << 20
BATCH_BYTES, BATCH_ROWS = 4 << 20, 4096

BLANKS = " \t\n\v\f\r"
EDITS = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}
_REPAIRED = pa.schema(
    [("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("given_role", pa.string()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string()), ("cost", pa.int64())]
)
REPAIRED = "conv_id long, place long, edit string, turn long, given_role string, role string, text string, fault string, cost long"
_REPORT = pa.schema(
    [("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())]
)
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


@lru_cache
def advance(stack: tuple, letter: str) -> tuple | None:
    """The stack after a role: shift it, then reduce as far as possible. None if the grammar has no such turn here."""
    state = SHIFT.get((stack[0], letter))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        name, length = REDUCE[stack[0]]
        for _ in range(length):
            stack = stack[1]
        stack = (GOTO[stack[0], name], stack)
    return stack


@lru_cache
def made_up(stack: tuple) -> tuple[str, tuple]:
    """The role, as a letter, that a turn must take after ``stack`` if it can't be a system message, and the stack after it."""
    return next((letter, after) for letter in ROLES if (after := advance(stack, letter)))


@lru_cache
def inserted(stack: tuple) -> list[tuple[int, str, tuple]]:
    """Stacks after up to MOST_INSERTS inserted turns: cost, edits, stack."""
    found = [(0, "", stack)]
    for _ in range(MOST_INSERTS):
        cost, edits, last = found[-1]
        found.append((cost + INSERT, edits + "I", made_up(last)[1]))
    return found


@lru_cache(maxsize=4096)
def moves(stack: tuple, letter: str, fault: str | None) -> list[tuple[int, str, tuple]]:
    """What can become of a turn after ``stack``: cost, edits, stack after it. Nothing is inserted before a deleted turn, since after it is as good."""
    found = [(DELETE, "D", stack)]
    if fault in ("blank", "duplicate"):
        return found
    extra = KEEP_TRUNCATED if fault else 0
    for cost, edits, then in inserted(stack):
        if kept := advance(then, letter):
            found.append((cost + extra, edits + "K", kept))
        found.append((cost + extra + REROLE, edits + "R", made_up(then)[1]))
    return found


class Repair:
    """The live stacks of one conversation, in the alphabetical order of their edits so far.

    All of them have read the same turns and none ends in an insertion, so no
    one's edits begin with all of another's: their order stays as it is,
    whatever follows.
    """

    def __init__(self) -> None:
        self.heads: list[tuple[tuple, int, tuple | None]] = [(START, 0, None)]

    def read(self, letter: str, fault: str | None) -> None:
        best: dict[tuple, tuple] = {}
        for order, (stack, cost, trail) in enumerate(self.heads):
            for more, edits, then in moves(stack, letter, fault):
                found = (cost + more, order, edits)
                if then not in best or found < best[then][0]:
                    best[then] = (found, trail)
        ranked = sorted(best.items(), key=lambda head: head[1][0][1:])
        self.heads = [(stack, cost, (trail, edits)) for stack, ((cost, _, edits), trail) in ranked]

    def edits(self) -> str:
        """The cheapest edits that end in a well-formed conversation."""
        ends = [(cost + more, order, edits, trail) for order, (stack, cost, trail) in enumerate(self.heads) for more, edits, then in inserted(stack) if then[0] in ENDS]
        _, _, last, trail = min(ends, key=itemgetter(0, 1, 2))
        parts = [last]
        while trail:
            trail, edits = trail
            parts.append(edits)
        return "".join(reversed(parts))


def fault_of(role: str, text: str, seen: set[bytes]) -> str | None:
    """A turn's first fault; ``seen`` has the digests of the turns before it."""
    said = text.rstrip(BLANKS)
    if not said:
        return "blank"
    digest = hashlib.blake2b(f"{len(role)} {role}{text}".encode(), digest_size=12).digest()
    if digest in seen:
        return "duplicate"
    seen.add(digest)
    return None if said[-1] in ".!?" else "truncated"


def _in_batches(rows: Iterable[dict], schema: pa.Schema, text: str) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[text])
        if len(held) >= BATCH_ROWS or size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _repaired_rows(conv_id: int | None, turns: Iterator[dict]) -> Iterator[dict]:
    repair, seen = Repair(), set()
    with SpooledTemporaryFile(HELD_BYTES) as held:
        for x in turns:
            turn = (x["turn"], x["role"] or "", x["text"] or "")
            fault = fault_of(*turn[1:], seen)
            repair.read(turn[1][:1], fault)
            pickle.dump((*turn, fault), held)
        held.seek(0)
        stack = START
        for place, edit in enumerate(repair.edits()):
            turn, given, text, fault = (None, None, "", None) if edit == "I" else pickle.load(held)
            role, cost = given, 0
            if edit == "D":
                cost = DELETE
            else:
                if edit == "K":
                    stack = advance(stack, given[:1])
                else:
                    letter, stack = made_up(stack)
                    role, cost = ROLES[letter], INSERT if edit == "I" else REROLE
                cost += KEEP_TRUNCATED if fault else 0
            yield dict(conv_id=conv_id, place=place, edit=EDITS[edit], turn=turn, given_role=given, role=role, text=text, fault=fault, cost=cost)


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversations = groupby(_rows(batches), key=itemgetter("conv_id"))
    return _in_batches((row for conv_id, turns in conversations for row in _repaired_rows(conv_id, turns)), _REPAIRED, "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that bring the conversations of ``turns`` (conv_id, turn, role, text) into order.

    Returns one row per edit: conv_id, place (its number in the
    conversation), edit (keep, rerole, delete or insert), turn, given_role,
    role, text, fault and cost. Without the deleted ones, the rows of a
    conversation in order of place are the repaired conversation.

    Faults are ``blank`` (nothing but white space), ``duplicate`` (role and
    text stood in an earlier turn) and ``truncated`` (the last word doesn't end
    in a full stop, exclamation or question mark). Blank turns and duplicates
    are always deleted; truncated ones cost more when they stay.

    Null turns come first, equal turns follow by role and text. Null roles
    and texts are empty, and a turn with an empty role can't stay as it is. Rows without conv_id form one conversation. An empty
    table gives an empty result, and other columns are ignored. Turns stream
    through a task, which keeps about 200 bytes for each turn of the
    conversation at hand; longer texts wait on the executor's disk.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repaired, REPAIRED)


def _report_row(conv_id: int | None, rows: Iterator[dict]) -> dict:
    report = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
    numbers: list[int] = []  # the first turn number, the last, and how many there are
    audit, digest, before, line_feed = [], hashlib.sha256(), None, ""
    for x in rows:
        audit.append(x["edit"][0].upper())
        report["cost"] += x["cost"]
        if x["fault"]:
            report[x["fault"]] += 1
        if x["edit"] != "insert":
            letter = x["given_role"][:1]
            report["illegal"] += before is not None and before + letter not in ("su", "ua", "au")
            before, turn = letter, x["turn"]
            if turn is not None and (not numbers or turn != numbers[1]):
                numbers = [numbers[0], turn, numbers[2] + 1] if numbers else [turn, turn, 1]
        if x["edit"] != "delete":
            digest.update(f"{line_feed}{x['role']}:{x['text']}".encode())
            line_feed = "\n"
    gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
    return report | dict(conv_id=conv_id, gaps=gaps, audit="".join(audit), repaired_sha256=digest.hexdigest())


def _reported(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversations = groupby(_rows(batches), key=itemgetter("conv_id"))
    return _in_batches((_report_row(*x) for x in conversations), _REPORT, "audit")


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it and what the repair did.

    Returns conv_id, gaps (missing turn numbers), blank, duplicate and
    truncated (turns by fault), illegal (neighbouring turns that the grammar
    doesn't allow), cost, audit (the first letters of all edits) and
    repaired_sha256, a digest of the repaired conversation's lines of role,
    colon and text. ``repaired`` must come straight from
    ``repair_conversations``, whose partitions hold the edits in order.
    """
    return repaired.mapInArrow(_reported, REPORT)
