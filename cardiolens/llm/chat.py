"""Conversations as training text, put together column by column.

Every turn becomes ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed. Control strings inside roles and texts get a
backslash after their first character, so that none survives, and
backslashes are doubled, so that the original can be read back.

The lengths of all pieces of a batch are known before any byte is copied:
their running sum says where each piece goes, and headers and texts are
scattered into one buffer that then serves as an Arrow column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.words import text_bytes

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Strings that chat models read as marks, of this template and of others.
CONTROL = (OPEN, CLOSE, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: Only what this role says counts for the loss.
LEARNED_ROLE = "assistant"
#: A conversation with more turns than this comes in several parts.
PART_TURNS = 10_000

PARTS = "conv_id long, part long, n_turns long, formatted string, loss array<long>"
_PARTS = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.string()), ("loss", pa.list_(pa.int64()))])
_CONTROL = "(" + "|".join(sorted({re.escape(c[0]) for c in CONTROL})) + ")(" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")"
_TURN = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*?)" + re.escape(CLOSE) + r"\n", re.DOTALL)


def escaped(texts: pa.Array) -> pa.Array:
    """Texts without control strings; null becomes empty."""
    doubled = pc.replace_substring(pc.fill_null(texts, ""), "\\", "\\\\")
    return pc.replace_substring_regex(doubled, _CONTROL, r"\1\\\2")


def escaped_roles(roles: pa.Array) -> pa.Array:
    """Roles stay on one line as well."""
    return pc.replace_substring(escaped(roles), "\n", "\\n")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all turns in a row, and where the pieces of each turn begin (opening, role, line feed, text, closing)."""
    constants = {0: f"{OPEN}".encode(), 2: b"\n", 4: f"{CLOSE}\n".encode()}
    columns = {1: text_bytes(escaped_roles(roles)), 3: text_bytes(escaped(texts))}
    lengths = np.empty((len(roles), 5), np.int64)
    for k, piece in constants.items():
        lengths[:, k] = len(piece)
    for k, (_, offsets) in columns.items():
        lengths[:, k] = np.diff(offsets)
    ends = np.cumsum(lengths)
    starts = (ends - lengths.ravel()).reshape(lengths.shape)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    for k, piece in constants.items():
        out[starts[:, k][:, None] + np.arange(len(piece))] = np.frombuffer(piece, np.uint8)
    for k, (data, offsets) in columns.items():
        out[np.repeat(starts[:, k] - offsets[:-1], lengths[:, k]) + np.arange(len(data))] = data
    return out, starts


def _formatted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: pa.Table | None = None
    last: tuple[int | None, int] | None = None  # the conversation that was cut, and its next part

    def parts(rows: pa.Table) -> pa.RecordBatch:
        nonlocal last
        rows = rows.combine_chunks()
        conv, roles = rows["conv_id"].to_pylist(), rows["role"].combine_chunks()
        first = np.array([i for i, x in enumerate(conv) if i == 0 or x != conv[i - 1]], np.int64)
        data, starts = assemble(roles, rows["text"].combine_chunks())
        begin = starts[first, 0]
        # Positions in code points, from the start of the part.
        letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        of = np.searchsorted(first, np.arange(len(conv)), side="right") - 1
        spans = letters[starts[:, 3:5]] - letters[begin[of]][:, None]
        learned = pc.fill_null(pc.equal(roles, LEARNED_ROLE), False).to_numpy(zero_copy_only=False)
        loss = np.bincount(of[learned], minlength=len(first)) * 2
        number = np.zeros(len(first), np.int64)
        if last and last[0] == conv[0]:
            number[0] = last[1]
        last = (conv[-1], int(number[-1]) + 1)
        offsets = np.append(begin, len(data)).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([conv[i] for i in first], pa.int64()), pa.array(number), pa.array(np.diff(np.append(first, len(conv)))),
                pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data)),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(loss)]), pa.int32()), pa.array(spans[learned].ravel())),
            ],
            schema=_PARTS,
        )

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        if not rows.num_rows:
            continue
        conv = rows["conv_id"].to_pylist()
        cut = len(conv) - 1
        while cut > 0 and conv[cut - 1] == conv[-1]:
            cut -= 1
        if len(conv) - cut >= PART_TURNS:
            cut = len(conv)
        if cut:
            yield parts(rows.slice(0, cut))
        held = rows.slice(cut) if cut < len(conv) else None
    if held is not None:
        yield parts(held)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Training text of ``turns`` (conv_id, turn, role, text), sorted by turn.

    Returns conv_id, part, n_turns, formatted and loss: the texts of the
    assistant as start, end, start, end, ... in code points of ``formatted``.
    A conversation is one row unless it has over ``PART_TURNS`` turns; its
    parts then follow each other in one partition, and joined they are the
    whole text. Rows stream through a task, however long a conversation is.

    Null turns come first, equal turns follow by role and text, and repeated
    rows stay. Null roles and texts are empty. Rows without conv_id form one
    conversation. An empty table gives an empty result.
    """
    rows = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.select("conv_id", "role", "text").mapInArrow(_formatted, PARTS)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The roles and texts that were formatted."""
    for turn in _TURN.finditer(formatted):
        yield unescaped(turn[1]), unescaped(turn[2])


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    now: list = []

    def row() -> pa.RecordBatch:
        conv, n, turns, chars, loss, size = now
        values = [conv, n, turns.hexdigest(), chars, loss.hexdigest(), size]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds, strict=True)], names=names)

    for batch in batches:
        done = []
        for x in batch.to_pylist():
            if x["part"] == 0:
                done += [row()] if now else []
                now = [x["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in read_turns(x["formatted"]):
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
            for a, b in zip(x["loss"][::2], x["loss"][1::2], strict=True):
                said = unescaped(x["formatted"][a:b])
                now[3] += len(said)
                now[4].update(said.encode())
            now[5] += len(x["formatted"])
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if now:
        yield row()


def digest_conversations(parts: DataFrame) -> DataFrame:
    """What formatted conversations say when they are read back, as one row of digests each.

    ``parts`` must come straight from ``format_conversations``, whose
    partitions hold the parts of a conversation in order.
    """
    return parts.mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
