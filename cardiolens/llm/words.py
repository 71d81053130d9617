"""Words of whole Arrow columns of text, found and hashed with numpy.

Texts stay UTF-8 bytes. A word is a longest run of bytes of one class, so
every class here treats all non-ASCII bytes alike and never splits a code
point. Words get 64-bit hashes; a sequence of words is hashed from those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Everything but space and the control characters from tab to carriage return.
NOT_BLANK = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
#: Digits, lower-case letters and everything outside ASCII (capitals are folded first).
ALPHANUMERIC = np.array([0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])
FOLD = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)

_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BASE = 0xA0761D6478BD642F
#: The bits that hold the first 0 to 8 bytes of a little-endian word.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MULTIPLY
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """The words of a batch of texts: byte positions, hashes and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one entry more than texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def sequences(self, n: int) -> np.ndarray:
        """The hash of every ``n`` consecutive words, over the whole batch, across texts too."""
        return sequence_hashes(self.hashes, n)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and text of every window of ``n`` words that lies within one text."""
        fits = np.maximum(self.counts - n + 1, 0)
        text = np.repeat(np.arange(len(fits)), fits)
        begin = np.cumsum(fits) - fits
        return np.arange(len(text)) - begin[text] + self.first[text], text


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` hashes, by doubling: a run is two halves and perhaps one more."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    run, size = hashes, 1
    for bit in bin(n)[3:]:
        run = run[: len(run) - size] * np.uint64(pow(_BASE, size, 1 << 64)) + run[size:]
        size *= 2
        if bit == "1":
            run = run[: len(run) - 1] * np.uint64(_BASE) + hashes[size : size + len(run) - 1]
            size += 1
    return mixed(run + np.uint64(n))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offsets between them. Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, texts: str = "text", most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about ``most_bytes`` of text, so that long texts don't add up; at least one run."""
    sizes = pc.fill_null(pc.binary_length(batch.column(texts)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    run = np.cumsum(sizes) // most_bytes
    begin = np.flatnonzero(np.append(True, run[1:] != run[:-1])) if len(run) else np.zeros(1, np.int64)
    for a, b in zip(begin.tolist(), [*begin[1:].tolist(), batch.num_rows], strict=True):
        yield batch.slice(a, b - a)


def find_words(texts: pa.Array, kind: np.ndarray, fold: bool) -> Words:
    """Words whose bytes are all of ``kind``; with ``fold``, after lower-casing A to Z."""
    data, offsets = text_bytes(texts)
    if fold:
        data = FOLD[data]
    edge = np.zeros(len(data) + 1, np.int8)
    inside = kind[data].view(np.int8)
    edge[:-1] = inside
    edge[1:] -= inside
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    # A word that reaches into the next text is two words.
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[(inside[cuts - 1] == 1) & (inside[cuts] == 1)] if len(cuts) else cuts
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return Words(data, starts, ends, _hashes(data, starts, ends - starts), np.searchsorted(starts, offsets))


def _hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Eight bytes at a time; words that end drop out."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    at = np.ndarray(len(data) + 1, np.dtype("<u8"), padded, strides=(1,))
    out = (at[starts] & _KEEP[np.minimum(lengths, 8)]) * _MULTIPLY + lengths.astype(np.uint64)
    out = mixed(out)
    longer, done = np.flatnonzero(lengths > 8), 8
    while len(longer):
        part = at[starts[longer] + done] & _KEEP[np.minimum(lengths[longer] - done, 8)]
        out[longer] = mixed(out[longer] * _MULTIPLY + part)
        done += 8
        longer = longer[lengths[longer] > done]
    return out
