"""Remove passages that already stand earlier in the corpus.

A window is a fixed number of consecutive words. Windows with the same words
must meet to be compared, but sending each one would repeat every word many
times. So each window goes where its minimiser, the smallest hash of a few
consecutive words in it, belongs: neighbouring windows mostly share it and
travel as one packed string of words. There they are sorted and compared
exactly, and every window that isn't the first of its kind is reported back.

Common phrases, as in tables or logs, would gather too many windows in one
place. Those go on to where the smallest hash of more words in them belongs,
and if that is common too, to a place for each sequence of a whole window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.storage import saved
from cardiolens.llm.words import NOT_BLANK, find_words, sequence_hashes, slices

WINDOW = 20
#: Words of a minimiser.
MINIMISER = 3
#: Words of the minimisers that split up windows with a common shorter one.
LONGER_MINIMISERS = (10, WINDOW)
#: Windows that may share a minimiser before they are split up.
COMMON = 2_000_000
NO_ID = -(1 << 63)


PACKED = "minimiser long, doc_id long, start long, end long, words binary"


def _minimisers(hashes: np.ndarray, of_words: int) -> np.ndarray:
    """The smallest hash of ``of_words`` words within each window, by doubling."""
    low, size, width = sequence_hashes(hashes, of_words), 1, WINDOW - of_words + 1
    while size < width:
        step = min(size, width - size)
        low = np.minimum(low[: len(low) - step], low[step:])
        size += step
    return low


def _earlier(kind: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether a window of the same kind starts earlier; rows come sorted by document and start within a kind."""
    order = np.argsort(kind, kind="stable")
    kind, doc, start = kind[order], doc[order], start[order]
    new = np.ones(len(kind), bool)
    new[1:] = kind[1:] != kind[:-1]
    begin = np.flatnonzero(new)
    of = np.cumsum(new) - 1
    out = np.empty(len(kind), bool)
    out[order] = (doc != doc[begin][of]) | (start != start[begin][of])
    return out


def _spans(doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Repeated windows as spans of covered words; overlapping neighbours are joined."""
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + WINDOW) | (start[1:] < start[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1 if len(doc) else first
    empty = pa.nulls(len(first), pa.int64()), pa.nulls(len(first), pa.binary())
    return pa.RecordBatch.from_arrays([empty[0], pa.array(doc[first]), pa.array(start[first]), pa.array(start[last] + WINDOW if len(doc) else first), empty[1]], names=["minimiser", "doc_id", "start", "end", "words"])


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one minimiser, as packed words; repeats within the batch are reported at once and stay."""
    for batch in (part for whole in batches for part in slices(whole)):
        batch = batch.take(pc.sort_indices(batch.column("doc_id")))
        words = find_words(batch.column("text"), NOT_BLANK, fold=False)
        at, text = words.windows(WINDOW)
        if not len(at):
            continue
        doc, start = batch.column("doc_id").to_numpy()[text], at - words.first[text]
        short = (words.hashes >> np.uint64(32)).astype("<u4")
        repeated = _earlier(_kinds(short)[at], doc, start)
        yield _spans(doc[repeated], start[repeated])
        yield _runs(short, at[~repeated], text[~repeated], doc[~repeated], start[~repeated], MINIMISER)


def _runs(short: np.ndarray, at: np.ndarray, text: np.ndarray, doc: np.ndarray, start: np.ndarray, of_words: int) -> pa.RecordBatch:
    """The windows that begin ``at`` places in the words ``short``, neighbours of one ``text`` with one minimiser packed together."""
    lowest = _minimisers(short.astype(np.uint64), of_words)[at]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (text[1:] != text[:-1]) | (lowest[1:] != lowest[:-1])
    first = np.flatnonzero(new)
    lengths = np.diff(np.append(first, len(at))) + WINDOW - 1 if len(at) else first
    ends = np.cumsum(lengths)
    pieces = short[np.repeat(at[first] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
    offsets = pa.py_buffer(np.append(0, ends * 4).astype(np.int32))
    packed = pa.Array.from_buffers(pa.binary(), len(first), [None, offsets, pa.py_buffer(pieces)])
    return pa.RecordBatch.from_arrays(
        [pa.array(lowest[first].view(np.int64)), pa.array(doc[first]), pa.array(start[first]), pa.nulls(len(first), pa.int64()), packed],
        names=["minimiser", "doc_id", "start", "end", "words"],
    )


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all rows, and for each window its place among them, its row, document and start."""
    lengths = np.array([len(x.as_buffer()) // 4 for x in batch.column("words")], np.int64)
    short = np.frombuffer(b"".join(x.as_buffer() for x in batch.column("words")), "<u4")
    count = lengths - WINDOW + 1
    row = np.repeat(np.arange(len(count)), count)
    step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(np.cumsum(lengths) - lengths, count) + step
    return short, at, row, batch.column("doc_id").to_numpy()[row], batch.column("start").to_numpy()[row] + step


def _split_up(packed: DataFrame, common: int) -> DataFrame:
    """``packed`` with windows whose minimiser more than ``common`` windows share under a longer one.

    Texts are packed again after the count, which takes less than storing all windows would.
    """
    settled = []
    for of_words in LONGER_MINIMISERS:
        windows = F.sum(F.octet_length("words") / 4 - (WINDOW - 1))
        crowded = saved(packed.groupBy("minimiser").agg(windows.alias("windows")).where(F.col("windows") > common).select("minimiser"), "common-minimisers")
        if crowded.isEmpty():
            break

        def again(batches: Iterable[pa.RecordBatch], of_words: int = of_words) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    yield _runs(*_unpacked(batch), of_words)

        settled.append(packed.join(crowded, "minimiser", "left_anti").select(*packed.columns))
        packed = saved(packed.join(crowded, "minimiser", "left_semi").select(*packed.columns).mapInArrow(again, PACKED), "split-windows")
    for part in settled:
        packed = packed.union(part)
    return packed


def _kinds(short: np.ndarray) -> np.ndarray:
    return sequence_hashes(short.astype(np.uint64), WINDOW)


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated windows. Rows come sorted by minimiser, document and start."""
    held: tuple[int, np.ndarray, np.ndarray, np.ndarray] | None = None  # the last minimiser, and the first window of each kind there
    for batch in batches:
        minimiser = batch.column("minimiser").to_numpy()
        short, at, row, doc, start = _unpacked(batch)
        kind = _kinds(short)[at]
        before = 0
        if held and held[0] == minimiser[0]:
            before = len(held[1])
            kind, doc, start = np.concatenate([held[1], kind]), np.concatenate([held[2], doc]), np.concatenate([held[3], start])
        repeated = _earlier(kind, doc, start)
        repeated[:before] = False
        yield _spans(doc[repeated], start[repeated]).select(["doc_id", "start", "end"])
        tail = np.concatenate([np.full(before, minimiser[0] == minimiser[-1]), minimiser[row] == minimiser[-1]])
        kinds, one_each = np.unique(kind[tail], return_index=True)
        held = (minimiser[-1], kinds, doc[tail][one_each], start[tail][one_each])


def repeated_spans(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """Per doc_id of ``docs`` the words covered by windows that start earlier elsewhere, as spans (start, end)."""
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    packed = _split_up(texts.mapInArrow(_packed, PACKED), common)
    # Spans that were found on the way travel along, spread over all partitions.
    bucket = F.coalesce("minimiser", F.xxhash64("doc_id", "start"))
    met = packed.repartition(bucket).sortWithinPartitions("minimiser", "doc_id", "start")

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def windows() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                known = batch.column("minimiser").is_valid()
                ready.append(batch.filter(pc.invert(known)).select(["doc_id", "start", "end"]))
                if (rest := batch.filter(known)).num_rows:
                    yield rest

        ready: list[pa.RecordBatch] = []
        for found in _compared(windows()):
            yield from ready
            ready.clear()
            yield found
        yield from ready

    spans = met.mapInArrow(compared, "doc_id long, start long, end long")
    return spans.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))


def without_repeats(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """``docs`` (doc_id, text) without the words of repeated windows.

    A word goes if a window of ``WINDOW`` words covers it whose words also
    start earlier: in a document with a smaller doc_id, or further up in the
    same one. Windows are judged on the input. Returns doc_id, n_words,
    n_removed and kept: the other words, joined by single spaces.

    A null text has no words. A null doc_id comes before all others. Rows
    with the same doc_id count as one place: they don't repeat each other
    where the same words start at the same position. Other columns are ignored.
    Windows are split up where more than ``common`` share a minimiser.
    """
    spans = saved(repeated_spans(docs, common), "repeated-passages").select(F.col("doc_id").alias("of"), "spans")
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    # The passages grow with the texts, so they are never broadcast; hashing them spares sorting whole texts.
    joined = rows.join(spans.hint("shuffle_hash"), F.coalesce("doc_id", F.lit(NO_ID)) == F.col("of"), "left")
    return joined.select("doc_id", "text", "spans.start", "spans.end").mapInArrow(_kept, "doc_id long, n_words long, n_removed long, kept string")


def _kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = find_words(part.column("text"), NOT_BLANK, fold=False)
            whole = words.data.tobytes()
            removed, kept = [], []
            for k, (starts, ends) in enumerate(zip(part.column("start").to_pylist(), part.column("end").to_pylist(), strict=True)):
                a, b = words.first[k], words.first[k + 1]
                cover = np.zeros(b - a + 1, np.int64)
                np.add.at(cover, np.minimum(starts or [], b - a).astype(np.int64), 1)
                np.add.at(cover, np.minimum(ends or [], b - a).astype(np.int64), -1)
                stays = np.flatnonzero(np.cumsum(cover[:-1]) == 0) + a
                removed.append(b - a - len(stays))
                kept.append(b" ".join([whole[x:y] for x, y in zip(words.starts[stays].tolist(), words.ends[stays].tolist(), strict=True)]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(words.counts), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document how many words repeat earlier passages, and a digest of the others."""
    kept = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
