"""Token files: the ids of many documents in a row, with a compact index of where each begins.

A file table holds shards of a few million ids. A shard is one row:

- ``shard``: shards sorted by this number follow each other in document order;
- ``n_docs``, ``n_tokens``, ``width``: bytes of an id (2 or 4);
- ``ids``: the little-endian ids of all its documents, each with an end id;
- ``low_bits``, ``low``, ``high``: the documents' end positions in Elias-Fano
  code, about 2 + log2(ids per document) bits each instead of 64;
- ``doc_ids``: the documents' own ids, in order.

Spark's Parquet writer commits the shards, so a lost executor leaves no half
file, and any store that Spark can write to will do.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardiolens.llm.storage import saved

#: Ids in a shard, about; a longer document gets a shard of its own.
SHARD_TOKENS = 4_000_000
#: Pieces of text whose ids a task remembers.
CACHE_PIECES = 500_000
END_ID = 2
#: How byte-level vocabularies write a space.
SPACE, NO_BREAK_SPACE = "\u0120", "\u00c2\u0142"

_SHARD = pa.schema(
    [
        ("shard", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int32()), ("ids", pa.binary()),
        ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
    ]
)
SHARD_COLUMNS = "shard long, n_docs long, n_tokens long, width int, ids binary, low_bits int, low binary, high binary, doc_ids array<long>"


class EliasFano:
    """A rising sequence of numbers in near-minimal space.

    The low bits of each number are stored as they are. The high parts are
    stored in unary: number ``i`` sets bit ``high + i``. ``select`` finds the
    ``i``-th set bit from counts of the bits in each byte.
    """

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes) -> None:
        self.n, self.low_bits, self.low, self.high = n, low_bits, np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self._ones_before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        ones = np.zeros((top >> low_bits) + n + 1, np.uint8)
        ones[(values >> low_bits) + np.arange(n)] = 1
        low = (values[:, None] >> np.arange(low_bits)) & 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(), np.packbits(ones, bitorder="little").tobytes())

    def select(self, i: np.ndarray) -> np.ndarray:
        """The numbers at positions ``i``."""
        i = np.asarray(i, np.int64)
        byte = np.searchsorted(self._ones_before, i, side="right") - 1
        ones = np.cumsum(np.unpackbits(self.high[byte][:, None], axis=1, bitorder="little"), axis=1)
        bit = np.argmax(ones > (i - self._ones_before[byte])[:, None], axis=1)
        at = i[:, None] * self.low_bits + np.arange(self.low_bits)
        low = ((self.low[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(np.int64) << np.arange(self.low_bits)
        return ((byte * 8 + bit - i) << self.low_bits) + low.sum(axis=1, dtype=np.int64)


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct piece of text once.

    Such a tokenizer starts a new token at every single space, so the pieces
    between them can be encoded on their own. Texts with several spaces in a
    row, no-break spaces included, or with a token that was added to the
    vocabulary, like ``<|endoftext|>``, go through the tokenizer whole.
    """

    def __init__(self, tokenizer_file: str, most: int = CACHE_PIECES) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.most = most
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins[[i for token, i in vocabulary.items() if token[0] == SPACE]] = True
        self.splits = not any(SPACE in token.lstrip(SPACE).replace(NO_BREAK_SPACE + SPACE, "") for token in vocabulary)
        self._clear()

    def _clear(self) -> None:
        encoder = self

        class Pieces(dict):
            def __missing__(self, piece: str) -> int:
                self[piece] = at = len(encoder.lengths) + len(encoder.new)
                encoder.new.append(piece)
                return at

        self.pieces, self.new, self.lengths, self.ids = Pieces(), [], np.zeros(0, np.int64), np.zeros(0, np.uint32)
        self._learn()

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self) -> None:
        """Encode the pieces that were met for the first time, many in one text."""
        new, self.new = self.new, []
        ids, lengths = [self.ids], [self.lengths]
        for i in range(0, len(new), 100):
            part = new[i : i + 100]
            [found] = self._ids(["".join(" " + x for x in part)])
            starts = np.flatnonzero(self.begins[found])
            if len(starts) == len(part) and "" not in part:
                ids.append(found)
                lengths.append(np.diff(np.append(starts, len(found))))
            else:
                one_by_one = self._ids([" " + x for x in part])
                ids += one_by_one
                lengths.append(np.array([len(x) for x in one_by_one]))
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each with ``end_id``, and the number of ids per text."""
        if len(self.pieces) > self.most:
            self._clear()
        whole = ["  ", "\u00a0 ", *self.added]
        parts = [x.split(" ") if self.splits and not any(w in x for w in whole) else [x] for x in texts]
        heads = self._ids([x[0] for x in parts])
        codes = [np.fromiter(map(self.pieces.__getitem__, x[1:]), np.int64, len(x) - 1) for x in parts]
        self._learn()
        begin, end = np.cumsum(self.lengths) - self.lengths, np.array([end_id], np.uint32)
        ids = []
        for head, at in zip(heads, codes, strict=True):
            length = self.lengths[at]
            stops = np.cumsum(length)
            tail = self.ids[np.repeat(begin[at] - (stops - length), length) + np.arange(stops[-1] if len(at) else 0)]
            ids.append(np.concatenate([head, tail, end]))
        return np.concatenate(ids), np.array([len(x) for x in ids])


@functools.cache
def _encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder per worker process, so that its tasks share the known pieces."""
    return PieceEncoder(tokenizer_file)


def _shards(batches: Iterable[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, number = _encoder(tokenizer_file), TaskContext.get().partitionId() << 32
    width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    waiting: list[tuple[np.ndarray, np.ndarray, list]] = []

    def shard() -> pa.RecordBatch:
        nonlocal number
        lengths = np.concatenate([x[1] for x in waiting])
        index = EliasFano.encode(np.cumsum(lengths))
        ids = b"".join(x[0].tobytes() for x in waiting)
        row = [number, len(lengths), int(lengths.sum()), width, ids, index.low_bits, index.low.tobytes(), index.high.tobytes(), [d for x in waiting for d in x[2]]]
        number += 1
        waiting.clear()
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _SHARD, strict=True)], schema=_SHARD)

    for batch in batches:
        doc_ids, texts = batch.column(0).to_pylist(), batch.column(1)
        for i in range(0, len(doc_ids), 256):
            ids, lengths = encoder.encode([x or "" for x in texts.slice(i, 256).to_pylist()], end_id)
            waiting.append((ids.astype(f"<u{width}"), lengths, doc_ids[i : i + 256]))
            if sum(len(x[0]) for x in waiting) >= SHARD_TOKENS:
                yield shard()
    if waiting:
        yield shard()


def token_shards(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """The shards of ``docs`` (doc_id, text), sorted by doc_id, null first.

    Every row of ``docs`` gives one document: a null or empty text is just
    the end id, rows with the same doc_id follow each other. An empty table
    gives no shards. Other columns are ignored.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(lambda batches: _shards(batches, tokenizer_file, end_id), SHARD_COLUMNS)


def shard_documents(shard: dict) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a shard and where in them each document ends."""
    ends = EliasFano(shard["n_docs"], shard["low_bits"], shard["low"], shard["high"]).select(np.arange(shard["n_docs"]))
    return np.frombuffer(shard["ids"], f"<u{shard['width']}"), ends


def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            ids, ends = shard_documents(shard)
            starts = np.concatenate([[0], ends[:-1]])
            crcs = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard["doc_ids"], pa.int64()), pa.array(starts + shard["ahead"]), pa.array(ends - starts), pa.array(crcs, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_index(shards: DataFrame) -> DataFrame:
    """Per document of a file table: doc_id, start (ids of all documents before it), n_tokens and the checksum of its ids."""
    # One row per few million ids goes through this window.
    ahead = shards.select("shard", F.coalesce(F.sum("n_tokens").over(W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("ahead"))
    return shards.join(ahead, "shard").select("ahead", *shards.columns).mapInArrow(_index, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_and_index(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` as token files and return the index read back from them."""
    return read_index(saved(token_shards(docs, tokenizer_file or tokenizer_path()), "token-files", batch_rows=512))


def write_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and return where each one lies in them."""
    return write_and_index(spark.read.parquet(f"{sf_dir}/documents.parquet"))
