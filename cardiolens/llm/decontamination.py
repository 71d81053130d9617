"""Find benchmark passages in documents with a multi-pattern search over words.

The patterns are all windows of ten words of the benchmark's items. The
search follows Wu and Manber with words as letters: a shift table tells, for
the last two words of the current position, how far the search can jump
without missing a pattern. Where it can't jump, a hash of the last four words
picks the patterns that could end there, and these are compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.storage import saved
from cardiolens.llm.words import ALPHANUMERIC, find_words, slices

WINDOW = 10
#: Items searched for in one pass over the documents; a larger benchmark takes several.
ITEMS_PER_PASS = 50_000
#: Positions of a document that one lane of the search covers.
LANE = 1024
#: Words that the shift table looks at, and words that pick the patterns to compare.
BLOCK, SUFFIX = 2, 4
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

STATE = "n_words long, hits array<long>, items array<long>"
_STATE = [("n_words", pa.int64()), ("hits", pa.list_(pa.int64())), ("items", pa.list_(pa.int64()))]


class Patterns:
    """Patterns of ``n`` words each, with their shift table and suffix buckets."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, n: int, items: np.ndarray) -> None:
        """``words``: hashes of all items' words; ``starts``: where each pattern begins in them; ``items``: the item it belongs to."""
        self.n, self.words = n, words
        self.block, self.suffix = min(BLOCK, n), min(SUFFIX, n)
        keys = self._key(words, starts + n - 1, self.suffix)
        order = np.argsort(keys, kind="stable")
        self.starts, self.items, self.keys = starts[order], items[order], keys[order]
        # Sparse enough that most slots allow the longest jump, however many patterns there are.
        self.unused_bits = np.uint64(64 - max(16, int(len(starts) * n).bit_length() + 1))
        self.shift = np.full(1 << (64 - int(self.unused_bits)), n - self.block + 1, np.int8)
        for end in range(self.block - 1, n):
            np.minimum.at(self.shift, self._slot(words, starts + end), np.int8(n - 1 - end))

    @staticmethod
    def _key(words: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
        """A hash of the ``n`` words up to each of ``ends``."""
        key = np.zeros(len(ends), np.uint64)
        for i in range(n):
            key = (key ^ words[ends - i]) * _FACTOR
            key ^= key >> np.uint64(32)
        return key * _FACTOR

    def _slot(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._key(words, ends, self.block) >> self.unused_bits).astype(np.int64)

    def search(self, text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences in the texts ``text[begin:end]``: where they start, and the pattern.

        All lanes move at once; each covers up to ``LANE`` end positions of one text.
        """
        room = end - begin - self.n + 1
        lanes = np.maximum(-(-room // LANE), 0)
        of = np.repeat(np.arange(len(begin)), lanes)
        at = begin[of] + self.n - 1 + LANE * (np.arange(len(of)) - np.repeat(np.cumsum(lanes) - lanes, lanes))
        stop = np.minimum(at + LANE, end[of])
        found: list[tuple[np.ndarray, np.ndarray]] = []
        while len(at):
            jump = self.shift[self._slot(text, at)]
            here = at[jump == 0]
            if len(here):
                found.append(self._compare(text, here))
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])

    def _compare(self, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = self._key(text, ends, self.suffix)
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        many = high - low
        pattern = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())
        start = np.repeat(ends, many) - self.n + 1
        for i in range(self.n):
            same = text[start + i] == self.words[self.starts[pattern] + i]
            pattern, start = pattern[same], start[same]
        return start, pattern


def item_patterns(item_ids: list[int], texts: pa.Array, window: int = WINDOW) -> list[Patterns]:
    """All windows of the items; an item with fewer words, but not none, is one window."""
    words = find_words(texts, ALPHANUMERIC, fold=True)
    ids = np.array(item_ids, np.int64)
    out = []
    for n in range(1, window + 1):
        starts, item = words.windows(n)
        keep = np.full(len(item), True) if n == window else words.counts[item] == n
        if keep.any():
            out.append(Patterns(words.hashes, starts[keep], n, ids[item[keep]]))
    return out


def _searched(patterns: list[Patterns]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds what ``patterns`` hit to each row: covered words as start, end, start, end, ... and items."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(one, slices(batch))

    def one(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(batch.column("text"), ALPHANUMERIC, fold=True)
        hits, items = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
        hits, items = [x or [] for x in hits], [set(x or ()) for x in items]
        for p in patterns:
            starts, which = p.search(words.hashes, words.first[:-1], words.first[1:])
            docs = np.searchsorted(words.first, starts, side="right") - 1
            for doc, start, item in zip(docs.tolist(), (starts - words.first[docs]).tolist(), p.items[which].tolist(), strict=True):
                hits[doc] += (start, start + p.n)
                items[doc].add(item)
        new = [words.counts, [_union(x) for x in hits], [sorted(x) for x in items]]
        kept = [c for c in batch.schema.names if c not in ("n_words", "hits", "items")]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), *(pa.array(v, t) for v, (_, t) in zip(new, _STATE, strict=True))],
            schema=pa.schema([*(batch.schema.field(c) for c in kept), *_STATE]),
        )

    return search


def _union(spans: list[int]) -> list[int]:
    """Overlapping spans become one."""
    out: list[int] = []
    for start, end in sorted(zip(spans[::2], spans[1::2], strict=True)):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += (start, end)
    return out


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) what it shares with ``benchmark`` (item_id, text).

    Returns doc_id, n_words, hits (the covered word positions as start, end,
    start, end, ...) and items (ids of the items found, sorted). Null texts
    have no words and hit nothing, items without words are never found,
    repeated items count once. An empty benchmark hits nothing. Other columns
    are ignored.

    The benchmark is searched for in passes of at most ``items_per_pass``
    items, so that its size bounds neither a task's nor the driver's memory.
    """
    state = docs.select("doc_id", "text", F.lit(None).cast("long").alias("n_words"), F.lit(None).cast("array<long>").alias("hits"), F.lit(None).cast("array<long>").alias("items"))
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    passes = max(1, -(-items.count() // items_per_pass))
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toArrow()
        patterns = item_patterns(part["item_id"].to_pylist(), part["text"].combine_chunks(), window)
        last = number == passes - 1
        columns = "doc_id long, " + STATE if last else "doc_id long, text string, " + STATE
        search = _searched(patterns)
        state = state.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(_without_text(search) if last else search, columns)
        if not last:
            state = saved(state, "benchmark-hits")
    return state


def _without_text(search: Callable) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    return lambda batches: (x.drop_columns(["text"]) for x in search(batches))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and a digest of the items found."""
    found = benchmark_hits(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    n_hit = F.aggregate(F.transform("hits", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x)
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
