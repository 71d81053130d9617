"""Documents with nearly the same shingles, by partitioning the shingles and signing each part.

Two sets with a Jaccard similarity of 0.8 or more differ in at most a ninth
of the sum of their sizes. So the range of all shingles is dealt out to more
parts than two sets of about that size may differ in: at least one part then
holds the same shingles of both, and its hash is a signature that both share.
A set signs one part more than it may differ in from any partner, always the
first ones that aren't empty.
Sizes fall into bands, each with its own number of parts; sets close to the
border of two bands are also signed for the pairs across it.

Sharing a signature only makes a candidate. In a few rounds each signature
picks one of its sets by chance, and every other set is compared with those
that were picked most often for it: these share most with it. That joins
large groups of near copies with a few comparisons per document. Then all
candidates that are still in different groups are compared; where many sets
share a signature, tasks do so chunk by chunk and only report close pairs,
each under the first signature that both sets have.
Identical sets count as one throughout.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiolens.llm.graph import components
from cardiolens.llm.groups import meeting_chunks
from cardiolens.llm.storage import saved, small_side
from cardiolens.llm.words import NOT_BLANK, find_words, mixed, sequence_hashes, slices

SHINGLE = 5
#: Similar: PERCENT * size of the union <= 100 * size of the intersection.
PERCENT = 80
#: A band of sizes ends at this multiple of its start.
BAND = 2
#: Rounds of comparisons with picked sets, and comparisons of each set in a round.
ROUNDS, PICKS = 3, 12
#: Sets with one signature that are paired up by a join, and sets in a chunk of larger groups.
JOINED, CHUNK = 32, 2_000
#: Signatures that a set of such a group knows of itself, to report a pair once.
KNOWN_SIGNS = 64
#: Rows of (id, hash) that may be broadcast: 64 MB.
BROADCAST_ROWS = 4_000_000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, one after the other and sorted, and where each set begins.

    A text with fewer words than a shingle has all of them as its only one.
    """
    words = find_words(texts, NOT_BLANK, fold=True)
    starts, text = words.windows(SHINGLE)
    hashes = [words.sequences(SHINGLE)[starts]]
    texts_of = [text]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(words.counts == n)
        if len(short):
            hashes.append(sequence_hashes(words.hashes, n)[words.first[short]])
            texts_of.append(short)
    shingles, text = np.concatenate(hashes), np.concatenate(texts_of)
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    shingles, text = shingles[new], text[new]
    return shingles, np.searchsorted(text, np.arange(len(words.counts) + 1))


def set_hashes(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash per set; 0 for the empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles), dtype=np.uint64)])
    sizes = np.diff(first).astype(np.uint64)
    return np.where(sizes > 0, mixed(sums[first[1:]] - sums[first[:-1]] + sizes), 0).astype(np.int64)


def most_different(total: np.ndarray) -> np.ndarray:
    """In how many shingles two similar sets can differ at most, by the sum of their sizes."""
    return total * (100 - PERCENT) // (100 + PERCENT)


def outline(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls into each of a power of two of slots, as packed bits."""
    bits = max(len(shingles) * 2, 8).bit_length()
    counts = np.bincount((shingles & np.uint64((1 << bits) - 1)).astype(np.int64), minlength=1 << bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little")


def outline_difference(x: np.ndarray, y: np.ndarray) -> int:
    """Slots in which two outlines differ: never more than the shingles in which the sets differ."""
    while len(x) > len(y):
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def size_bands(sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For pairs inside a band and for pairs across its borders: the sets, a number of the group, and the largest sum of sizes of any pair in it and of any with that set."""
    limit = int(sizes.max(initial=1)) * 2 + 2
    borders = [1]
    while borders[-1] <= limit:
        borders.append(max(borders[-1] + 1, int(borders[-1] * BAND)))
    edges = np.array(borders)
    band = np.searchsorted(edges, sizes, side="right") - 1
    everything = np.arange(len(sizes))
    largest = 100 * sizes // PERCENT
    top = edges[band + 1] - 1
    out = [(everything, 2 * band, 2 * top, sizes + np.minimum(largest, top))]
    for side in (0, 1):
        border = edges[band + side]
        below = border - 1
        # The partner below has PERCENT of the larger set's size at least.
        near = (100 * sizes >= PERCENT * border) if side else (PERCENT * sizes <= 100 * below)
        partner = largest if side else below
        out.append((everything[near], 2 * (band + side)[near] + 1, (below + 100 * below // PERCENT)[near], (sizes + partner)[near]))
    return out


def signatures(shingles: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set, and the set's position."""
    sizes = np.diff(first)
    found, owner = [], []
    for sets, group, total, own_total in size_bands(sizes):
        keep = sizes[sets] > 0
        sets, group, total, own_total = sets[keep], group[keep], total[keep], own_total[keep]
        differ = most_different(total)
        spare = np.where(differ > 0, 2 + differ // 30, 0)
        parts = differ + 1 + spare
        base = np.cumsum(parts) - parts
        count = sizes[sets]
        of = np.repeat(np.arange(len(sets)), count)
        own = shingles[np.arange(len(of)) + np.repeat(first[sets] - (np.cumsum(count) - count), count)]
        salted = mixed(own ^ (group[of].astype(np.uint64) << np.uint64(40)))
        slot = base[of] + ((salted >> np.uint64(32)) * parts[of].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(int(parts.sum()), np.uint64)
        np.add.at(sums, slot, salted)
        full = np.bincount(slot, minlength=len(sums)) > 0
        set_of = np.repeat(np.arange(len(sets)), parts)
        place = np.cumsum(full)
        place -= (place[base] - full[base])[set_of]
        needed = most_different(own_total) + 1
        # Empty parts say nothing, and are only signed by sets that fill too few.
        lacking = np.bincount(set_of[full], minlength=len(sets)) < needed
        use = (full & (place <= needed[set_of])) | lacking[set_of]
        number = (np.arange(len(sums)) - base[set_of] + (group[set_of] << 32)).astype(np.uint64)
        # 48 bits: chance agreements only cost a comparison, and rows move with fewer bytes.
        found.append(mixed(sums[use] + mixed(number[use])) >> np.uint64(16))
        owner.append(sets[set_of[use]])
    return np.concatenate(found), np.concatenate(owner)


def _sized(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        shingles, first = shingle_sets(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(first)), pa.array(set_hashes(shingles, first))], names=["doc_id", "n_shingles", "set"])


def _signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        shingles, first = shingle_sets(batch.column("text"))
        names = set_hashes(shingles, first)
        _, one_each = np.unique(names, return_index=True)
        keep = np.zeros(len(names), bool)
        keep[one_each] = True
        # Identical sets are signed once.
        inside = np.repeat(keep, np.diff(first))
        shingles, sizes = shingles[inside], np.diff(first)[keep]
        signs, owner = signatures(shingles, np.concatenate([[0], np.cumsum(sizes)]))
        yield pa.RecordBatch.from_arrays([pa.array(signs.view(np.int64)), pa.array(names[keep][owner])], names=["sign", "set"])


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted (sign, set) rows those whose signature several sets have, once each."""
    sign = name = np.zeros(0, np.int64)
    company = False  # whether the waiting row's signature was already seen with another set

    def full(keep: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(sign[keep]), pa.array(name[keep])], names=["sign", "set"])

    for batch in batches:
        sign, name = (np.concatenate([old, batch.column(c).to_numpy()]) for old, c in ((sign, "sign"), (name, "set")))
        same_sign = sign[1:] == sign[:-1]
        fresh = np.append(True, ~same_sign | (name[1:] != name[:-1]))
        sign, name, same_sign = sign[fresh], name[fresh], sign[fresh][1:] == sign[fresh][:-1]
        keep = np.append(company, same_sign) | np.append(same_sign, False)
        company = bool(keep[-1])
        # The last row waits: the next batch may repeat it or give it company.
        keep[-1] = False
        yield full(keep)
        sign, name = sign[-1:], name[-1:]
    if company:
        yield full(np.array([True]))


def _read_sets(docs: DataFrame, readers: DataFrame, form: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The sets in ``readers`` (set, doc_id), read from that document each: set, size, and content as ``form`` gives it."""
    texts = docs.join(small_side(readers, BROADCAST_ROWS), "doc_id").select("set", "text")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            shingles, first = shingle_sets(batch.column("text"))
            own = np.flatnonzero(set_hashes(shingles, first) == batch.column("set").to_numpy())
            content = [form(shingles[first[i] : first[i + 1]]).tobytes() for i in own]
            yield pa.RecordBatch.from_arrays([batch.column("set").take(own), pa.array(np.diff(first)[own]), pa.array(content, pa.binary())], names=["set", "size", "content"])

    # Rows that repeat an id may give the same set again.
    return texts.mapInArrow(read, "set long, size long, content binary").dropDuplicates(["set"])


def _verified(docs: DataFrame, readers: DataFrame, outlines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Of ``pairs`` (a, b) of sets those that are similar: by outline first, then by their shingles."""

    def compare_outlines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y, total in zip(batch.column("x"), batch.column("y"), batch.column("total").to_numpy(), strict=True):
                keep.append(outline_difference(np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8)) <= most_different(total))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)])
                both.sort()
                same = int((both[1:] == both[:-1]).sum())
                keep.append(100 * same >= PERCENT * (len(both) - same))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def with_contents(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        for name, content in (("a", "x"), ("b", "y")):
            pairs = pairs.join(sets.select(F.col("set").alias(name), F.col("content").alias(content), F.col("size").alias(f"size_{name}")), name)
        return pairs.select("a", "b", "x", "y", F.expr("size_a + size_b").alias("total"))

    close = saved(with_contents(pairs, outlines).mapInArrow(compare_outlines, "a long, b long"), "shingle-close")
    # Only the sets in close pairs are read again and move with all their shingles.
    ids = close.select(F.col("a").alias("set")).union(close.select("b")).distinct()
    needed = _read_sets(docs, saved(readers.join(ids, "set"), "shingle-needed"), np.asarray)
    return saved(with_contents(close, needed).mapInArrow(compare, "a long, b long"), "shingle-links")


def _between_groups(shared: DataFrame, group: DataFrame) -> DataFrame:
    """The rows of ``shared`` whose signature still connects different groups, with their group."""
    grouped = shared.select("sign", "set", "size").join(group, F.col("set") == F.col("node"), "left").withColumn("group", F.coalesce("component", "set")).drop("node", "component")
    several = grouped.groupBy("sign").agg(F.count("set").alias("many"), F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("sign", "many")
    return saved(grouped.join(several, "sign"), "shingle-open")


def _joined_pairs(still: DataFrame) -> DataFrame:
    one, other = still.alias("one"), still.alias("other")
    fits = (F.col("one.group") < F.col("other.group")) & (100 * F.least("one.size", "other.size") >= PERCENT * F.greatest("one.size", "other.size"))
    return one.join(other, (F.col("one.sign") == F.col("other.sign")) & fits).select(F.col("one.set").alias("a"), F.col("other.set").alias("b"))


def _close_pairs(outlines: DataFrame, still: DataFrame, chunk: int) -> DataFrame:
    """Pairs of different groups with one signature whose outlines are close, found chunk by chunk.

    Close sets share many signatures, and would be reported under each. So
    every set carries its smallest ones, and a pair is left to the smallest
    that is seen to be common.
    """
    signs = still.groupBy("set").agg(F.slice(F.array_sort(F.collect_set("sign")), 1, KNOWN_SIGNS).alias("signs"))
    outlined = still.select("sign", "set", "group", "size").join(outlines.select("set", F.col("content").alias("outline")), "set").join(signs, "set")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        name, group, size, own = (table[c].to_numpy() for c in ("set", "group", "size", "own"))
        sign = table["sign"][0].as_py()
        smaller = [x[x < sign] for x in map(np.array, table["signs"].to_pylist())]
        known = np.full((len(name), max(map(len, smaller))), -1)
        for row, x in zip(known, smaller, strict=True):
            row[: len(x)] = x
        within = table["low"][0] == table["high"][0]
        lines = [np.frombuffer(x.as_buffer(), np.uint8) for x in table["outline"]]
        width = min(map(len, lines))
        lines = np.array([functools.reduce(np.bitwise_xor, x.reshape(-1, width)) for x in lines]).view(np.uint64 if width % 8 == 0 else np.uint8)
        last = np.searchsorted(size, size * 100 // PERCENT, side="right")
        a, b = [], []
        for i in range(len(name) - 1):
            near = slice(i + 1, last[i])
            differ = np.bitwise_count(lines[near] ^ lines[i]).sum(axis=1, dtype=np.int64)
            fits = np.flatnonzero((differ <= most_different(size[near] + size[i])) & (group[near] != group[i]) & (within | (own[near] != own[i]))) + i + 1
            fits = fits[~np.isin(known[fits], smaller[i]).any(axis=1)]
            a.append(np.minimum(name[fits], name[i]))
            b.append(np.maximum(name[fits], name[i]))
        return pa.table({"a": np.concatenate([*a, np.zeros(0, np.int64)]), "b": np.concatenate([*b, np.zeros(0, np.int64)])})

    return meeting_chunks(outlined, ["sign"], "set", chunk).groupBy("sign", "low", "high").applyInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, joined: int = JOINED, chunk: int = CHUNK, rounds: int = ROUNDS) -> DataFrame:
    """Groups of ``docs`` (doc_id, text) that similar shingles connect.

    Returns for each row doc_id, n_shingles (distinct shingles of the whole
    text) and component_id: the smallest doc_id that links lead to. Texts
    without words, null ones included, link with nothing. Rows with equal
    text link with each other, also under the same doc_id; a null doc_id is
    never the smallest unless all are null. Other columns are ignored.

    ``joined``, ``chunk`` and ``rounds`` only change how pairs are found, not which.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    sets = saved(rows.mapInArrow(_sized, "doc_id long, n_shingles long, set long"), "shingle-sizes")
    signed = rows.select("text").mapInArrow(_signed, "sign long, set long").repartition("sign").sortWithinPartitions("sign", "set")
    shared = saved(signed.mapInArrow(_shared, "sign long, set long"), "shingle-shared")
    readers = saved(shared.select("set").distinct().join(sets.groupBy("set").agg(F.min("doc_id").alias("doc_id")), "set"), "shingle-readers")
    outlines = saved(_read_sets(rows, readers, outline), "shingle-outlines")
    shared = saved(shared.join(sets.groupBy("set").agg(F.max("n_shingles").alias("size")), "set"), "shingle-candidates")

    links, still = None, shared.withColumn("group", F.col("set"))
    for number in range(rounds):
        picked = still.groupBy("sign").agg(F.min_by(F.struct(F.col("set").alias("b"), F.col("group").alias("other")), F.xxhash64("sign", "set", F.lit(number))).alias("pick"))
        tried = still.join(picked, "sign").where("group != pick.other").groupBy(F.col("set").alias("a"), F.col("pick.b").alias("b")).count()
        best = tried.withColumn("place", F.row_number().over(Window.partitionBy("a").orderBy(F.desc("count"), "b"))).where(F.col("place") <= PICKS)
        found = _verified(rows, readers, outlines, saved(best.select("a", "b"), "shingle-picks"))
        links = found if links is None else links.union(found)
        # Groups only grow, so a signature inside one group stays there.
        still = _between_groups(still, components(links))

    rest = saved(_joined_pairs(still.where(F.col("many") <= joined)).union(_close_pairs(outlines, still.where(F.col("many") > joined), chunk)).distinct(), "shingle-rest")
    more = _verified(rows, readers, outlines, rest)

    group = components(links.union(more))
    named = sets.join(group, F.col("set") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("component", "set").alias("group"))
    smallest = named.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    joined = named.where("n_shingles > 0").join(smallest, "group").select("doc_id", "n_shingles", "component_id")
    return joined.union(named.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))


def group_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the group of near copies that it belongs to."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
