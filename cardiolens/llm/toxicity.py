"""Toxicity with a conditional random field over the words of a text.

Training documents only carry one label each. Words that occur in toxic
documents far more often than chance allows label the tokens: in a toxic
document they are toxic, everything else is not. A linear-chain conditional
random field learns from those tokens how much a word and its neighbours say.
On a new text the forward-backward algorithm gives every word its
probability of being toxic. A document's score follows from their sum, and
the likely words are its offending spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.storage import saved
from cardiolens.llm.words import ALPHANUMERIC, Words, find_words, slices

#: Labelled documents that a model is fitted on, at most, of each label.
TOXIC_ROWS, CLEAN_ROWS = 6_000, 12_000
#: Of these, documents that the random field itself is fitted on.
FIELD_ROWS = 1_500
FIELD_STEPS = 150
#: The field is fitted on stretches of at most this many words.
STRETCH = 200
#: Kinds of words: nothing known, perhaps toxic, toxic.
KINDS = 3
SLOT_BITS = 22
#: Bytes of word hashes that a task works on at once.
WORD_BYTES = 16 << 20

RESULT = "struct<score:double,spans:array<long>>"


@dataclass
class Lexicon:
    """Hashes of words that speak for toxicity, with their kind."""

    words: np.ndarray
    kinds: np.ndarray

    def __post_init__(self) -> None:
        self.slots = np.zeros(1 << SLOT_BITS, bool)
        self.slots[self.words >> np.uint64(64 - SLOT_BITS)] = True

    def kinds_of(self, hashes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(hashes), np.int8)
        maybe = np.flatnonzero(self.slots[hashes >> np.uint64(64 - SLOT_BITS)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.words, hashes[maybe]), len(self.words) - 1)
            out[maybe] = np.where(self.words[at] == hashes[maybe], self.kinds[at], 0)
        return out


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Words that nearly only toxic documents of ``sample`` (toxic, words) use.

    A word in ``n`` documents is in toxic ones alone with chance
    ``share ** n``. It counts as toxic if fewer than one in twenty words of
    the whole vocabulary would look like that by chance, and as perhaps toxic
    up to twenty such words. Spark counts the words; only these reach the driver.
    """

    def distinct(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "words", WORD_BYTES)):
            each = [np.unique(np.frombuffer(x.as_buffer(), np.int64)) for x in batch.column("words")]
            bad = np.repeat(batch.column("toxic").to_numpy() > 0, [len(x) for x in each])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*each, np.zeros(0, np.int64)])), pa.array(bad.astype(np.int64))], names=["word", "bad"])

    share = sample.agg(F.avg((F.col("toxic") > 0).cast("int"))).first()[0] or 0.0
    share = min(max(share, 1e-6), 1 - 1e-6)
    counted = saved(sample.mapInArrow(distinct, "word long, bad long").groupBy("word").agg(F.count("*").alias("total"), F.sum("bad").alias("bad")), "toxic-words")
    vocabulary = max(counted.count(), 1)
    surprise = F.col("bad") * float(-np.log(share)) + (F.col("total") - F.col("bad")) * float(np.log(0.02 / (1 - share))) - float(np.log(vocabulary))
    found = counted.where("bad > 0").select("word", surprise.alias("surprise")).where("surprise > -3").toArrow()
    words = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return Lexicon(words[order], np.where(found["surprise"].to_numpy() > 3, 2, 1).astype(np.int8)[order])


@dataclass
class Field:
    """Weights of the random field with states clean (0) and toxic (1)."""

    words: np.ndarray  # 3 x KINDS: of the word before, the word itself and the word after
    moves: np.ndarray  # log weights of 0 to 1, 1 to 0 and 1 to 1; 0 to 0 is 0

    def emissions(self, kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The odds for toxic at each word, from it and its neighbours in the text."""
        before, after = _neighbours(kinds, first)
        return np.exp(np.clip(self.words[0][before] + self.words[1][kinds] + self.words[2][after], -30, 30))

    def passes(self, odds: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward odds of toxic to clean; all texts advance together."""
        up, down, stay = np.exp(self.moves)
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        begin, lengths = first[:-1][order], lengths[order]
        active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        forward, backward = odds.copy(), np.ones(len(odds))
        for t in range(1, len(active)):
            at = begin[: active[t]] + t
            last = forward[at - 1]
            forward[at] *= (up + stay * last) / (1 + down * last)
        for t in range(len(active) - 1, 0, -1):
            at = begin[: active[t]] + t
            last = odds[at] * backward[at]
            backward[at - 1] = (down + stay * last) / (1 + up * last)
        return forward, backward

    def marginals(self, kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability of each word being toxic."""
        forward, backward = self.passes(self.emissions(kinds, first), first)
        odds = forward * backward
        return odds / (1 + odds)


def _neighbours(kinds: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    before, after = np.zeros_like(kinds), np.zeros_like(kinds)
    before[1:], after[:-1] = kinds[:-1], kinds[1:]
    full = np.diff(first) > 0
    before[first[:-1][full]] = 0
    after[first[1:][full] - 1] = 0
    return before, after


def fit_field(kinds: np.ndarray, first: np.ndarray, tags: np.ndarray, steps: int = FIELD_STEPS) -> Field:
    """Raise the likelihood of ``tags`` by gradient steps (Adam) with a light pull towards 0."""
    field = Field(np.zeros((3, KINDS)), np.zeros(3))
    field.words[1][0] = -3.0
    if not len(kinds):
        return field
    around = [*_neighbours(kinds, first)]
    around.insert(1, kinds)
    inner = np.ones(len(kinds), bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    to = np.flatnonzero(inner)
    speed, size = np.zeros(3 * KINDS + 3), np.zeros(3 * KINDS + 3)
    for step in range(1, steps + 1):
        odds = field.emissions(kinds, first)
        forward, backward = field.passes(odds, first)
        wrong = tags - forward * backward / (1 + forward * backward)
        up, down, stay = np.exp(field.moves)
        ahead = odds[to] * backward[to]
        ways = np.stack([up * ahead, forward[to - 1] * down, forward[to - 1] * stay * ahead])
        ways /= 1 + ways.sum(axis=0)
        was, now = tags[to - 1], tags[to]
        real = np.array([((1 - was) * now).sum(), (was * (1 - now)).sum(), (was * now).sum()])
        slope = np.concatenate([*(np.bincount(k, wrong, KINDS) for k in around), real - ways.sum(axis=1)])
        weights = np.concatenate([field.words.ravel(), field.moves])
        slope -= 0.1 * weights
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        weights = weights + 0.2 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-9)
        field = Field(weights[:-3].reshape(3, KINDS), weights[-3:])
    return field


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    field: Field
    slope: float
    level: float

    def _evidence(self, marginals: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The expected number of toxic words per text, as a logarithm."""
        sums = np.concatenate([[0.0], np.cumsum(marginals)])
        return np.log(np.maximum(sums[first[1:]] - sums[first[:-1]], 0) + 1e-3)

    def score(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """A score per text and a probability per word."""
        marginals = self.field.marginals(self.lexicon.kinds_of(words.hashes), words.first)
        return 1 / (1 + np.exp(-(self.slope * self._evidence(marginals, words.first) + self.level))), marginals

    def column(self, text: Column) -> Column:
        """``text`` scored as a struct: score (0 to 1) and spans, the toxic words as start, end, start, end, ... in code points."""

        @F.arrow_udf(RESULT)
        def toxicity(texts: pa.Array) -> pa.Array:
            scores, spans = [], []
            for part in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
                words = find_words(part.column("text"), ALPHANUMERIC, fold=True)
                score, marginals = self.score(words)
                scores.append(score)
                spans += _spans(words, np.flatnonzero(marginals >= 0.5), len(score), part.column("text"))
            score = np.concatenate(scores)
            return pa.StructArray.from_arrays([pa.array(score), pa.array(spans, pa.list_(pa.int64()))], ["score", "spans"])

        return toxicity(text)


def _spans(words: Words, toxic: np.ndarray, n: int, texts: pa.Array) -> list[list[int]]:
    spans: list[list[int]] = [[] for _ in range(n)]
    if len(toxic):
        lengths = [len(x.as_buffer()) if x.is_valid else 0 for x in texts]
        begin = np.cumsum(lengths) - lengths
        characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        doc = np.searchsorted(words.first, toxic, side="right") - 1
        base = characters[begin[doc]]
        for d, a, b in zip(doc.tolist(), (characters[words.starts[toxic]] - base).tolist(), (characters[words.ends[toxic]] - base).tolist(), strict=True):
            spans[d] += (a, b)
    return spans


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS, clean_rows: int = CLEAN_ROWS) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    At most ``toxic_rows`` and ``clean_rows`` labelled documents are used,
    picked by a hash of their ids. A document with several labels is toxic if
    one of them says so; null labels and ids are left out. Without any toxic
    example nothing scores as toxic.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    by_chance = [F.xxhash64("doc_id"), "doc_id"]
    picked = known.where("toxic = 1").orderBy(*by_chance).limit(toxic_rows).union(known.where("toxic = 0").orderBy(*by_chance).limit(clean_rows))
    # The sample is bounded by the two parameters, so it may be broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "toxic", "text")

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = find_words(batch.column("text"), ALPHANUMERIC, fold=True)
            parts = [words.hashes[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("toxic").cast(pa.int64()), pa.array(parts, pa.binary())], names=["doc_id", "toxic", "words"])

    sample = saved(rows.mapInArrow(hashed, "doc_id long, toxic long, words binary"), "toxicity-sample")
    lexicon = learn_lexicon(sample)

    def known_kinds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = [lexicon.kinds_of(np.frombuffer(x.as_buffer(), np.uint64)).tobytes() for x in batch.column("words")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(kinds, pa.binary())], names=["toxic", "kinds"])

    half = FIELD_ROWS // 2
    chosen = [sample.where(F.col("toxic") == toxic).orderBy("doc_id", "words").limit(half) for toxic in (1, 0)]
    model = ToxicityModel(lexicon, _fitted(chosen[0].union(chosen[1]).mapInArrow(known_kinds, "toxic long, kinds binary").toArrow()), 1.0, 0.0)

    def evidence(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "words", WORD_BYTES)):
            each = [lexicon.kinds_of(np.frombuffer(x.as_buffer(), np.uint64)) for x in batch.column("words")]
            kinds, first = np.concatenate([*each, np.zeros(0, np.int8)]), np.cumsum([0, *(len(x) for x in each)])
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(model._evidence(model.field.marginals(kinds, first), first))], names=["toxic", "evidence"])

    found = sample.mapInArrow(evidence, "toxic long, evidence double").toArrow().sort_by([("evidence", "ascending"), ("toxic", "ascending")])
    model.slope, model.level = _calibrated(found["evidence"].to_numpy(), found["toxic"].to_numpy().astype(np.float64))
    return model


def _fitted(sample: pa.Table) -> Field:
    """A random field for documents given as kinds of words."""
    toxic = sample["toxic"].to_numpy().astype(np.float64)
    each = [np.frombuffer(x.as_buffer(), np.int8) for x in sample["kinds"]]
    kinds, lengths = np.concatenate([*each, np.zeros(0, np.int8)]), np.array([len(x) for x in each], np.int64)
    doc = np.repeat(np.arange(len(each)), lengths)
    # A word that is only perhaps toxic is so where nothing else explains a toxic document.
    explained = np.bincount(doc, kinds == 2, len(each)) > 0
    tags = ((kinds == 2) | ((kinds == 1) & ~explained[doc])) * toxic[doc]
    stops = np.concatenate([[0], np.cumsum(lengths)])
    return fit_field(kinds, np.union1d(stops, np.arange(0, stops[-1], STRETCH)), tags)


def _calibrated(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one number, by Newton's method with a light penalty."""
    if not y.any():
        return 0.0, -5.0
    weights, design = np.zeros(2), np.stack([x, np.ones(len(x))])
    for _ in range(25):
        p = 1 / (1 + np.exp(-weights @ design))
        slope = design @ (y - p) - 0.05 * weights
        weights = weights + np.linalg.solve((design * (p * (1 - p))) @ design.T + 0.05 * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document; labels of a fifth of them, by a checksum of the id, are held out."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{x}.parquet") for x in ("documents", "labels"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.column(F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.score").alias("score"), (F.col("found.score") >= 0.5).cast("int").alias("predicted"))
