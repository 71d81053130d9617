"""Language identification in two steps: the family first, then the language within it.

A text is the histogram of its byte trigrams, letters only, hashed into a few
thousand slots. Between every two families, and between every two languages
of a family, stands one linear support vector machine. The family with the
most votes is settled first, so that closely related languages are only told
apart by machines that were trained on exactly that.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiolens.llm.words import FOLD, text_bytes

SLOTS = 4096
#: Documents of each language that a model is fitted on, at most, and of all languages together.
ROWS_PER_LANGUAGE, ROWS = 1_500, 12_000
#: Parts that each language is dealt into to pick them.
PARTS = 64
#: Codes of related languages. A language that isn't listed is its own family.
FAMILIES = {
    "germanic": ("en", "de", "nl", "da", "sv", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indic": ("hi", "bn", "ur", "mr", "gu", "pa"),
    "semitic": ("ar", "he", "am"),
}
UNKNOWN = "und"

_LETTER = np.array([0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])
#: Letters in lower case; everything else is a gap.
_PLAIN = np.where(_LETTER, FOLD, 0x20).astype(np.uint8)


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language.lower().split("-")[0] in members), language)


def histograms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text the square roots of its trigram shares, and whether it has letters."""
    data, offsets = text_bytes(texts)
    plain = _PLAIN[data]
    n = len(offsets) - 1
    # The gaps around a text are part of it, so that its first and last letters count as such.
    at = np.concatenate([[0x20], plain, [0x20, 0x20]]).astype(np.uint32)
    slot = ((at[:-2] * np.uint32(0x9E3779B1) ^ at[1:-1] * np.uint32(0x85EBCA77) ^ at[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)).astype(np.int32)[: len(data)]
    out = np.zeros((n, SLOTS), np.float32)
    some = np.zeros(n, bool)
    quiet = plain == 0x20
    for i in range(n):
        a, b = offsets[i], offsets[i + 1]
        if a < b:
            letters = ~quiet[a:b]
            if letters.any():
                some[i] = bool((data[a:b][letters] < 0x80).any()) or any(c.isalpha() for c in texts[i].as_py())
                out[i] = np.bincount(slot[a:b][letters], minlength=SLOTS)
    total = out.sum(axis=1, keepdims=True)
    return np.sqrt(out / np.maximum(total, 1)), some


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """A linear support vector machine with squared hinge loss; ``y`` is 1 or -1. The last weight is the level."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        miss = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.2 * (penalty * ahead - 2 * ((share * y * miss) @ x))
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


@dataclass
class Tournament:
    """One machine for every two classes; the class with the most wins is the answer."""

    names: list[str]
    machines: np.ndarray  # a row of weights for each pair, in the order of combinations()

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> Tournament:
        names = sorted(set(labels))
        rows = []
        for a, b in combinations(names, 2):
            own = (labels == a) | (labels == b)
            rows.append(fit_machine(x[own], np.where(labels[own] == a, 1, -1).astype(np.float32)))
        return cls(names, np.array(rows, np.float32).reshape(len(rows), x.shape[1] + 1))

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winner's position in ``names`` and its score from 0 to 1: that of its closest match."""
        chance = 1 / (1 + np.exp(-4 * (x @ self.machines[:, :-1].T + self.machines[:, -1])))
        wins, worst = np.zeros((len(x), len(self.names))), np.ones((len(x), len(self.names)))
        for k, (a, b) in enumerate(combinations(range(len(self.names)), 2)):
            for own, p in ((a, chance[:, k]), (b, 1 - chance[:, k])):
                wins[:, own] += (p > 0.5) + 1e-3 * p
                worst[:, own] = np.minimum(worst[:, own], p)
        best = wins.argmax(axis=1)
        return best, worst[np.arange(len(x)), best]


@dataclass
class LanguageModel:
    families: Tournament
    languages: dict[str, Tournament]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        x, known = histograms(texts)
        out, score = np.full(len(x), UNKNOWN, object), np.zeros(len(x))
        if self.families.names and known.any():
            which, sure = self.families.decide(x)
            for k, name in enumerate(self.families.names):
                own = known & (which == k)
                if own.any():
                    language, surer = self.languages[name].decide(x[own])
                    out[own] = np.array(self.languages[name].names, object)[language]
                    score[own] = sure[own] * surer
        return out, score

    def column(self, text: Column) -> Column:
        """``text`` as a struct: lang and score (0 to 1)."""

        @F.arrow_udf("struct<lang:string,score:double>")
        def language(texts: pa.Array) -> pa.Array:
            parts = [self.predict(texts.slice(i, 500)) for i in range(0, len(texts), 500)]
            lang, score = ([x[k] for x in parts] for k in (0, 1))
            return pa.StructArray.from_arrays([pa.array(np.concatenate([*lang, []]).tolist(), pa.string()), pa.array(np.concatenate([*score, []]), pa.float64())], ["lang", "score"])

        return language(text)


def fit_languages(docs: DataFrame, per_language: int = ROWS_PER_LANGUAGE, rows: int = ROWS) -> LanguageModel:
    """Fit a model on ``docs`` (doc_id, text, lang).

    At most ``per_language`` documents of each language and ``rows`` in all
    are used, picked by a hash of their ids. Null languages and texts without
    letters are left out. Without any example every text is ``und``.
    """
    known = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang")
    by_chance = [F.xxhash64("doc_id"), "doc_id"]
    place = F.row_number().over(Window.partitionBy("lang", "part").orderBy(*by_chance))
    # First within parts of a language, so that no task sorts all of its documents.
    first = known.withColumn("part", F.pmod(F.hash("doc_id"), F.lit(PARTS))).withColumn("place", place).where(F.col("place") <= per_language)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*by_chance))
    picked = first.withColumn("place", place).where(F.col("place") <= per_language).orderBy("place", "lang").limit(rows)
    # The sample is bounded by the two parameters, so it may be broadcast.
    chosen = docs.select("doc_id", "text").join(F.broadcast(picked.select("doc_id", "lang").distinct()), "doc_id").select("doc_id", "lang", "text")

    def counted(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                x, letters = histograms(part.column("text"))
                keep = np.flatnonzero(letters)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()).take(keep), part.column("lang").take(keep), pa.array([x[k].astype(np.float16).tobytes() for k in keep], pa.binary())], names=["doc_id", "lang", "x"])

    sample = chosen.mapInArrow(counted, "doc_id long, lang string, x binary").toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    x = np.frombuffer(b"".join(sample["x"].to_pylist()), np.float16).reshape(-1, SLOTS).astype(np.float32)
    lang = np.array(sample["lang"].to_pylist(), object)
    families = np.array([family(v) for v in lang], object)
    return LanguageModel(Tournament.fit(x, families), {f: Tournament.fit(x[families == f], lang[families == f]) for f in set(families)})


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them, by a checksum of the id, is held out of the fit."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.column(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
