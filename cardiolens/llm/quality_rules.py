"""Quality rules learned from labelled documents, as an ordered list of SQL conditions.

Documents are measured by DataFrame functions alone. Sequential covering then
learns one rule after the other: a rule grows by the threshold that best
separates poor documents from good ones, is cut back to what holds on other
documents, and takes the documents that it covers out of the game. Every
step is one aggregation over all labelled documents; only counts per measure
and threshold reach the driver, and their number doesn't grow with the data.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.mixing import BLANKS
from cardiolens.llm.storage import saved

WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
#: Documents with fewer words, or more percent of them in repeated windows, fail whatever the rules say.
FEWEST_WORDS, MOST_REPEATED = 10, 20

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What rules look at, from the counts.
MEASURES = {
    "words": "CAST(n_words AS DOUBLE)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "CAST(n_dup_lines AS DOUBLE)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
}
#: Thresholds tried per measure lie between this many quantiles of each class.
QUANTILES = 32
MOST_RULES, MOST_CONDITIONS = 8, 4
#: A rule counts if it covers so many poor documents, and if so large a share of what it covers elsewhere is poor.
LEAST_COVERED, LEAST_PRECISION = 5, 0.9


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _with_next(values: Column, use) -> Column:
    """``use`` for each element and the next one, which is null for the last."""
    return F.zip_with(values, F.slice(values, 2, F.greatest(F.size(values), F.lit(1))), use)


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of WINDOW words that the text has more than once.

    Windows are compared by 64-bit hashes. Sorted, equal ones are neighbours.
    """
    windows = F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        pairs = _let(placed, lambda p: F.flatten(_with_next(p, lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")))))
        starts = F.array_sort(F.array_distinct(pairs))
        lengths = _let(starts, lambda s: _with_next(s, lambda a, b: F.least(F.lit(WINDOW), b - a)))
        return F.aggregate(lengths, F.lit(0), lambda total, n: total + n)

    hashes = F.transform(windows, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, WINDOW))))
    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def measured(docs: DataFrame) -> DataFrame:
    """Counts of each text of ``docs`` (doc_id, text): COUNTS and base_failed. A null text has no words."""
    blank = f"[{BLANKS}]+"
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, blank), lambda w: w != "")
    rows = docs.select("doc_id", text.alias("text"), words.alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)
    counted = rows.select(
        "doc_id",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    ).select("doc_id", *(F.col(c).cast("long") for c in COUNTS))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def sql(self, measures: dict[str, str]) -> str:
        return f"{measures[self.measure]} {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass
class DecisionList:
    """Rules in order; the first that holds rejects a document."""

    rules: list[tuple[Condition, ...]]
    measures: dict[str, str]

    def sql(self) -> str:
        """The number of the first rule that holds, or NULL, as a CASE expression."""
        if not self.rules:
            return "CAST(NULL AS INT)"
        cases = (f"WHEN {' AND '.join(c.sql(self.measures) for c in rule)} THEN {number}" for number, rule in enumerate(self.rules, 1))
        return f"CASE {' '.join(cases)} END"


def _thresholds(examples: DataFrame, measures: dict[str, str]) -> dict[str, list[float]]:
    """Per measure the middles between neighbouring quantiles of both classes."""
    shares = [k / QUANTILES for k in range(QUANTILES + 1)]
    found = examples.groupBy("poor").agg(*(F.percentile_approx(m, shares).alias(m) for m in measures)).collect()
    thresholds = {}
    for m in measures:
        values = sorted({value for row in found for value in row[m] or []})
        thresholds[m] = [(a + b) / 2 for a, b in zip(values, values[1:])]
    return thresholds


def _slot(value: Column, cuts: list[float]) -> Column:
    """How many of ``cuts`` lie below the value."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda cut: cut < value))


def _best_condition(left: DataFrame, thresholds: dict[str, list[float]]) -> Condition | None:
    """The condition with the greatest information gain for poor documents among ``left`` (poor, and the slot of each measure)."""
    slots = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("slot")) for m in thresholds)))
    counts: dict[str, dict[int, tuple[int, int]]] = {m: {} for m in thresholds}
    for r in left.select("poor", slots.alias("of")).groupBy("of.measure", "of.slot").agg(F.count_if("poor").alias("poor"), F.count_if(~F.col("poor")).alias("good")).collect():
        counts[r["measure"]][r["slot"]] = (r["poor"], r["good"])
    best, condition = 0.0, None
    for m, cuts in thresholds.items():
        by_slot = [counts[m].get(slot, (0, 0)) for slot in range(len(cuts) + 1)]
        below = list(accumulate(by_slot, lambda a, b: (a[0] + b[0], a[1] + b[1])))
        poor, good = below[-1]
        for cut, (p, g) in zip(cuts, below):
            for above, p1, g1 in ((True, poor - p, good - g), (False, p, g)):
                gain = p1 * (log2(p1 / (p1 + g1)) - log2(poor / (poor + good))) if p1 >= LEAST_COVERED else 0.0
                if gain > best + 1e-9:
                    best, condition = gain, Condition(m, above, cut)
    return condition


def _holds(conditions: tuple[Condition, ...], thresholds: dict[str, list[float]]) -> Column:
    """Whether ``conditions`` hold, from the slots of the measures."""
    out = F.lit(True)
    for c in conditions:
        slot = thresholds[c.measure].index(c.threshold)
        out = out & ((F.col(c.measure) > slot) if c.above else (F.col(c.measure) <= slot))
    return out


def learn_rules(examples: DataFrame, measures: dict[str, str]) -> DecisionList:
    """Rules that tell poor documents, from all ``examples``: poor, elsewhere (both boolean) and a column per measure.

    Rules grow on the examples that aren't ``elsewhere`` and are cut back on
    the others. Examples without a label are ignored. Without poor or without
    good examples there are no rules.
    """
    examples = examples.where(F.col("poor").isNotNull())
    thresholds = _thresholds(examples, measures)
    slots = [_slot(F.col(m), values).alias(m) for m, values in thresholds.items()]
    left = saved(examples.select("poor", "elsewhere", *slots), "quality-examples")
    rules: list[tuple[Condition, ...]] = []
    while len(rules) < MOST_RULES:
        rule: tuple[Condition, ...] = ()
        while len(rule) < MOST_CONDITIONS:
            condition = _best_condition(left.where(~F.col("elsewhere") & _holds(rule, thresholds)), thresholds)
            if condition is None:
                break
            rule = (*rule, condition)
        if not rule:
            break
        shorter = [rule[:k] for k in range(1, len(rule) + 1)]
        covered = [F.struct(F.count_if(_holds(r, thresholds) & F.col("poor")), F.count_if(_holds(r, thresholds) & ~F.col("poor"))) for r in shorter]
        seen = left.where("elsewhere").agg(*covered).first()
        worth = [((p - g) / (p + g) if p + g else -1.0, p) for p, g in seen]
        best = max(range(len(shorter)), key=lambda k: (*worth[k], -k))
        poor, good = seen[best]
        if poor < LEAST_PRECISION * (poor + good) or not poor:
            break
        rules.append(shorter[best])
        left = left.where(~_holds(shorter[best], thresholds))
    return DecisionList(rules, measures)


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of ``docs`` (doc_id, text) are good enough, by rules learned from ``labels`` (doc_id, quality).

    Returns doc_id, the counts COUNTS, base_failed, kept, and rule: the
    number of the learned rule that rejected the document, else null. Null
    texts and texts without words have counts of 0 and fail. Repeated rows
    are judged alike; documents and labels that share an id all meet when
    the rules are learned. Without usable labels only base_failed decides. An
    empty table gives an empty result. Other columns are ignored.
    """
    counts = saved(measured(docs.select("doc_id", "text")), "quality-counts")
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 0).alias("poor"))
    measures = [F.expr(sql).alias(name) for name, sql in MEASURES.items()]
    elsewhere = F.pmod(F.xxhash64("doc_id", F.lit("prune")), F.lit(3)) == 0
    examples = counts.where(~F.col("base_failed")).join(known, "doc_id").select("poor", elsewhere.alias("elsewhere"), *measures)
    rule = F.expr(learn_rules(examples, MEASURES).sql())
    return counts.withColumn("rule", F.when(~F.col("base_failed"), rule)).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document its counts and whether it is good enough for training."""
    judged = judged_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "rule")
