"""Mix sources to target weights, with DataFrame functions only.

Every document gets a random key from a hash of its id. Within a source the
documents are sorted by that key and their sizes summed up along the way; the
mix takes the documents up to the source's target. A target above the
source's size takes all its documents once or twice and cuts in the next pass.

The running sums are distributed: a source's keys are split into ranges of a
few thousand documents, each range is summed up on its own, and the sums of
the ranges before it are added. So a source that holds most of all documents
is spread over as many tasks as it has ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cardiolens.llm.storage import saved

BLANKS = " \t\n\v\f\r"
#: Weights by the sources' order, repeating.
WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MOST_PASSES = 3
#: Documents in a range of keys, about.
RANGE_ROWS = 4096


def word_count(text: Column) -> Column:
    """Longest runs of anything but blanks; 0 for null."""
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(inner) > 0, F.size(F.split(inner, f"[{BLANKS}]+"))).otherwise(0).cast("long")


def random_key(doc_id: Column) -> Column:
    """A number from 0 to 1 that only depends on the id, so that reruns agree."""
    return F.xxhash64(doc_id, F.lit("mix")) / F.lit(2.0**64) + F.lit(0.5)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """Per source: source_size, rows and target, from ``sizes`` (source, size).

    Sources weigh ``weights`` by code point, null last, and share the sum of
    all sizes. A target stops at ``most`` times its source's size; what is
    left goes to the others by weight. Sorted by size per weight, the sources
    that stop come first, so the common level of the others follows from
    running sums. One row per source passes through the windows here.
    """
    everything = W.orderBy(F.col("source").isNull(), "source")
    by_need = W.orderBy("fullness", F.col("source").isNull(), "source").rowsBetween(W.unboundedPreceding, -1)
    whole = W.partitionBy()
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(everything) - 1) % len(weights) + 1)
    levels = (
        per_source.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(most))
        .withColumn("fullness", F.col("cap") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(by_need), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(by_need), F.lit(0)))
        .withColumn("level", F.col("left") / F.col("open"))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("fullness"), F.struct("fullness", "level"))).over(whole)["level"])
    )
    return levels.select("source", "source_size", "rows", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """Words that the mix takes from each row of ``docs`` (doc_id, source, text).

    Returns doc_id, source, key, size (words), source_size, target, taken
    (words, repeats counted) and last_pass: whether the row is in the last,
    partial pass over its source. Taken words sum up to the rounded target.
    Only the document at the cut is taken in part.

    A null text or one without words has size 0 and gives nothing. A null
    source is a source of its own. Rows with the same id have the same key
    and follow one another. An empty table gives an empty result. Other
    columns are ignored.
    """
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), random_key(F.col("doc_id")).alias("key")), "mix-sizes")
    targets = saved(source_targets(sizes, weights, most), "mix-targets").withColumnRenamed("source", "of")
    ranges = F.ceil(F.col("rows") / RANGE_ROWS)
    placed = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("part", F.floor(F.col("key") * ranges)).drop("of", "rows")
    before = (
        placed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
        .withColumn("ahead", F.coalesce(F.sum("part_size").over(W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
        .select(F.col("source").alias("of"), F.col("part").alias("in_part"), "ahead")
    )
    within = W.partitionBy("source", "part").orderBy("key", "doc_id", "size").rowsBetween(W.unboundedPreceding, -1)
    running = (
        placed.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(before, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part")))
        .withColumn("position", F.col("ahead") + F.col("inside"))
    )
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("position")))
    return running.select(
        "doc_id", "source", "key", "size", "source_size", "target",
        (passes * F.col("size") + part).cast("long").alias("taken"),
        passes.cast("int").alias("passes"), (F.col("position") < rest).alias("last_pass"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with their columns unchanged.

    A document at the cut is taken whole. The mix comes down to one cut per
    source, so the texts aren't shuffled: a row is repeated by its source's
    passes, and once more if its key lies before the cut.
    """
    cuts = mix_sources(docs).groupBy("source").agg(F.max("passes").alias("passes"), F.max(F.when(F.col("last_pass"), F.col("key"))).alias("cut"))
    cuts = saved(cuts, "mix-cuts").select(F.struct("source", "passes", "cut").alias("the_mix"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("the_row"))
    times = F.col("the_mix.passes") + F.when(random_key(F.col("the_row.doc_id")) <= F.col("the_mix.cut"), 1).otherwise(0)
    joined = rows.join(cuts, F.col("the_row.source").eqNullSafe(F.col("the_mix.source")))
    return joined.filter(times > 0).select("the_row", F.explode(F.sequence(F.lit(1), times))).select("the_row.*")


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a training mix takes from each document, by source weights."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
