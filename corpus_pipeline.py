"""From raw documents to token files: clean, deduplicate, decontaminate, mix and encode.

Each stage takes the documents that the one before kept and returns those
that it keeps, with all their columns. The last one writes token files and
returns where each document lies in them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.decontamination import benchmark_hits
from cardiolens.llm.mixing import mixed_documents
from cardiolens.llm.shingle_join import similar_documents
from cardiolens.llm.storage import saved, small_side
from cardiolens.llm.token_files import write_and_index
from cardiolens.llm.toxicity import fit_toxicity

#: Toxicity from which a document is rejected.
TOXIC = 0.5
#: Ids that may be broadcast to filter documents.
BROADCAST_ROWS = 4_000_000


def _row_key(docs: DataFrame) -> Column:
    """What tells rows apart that share a doc_id or have none: a hash of doc_id and text."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with the row's key for its doc_id."""
    return docs.select(_row_key(docs).alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``docs`` without the rows whose keys stand in ``rejected`` as doc_id."""
    keys = saved(rejected.select(F.col("doc_id").alias("rejected_key")).distinct(), name)
    return docs.join(small_side(keys, BROADCAST_ROWS), _row_key(docs) == F.col("rejected_key"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones among them doesn't find toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.column(docs["text"])["score"] < TOXIC)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, or any if none has an id."""
    groups = saved(similar_documents(_keyed(docs)).select("doc_id", "component_id"), "near-copy-groups")
    ids = docs.select(_row_key(docs).alias("doc_id"), F.col("doc_id").alias("id"))
    # A group of one row keeps it, so only the others need their ids.
    several = saved(groups.groupBy("component_id").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high").select("component_id"), "near-copy-several")
    members = saved(groups.join(small_side(several, BROADCAST_ROWS), "component_id", "left_semi").distinct(), "near-copy-members")
    first = members.join(ids, "doc_id").groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "doc_id")).alias("first")).select("first.doc_id")
    kept = _without(docs, members.join(first, "doc_id", "left_anti"), "near-copies")
    repeated = groups.groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    # Of rows that repeat both id and text one stays.
    keys = repeated.select(F.col("doc_id").alias("repeated_key"))
    same = _row_key(kept) == F.col("repeated_key")
    return kept.join(keys, same, "left_anti").union(kept.join(keys, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    hits = benchmark_hits(_keyed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, hits.where(F.size("hits") > 0), "contaminated")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix, and the place of each document in them."""
    return write_and_index(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("source_mix", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is saved before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
