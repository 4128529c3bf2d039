"""Prepare a text corpus for training: drop toxic, copied and leaked documents, hide personal data, and pack batches.

Every stage takes the documents that the one before it kept and returns
documents with the same columns; the last one returns the training batches.
``run`` writes each stage's result to the shared folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import decontamination, near_dedup, packing, pii, toxicity
from starling.llm.tables import row_key, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity tagger, fitted to the labelled ones, scores below 0.5."""
    tagger = toxicity.learn_tagger(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    # Other names keep columns of the documents apart from those that the tagger adds.
    names = [c if c == "text" else f"_{i}" for i, c in enumerate(docs.columns)]
    return toxicity.toxic_spans(docs.toDF(*names), tagger).where("toxic_score < 0.5").select(*names).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies: the one with the smallest id, and of several texts with that id the one with the smallest hash."""
    groups = near_dedup.near_duplicates(docs)
    found = groups.groupBy(F.struct("id", "text_hash").alias("key")).agg(F.first("first_key").alias("first"), F.count("*").alias("n"))
    # Most rows are neither copies nor repeated; they stay where they are.
    others = saved(found.where("key <> first or n > 1 or key is null").select("key", (F.col("key") != F.col("first")).alias("copy")), "copies")
    rows = docs.select(row_key().alias("_key"), F.struct(*docs.columns).alias("_row"))
    listed = near_dedup.may_be_in(others, "_key")
    kept = rows.where(listed).join(others.where("copy").select(F.col("key").alias("_key")), "_key", "left_anti")
    # Fully repeated rows share a key; one of them stays.
    return rows.where(~listed).union(kept.dropDuplicates(["_key"])).select("_row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no passage of a benchmark item."""
    found = decontamination.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaked = saved(found.where("n_hit > 0").select(F.struct(F.col("doc_id").alias("id"), "text_hash").alias("_key")).distinct(), "leaked")
    return docs.select(row_key().alias("_key"), F.struct(*docs.columns).alias("_row")).join(leaked, "_key", "left_anti").select("_row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind."""
    return pii.redacted(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign all documents to padded training batches."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", hide_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the training batches."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
