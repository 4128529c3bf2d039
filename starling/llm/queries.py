"""The corpus operators over a folder of tables (``documents``, ``benchmark``, ``labels``, ``pages``), with production settings.

Every function takes the session and the folder and returns one row for each
document or page, or for each piece of one, over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import decontamination, html_text, near_dedup, packing, pii, quality_model, quality_rules, sharding, substring_dedup, toxicity
from starling.llm.labels import held_out


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat a benchmark item, and which items."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The padded training batch that each piece of each document belongs to."""
    return packing.pack(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the smallest id among its near-copies."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents")).select(F.col("id").alias("doc_id"), "group_id")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether the adaptive rules keep it."""
    return quality_rules.quality_verdicts(_table(spark, folder, "documents"))


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document along the Hilbert curve; shards hold equal numbers of rows."""
    placed = sharding.shard_by_curve(_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that each document shares with others."""
    return substring_dedup.repeated_passages(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id").withColumnRenamed("other_id", "other_doc_id")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data; the counts and the hash cover the data of regular form."""
    found = pii.personal_data(_table(spark, folder, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("regular", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("key.id").alias("doc_id"), *map(count, pii.KINDS), F.sha2(written(F.col("regular")), 256).alias("base_sha256"),
        written(pii.in_order(F.concat("regular", "learnt"))).alias("spans"),
    )


def quality_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The learnt quality score of each document."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    scored = quality_model.quality_scores(docs, quality_model.learn_quality(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def toxicity_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The learnt toxicity score of each document and the spans that cause it."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    scored = toxicity.toxic_spans(docs, toxicity.learn_tagger(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxic_score").alias("score"), (F.col("toxic_score") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page, without menus, adverts and other parts of the page."""
    pages = html_text.article_texts(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
